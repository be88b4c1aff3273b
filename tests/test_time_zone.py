"""Results do not depend on the session time zone: all timestamps are
zoneless, so a session in a zone with daylight-saving changes gives the
same answers as one in UTC."""

from __future__ import annotations

import pytest

from marketlens.plans import analyses, bi, quality
from marketlens.sources.staged import safe_cast_columns

JOBS = [bi.daily_sales, bi.kpi_summary, bi.late_orders, analyses.weekly_late_rate_alerts, analyses.monthly_late_rate, quality.clean_orders]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda z: spark.conf.set("spark.sql.session.timeZone", z)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_same_answers_in_any_zone(spark, data_dir, zone, job):
    folder = f"{data_dir}/sf0.01"
    zone("UTC")
    utc = rows(job(spark, folder))
    zone("America/Sao_Paulo")
    assert rows(job(spark, folder)) == utc


def test_rounding_inside_a_daylight_saving_gap(spark, zone):
    from pyspark.sql.types import StructField, StructType, TimestampNTZType

    # 2018-11-04 00:30 did not exist on local clocks in Sao Paulo (clocks moved from 00:00 to 01:00)
    text = spark.createDataFrame([("2018-11-04 00:30:00.7",), ("2018-11-04 00:59:59.5",)], "t string")
    schema = StructType([StructField("t", TimestampNTZType())])
    zone("America/Sao_Paulo")
    got = [str(r.t) for r in safe_cast_columns(text, schema).collect()]
    assert got == ["2018-11-04 00:30:01", "2018-11-04 01:00:00"]
