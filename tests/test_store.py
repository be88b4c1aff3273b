import pytest
from pyspark.sql import functions as F

from marketlens.operators import loading, store


def test_failed_replacement_keeps_all_earlier_tables(spark, tmp_path):
    folder = str(tmp_path)

    def counts():
        return [store.read_table(spark, folder, "clean", t).count() for t in ("a", "b")]

    store.replace_tables(spark, folder, {("clean", "a"): spark.range(5), ("clean", "b"): spark.range(6)})
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped on purpose")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.replace_tables(spark, folder, {("clean", "a"): spark.range(1), ("clean", "b"): broken})
    assert counts() == [5, 6]
    store.replace_tables(spark, folder, {("clean", "a"): store.read_table(spark, folder, "clean", "a").where("id < 2")})
    assert counts() == [2, 6]


def test_rejects_of_all_loads_stay_once(spark, tmp_path):
    first, second = (spark.createDataFrame([(k, None, "null:v")], "k string, v string, reject_reason string") for k in "ab")
    for batch in (first, second, second.limit(0), first):
        loading.set_aside(spark, batch, str(tmp_path), "payments")
    assert sorted(r.k for r in store.read_table(spark, str(tmp_path), "raw_rejects", "payments").collect()) == ["a", "b"]
