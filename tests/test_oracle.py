"""Every job that has a SQL statement of its result is compared with DuckDB
running that SQL over the same tables, on regular and on irregular data."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import marketlens.plans as plans
import marketlens.streaming as streaming
from marketlens.operators.constraints import ConstraintViolation
from tests.compare import assert_same, duckdb_over

PACKAGES = {"marketlens.plans": Path(plans.__file__).parent, "marketlens.streaming": Path(streaming.__file__).parent}


def _jobs() -> dict:
    jobs = {}
    for package, folder in PACKAGES.items():
        for info in pkgutil.iter_modules([str(folder)]):
            module = importlib.import_module(f"{package}.{info.name}")
            for sql in folder.glob("*.sql"):
                fn = getattr(module, sql.stem, None)
                if callable(fn) and fn.__module__ == module.__name__:
                    jobs[sql.stem] = (fn, sql)
    return jobs


JOBS = _jobs()
ORDERED = {"violation_summary"}
# The irregular tables hold geolocation rows with a NULL city or state, part of
# the clean geolocation key, so the clean layer must refuse them.
REFUSED = {("rebuild_clean_layer", "odd"), ("full_refresh_run", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    con = duckdb_over(path)
    fn, sql_file = JOBS[name]
    if (name, folder) in REFUSED:
        with pytest.raises(ConstraintViolation):
            fn(spark, path)
        return
    assert_same(fn(spark, path), con, sql_file.read_text(), ordered=name in ORDERED)
