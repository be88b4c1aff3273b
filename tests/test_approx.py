"""Approximate summaries stay within their stated error of the exact
answer, computed here by brute force."""

from __future__ import annotations

import pytest

from marketlens.functions.text import fold_literal

from marketlens.plans import analyses, bi
from marketlens.sources.tables import SourceTables


def within_rank_error(values: list[int], v: int, q: float, eps: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_most = sum(1 for x in values if x <= v) / n
    return below <= q + eps and at_most >= q - eps and v in values


def test_lead_time_quantiles(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    values = [r.lead_time_days for r in bi.delivery_lead_time(spark, folder).collect()]
    r = analyses.approx_lead_time_quantiles(spark, folder).collect()[0]
    assert r.orders == len(values)
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
        assert within_rank_error(values, v, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_state_quantiles(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = bi.state_rows(SourceTables(spark, folder)).collect()
    by_label = {r.customer_state: r for r in analyses.approx_state_lead_time(spark, folder).collect()}
    labels = {r.customer_state: r.delivered_orders for r in bi.state_lead_time(spark, folder).collect()}
    assert {k: v.delivered_orders for k, v in by_label.items()} == labels
    groups: dict = {}
    for r in rows:
        key = fold_literal(r.customer_state) if r.customer_state is not None else None
        groups.setdefault(key, []).append(r.lead_time_days)
    for label, r in by_label.items():
        values = groups[fold_literal(label) if label is not None else None]
        assert within_rank_error(values, r.p50, 0.5) and within_rank_error(values, r.p90, 0.9)
