"""Hand-made rows for each comparison, date, NULL and rounding rule, with
expected values worked out from the rules themselves."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.numeric import parse_decimal_comma, parse_int, ratio_half_up
from marketlens.functions.text import fold_text, same_text
from marketlens.operators import analyses, bi, clean, quality
from tests.rows import GEO, ITEMS, ORDERS, PAYMENTS, item, order, payment


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_text_folding_ignores_case_accents_and_trailing_blanks(spark):
    df = spark.createDataFrame([("São Paulo ",), ("sao paulo",), ("SÃO PAULO",), ("Sao  Paulo",), (None,)], "c string")
    keys = [r[0] for r in df.select(fold_text("c")).collect()]
    assert keys[:3] == ["sao paulo"] * 3
    assert keys[3] == "sao  paulo" and keys[4] is None
    flags = [r[0] for r in df.select(same_text("c", "SAO PAULO")).collect()]
    assert flags == [True, True, True, False, False]


def test_geolocation_merges_spellings_and_averages(spark):
    geo = spark.createDataFrame(
        [(1000, -23.0, -46.0, "São Paulo", "SP"), (1000, -24.0, None, "sao paulo ", "sp"), (1000, None, None, "SAO PAULO", "SP")], GEO
    )
    rows = clean.clean_geolocation(geo).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.geolocation_lat, r.geolocation_lng) == (-23.5, -46.0)
    # three spellings, one each after trimming: the smallest in binary order wins the tie
    assert r.geolocation_city == "SAO PAULO" and r.geolocation_state == "SP"


def test_calendar_days_and_deadline(spark):
    rows = [
        order("a", "2018-03-01 23:59:00", delivered="2018-03-02 00:01:00", promised="2018-03-10"),
        order("b", "2018-03-01 10:00:00", delivered="2018-03-11 00:00:00", promised="2018-03-10"),
        order("c", "2018-03-01 10:00:00", delivered="2018-03-11 00:00:01", promised="2018-03-10"),
        order("d", "2018-03-01 10:00:00", delivered=None, promised="2018-03-10"),
    ]
    core = {r.order_id: r for r in bi.delivery_facts(orders_df(spark, rows)).collect()}
    assert core["a"].lead_time_days == 1
    assert (core["b"].late_flag, core["c"].late_flag, core["d"].late_flag) == (0, 1, 0)
    cleaned = {r.order_id: r for r in quality.clean_orders(orders_df(spark, rows)).collect()}
    assert (cleaned["b"].delivered_on_time, cleaned["c"].delivered_on_time, cleaned["d"].delivered_on_time) == (1, 0, None)


def test_unknown_delivery_counts_on_time_but_not_in_mean(spark):
    rows = [
        order("a", "2018-03-01 10:00:00", delivered="2018-03-05 10:00:00", promised="2018-03-10"),
        order("b", "2018-03-01 10:00:00", delivered=None, promised="2018-03-10"),
        order("c", "2018-03-01 10:00:00", delivered="2018-03-21 10:00:00", promised="2018-03-10", status="DELIVERED "),
    ]
    kpi = bi.kpi_summary(orders_df(spark, rows)).collect()[0]
    assert kpi.delivered_orders_valid == 3 and kpi.on_time_orders == 2
    assert kpi.avg_lead_time_days == Decimal("12.00")
    assert kpi.late_rate_pct == Decimal("33.33")
    lead = bi.delivery_lead_time(bi.delivery_facts(orders_df(spark, rows))).collect()
    assert sorted(r.order_id for r in lead) == ["a", "c"]


def test_empty_input_card(spark):
    kpi = bi.kpi_summary(orders_df(spark, [])).collect()[0]
    assert (kpi.total_orders_raw, kpi.invalid_orders, kpi.invalid_ratio_vs_raw) == (0, 0, Decimal("0.0000"))
    assert kpi.avg_lead_time_days is None and kpi.late_rate_pct is None
    snap = quality.orders_quality_snapshot(orders_df(spark, [])).collect()[0]
    assert snap.invalid_ratio == Decimal("0.0000")


def test_null_milestones_break_no_rule(spark):
    rows = [
        order("only_purchase", "2018-01-01 10:00:00", status="created"),
        order("all_equal", "2018-01-01 10:00:00", "2018-01-01 10:00:00", "2018-01-01 10:00:00", "2018-01-01 10:00:00"),
    ]
    assert quality.invalid_orders_time_logic(orders_df(spark, rows)).count() == 0
    assert quality.valid_orders(quality.clean_orders(orders_df(spark, rows))).count() == 2


def test_every_rule_fires_and_repair_clears_them(spark):
    rows = [
        order("x", "2018-01-01 10:00:00", "2018-01-01 09:00:00", "2018-01-01 08:00:00", "2018-01-01 07:00:00"),
        order("hidden", "2018-01-01 10:00:00", None, "2018-01-01 09:00:00"),
        order("x", "2018-01-01 10:00:00", "2018-01-01 09:00:00", "2018-01-01 08:00:00", "2018-01-01 07:00:00"),
    ]
    df = orders_df(spark, rows)
    codes = sorted(r.violation_code for r in quality.invalid_orders_time_logic(df).collect())
    assert codes == ["T1", "T2", "T3", "T4"]
    assert [r.order_id for r in quality.invalid_orders_ids(df).collect()] == ["x"]
    fixed = {r.order_id: r for r in quality.orders_repaired(df).collect()}
    assert fixed["x"].approved_fixed == fixed["x"].carrier_fixed == fixed["x"].customer_fixed == fixed["x"].order_purchase_timestamp
    assert fixed["hidden"].carrier_fixed == fixed["hidden"].order_purchase_timestamp
    assert fixed["hidden"].approved_fixed is None
    changes = {r.order_id: r for r in quality.repair_changes(df).collect()}
    assert changes["hidden"].is_valid == 1 and changes["hidden"].carrier_moved == 1
    counts = quality.time_rule_counts(df).collect()[0]
    assert (counts.t1, counts.t2, counts.t3, counts.t4, counts.earlier_than_purchase) == (1, 1, 1, 1, 2)
    assert quality.check_repair_residual(df).collect()[0].still_bad_after_fix == 0
    sanity = quality.sanity_run(df).collect()[0]
    assert (sanity.total_orders, sanity.invalid_orders, sanity.valid_orders, sanity.diff_should_be_zero) == (2, 1, 1, 0)


def test_repair_is_idempotent_and_never_moves_back(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/shop_orders.parquet")
    once = quality.orders_repaired(df)
    again = quality.orders_repaired(
        once.select(
            "order_id",
            F.col("order_purchase_timestamp"),
            F.col("approved_fixed").alias("order_approved_at"),
            F.col("carrier_fixed").alias("order_delivered_carrier_date"),
            F.col("customer_fixed").alias("order_delivered_customer_date"),
        )
    )
    moved = again.filter(
        ~F.col("approved_fixed").eqNullSafe(F.col("order_approved_at"))
        | ~F.col("carrier_fixed").eqNullSafe(F.col("order_delivered_carrier_date"))
        | ~F.col("customer_fixed").eqNullSafe(F.col("order_delivered_customer_date"))
    )
    assert moved.count() == 0
    backwards = once.filter(
        (F.col("approved_fixed") < F.col("order_approved_at"))
        | (F.col("carrier_fixed") < F.col("order_delivered_carrier_date"))
        | (F.col("customer_fixed") < F.col("order_delivered_customer_date"))
    )
    assert backwards.count() == 0


def test_daily_sales_counts_orders_once_and_drops_orders_without_items(spark):
    o = orders_df(
        spark,
        [
            order("two_items", "2018-03-01 10:00:00", delivered="2018-03-05 10:00:00"),
            order("two_items", "2018-03-01 10:00:00", delivered="2018-03-05 10:00:00"),
            order("no_items", "2018-03-01 11:00:00", delivered="2018-03-05 10:00:00"),
        ],
    )
    items = spark.createDataFrame([item("two_items", 1, "10.00", "1.00"), item("two_items", 2, "5.00", None)], ITEMS)
    rows = bi.daily_sales(bi.delivered_orders(quality.valid_orders(quality.orders_once(o))), items).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.delivered_orders == 1
    assert (r.revenue_without_freight, r.freight_total, r.gross_sales) == (Decimal("15.00"), Decimal("1.00"), Decimal("11.00"))


def test_payment_mix_keeps_canceled_valid_orders_and_null_shares_on_zero(spark):
    o = orders_df(spark, [order("a", "2018-03-01 10:00:00", status="canceled"), order("b", "2018-03-01 10:00:00")])
    pays = spark.createDataFrame(
        [payment("a", 1, "voucher", "0.00"), payment("b", 1, "VOUCHER ", "0.00"), payment("b", 2, "credit_card", "0.00")], PAYMENTS
    )
    mix = {r.payment_type: r for r in bi.payment_mix(quality.payments_valid(pays, o)).collect()}
    # "voucher" and "VOUCHER" tie at one row each: the smaller spelling labels the group
    assert mix["VOUCHER"].txn_count == 2
    assert mix["VOUCHER"].pct_txn == Decimal("66.67") and mix["credit_card"].pct_txn == Decimal("33.33")
    assert mix["VOUCHER"].pct_amount is None


def test_exact_percentiles_interpolate(spark):
    lead = spark.createDataFrame([(f"o{i}", None, i) for i in (1, 2, 3, 4)], "order_id string, purchase_date date, lead_time_days int")
    r = analyses.lead_time_percentiles(lead).collect()[0]
    assert (r.p50_lead_time_days, r.p90_lead_time_days) == (2.5, pytest.approx(3.7))


def test_category_unknown_only_for_null(spark):
    o = orders_df(spark, [order("a", "2018-03-01 10:00:00")])
    items = spark.createDataFrame([item("a", 1, "1.00", "1.00", product="nullcat"), item("a", 2, "1.00", "1.00", product="blank"), item("a", 3, "1.00", "1.00", product="gone")], ITEMS)
    products = spark.createDataFrame([("nullcat", None), ("blank", "")], "product_id string, product_category_name string")
    sellers = spark.createDataFrame([], "seller_id string, seller_city string, seller_state string")
    cats = {r.product_id: r.product_category for r in bi.order_items_enriched(quality.order_items_valid(items, o), products, sellers).collect()}
    assert cats == {"nullcat": "unknown", "blank": "", "gone": "unknown"}


def test_safe_product_measures(spark):
    products = spark.createDataFrame(
        [("p1", "cat", 1, 40000, 200, 1, 1, 1, 1), ("p2", "cat", 1, 1, 256, 1, 1, 1, 1), ("p3", "cat", 1, 1, -1, 1, 1, 1, 1)],
        "product_id string, product_category_name string, product_name_lenght int, product_description_lenght int, "
        "product_photos_qty int, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int",
    )
    names = spark.createDataFrame([("CAT ", "z_en"), ("cat", "a_en")], "product_category_name string, product_category_name_english string")
    rows = {r.product_id: r for r in clean.clean_products(products, names).collect()}
    assert [rows[p].product_photos_qty for p in ("p1", "p2", "p3")] == [200, None, None]
    assert rows["p1"].product_description_lenght is None
    # two entries match ignoring case and blanks: the smallest name in binary order wins
    assert rows["p1"].product_category_name_english == "z_en"


def test_text_parsing(spark):
    df = spark.createDataFrame([("12,50",), ("1.234,50",), ("n/a",), ("-0,005",), ("1.0",), ("+7",)], "t string")
    values = [r[0] for r in df.select(parse_decimal_comma("t")).collect()]
    assert values == [Decimal("12.50"), None, None, Decimal("-0.01"), Decimal("1.00"), Decimal("7.00")]
    ints = [r[0] for r in df.select(parse_int("t")).collect()]
    assert ints == [None, None, None, None, None, 7]


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (0, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2, 6, factor=1)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), Decimal("0.00"), None]


def test_constraint_gate_refuses_bad_rows(spark):
    items = spark.createDataFrame([item("a", 1, "-1.00", "0.00"), item("a", 2, "1.00", "0.00")], ITEMS)
    with pytest.raises(ValueError, match="price_non_negative"):
        clean.clean_order_items(items)
    repeated = spark.createDataFrame([item("a", 1, "1.00", "0.00"), item("a", 1, "1.00", "0.00")], ITEMS)
    with pytest.raises(ValueError, match="unique_key"):
        clean.clean_order_items(repeated)
    ok = spark.createDataFrame([item("a", 1, None, "0.00")], ITEMS)
    assert clean.clean_order_items(ok).count() == 1


def test_weekly_alert_levels(spark):
    # week of 2018-01-01: 2 of 10 late (20%); next week 3 of 10 (30%); a week later without rows, then 5 of 10
    rows = []
    for week, late in (("2018-01-01", 2), ("2018-01-08", 3), ("2018-01-22", 5)):
        for i in range(10):
            delivered = "2018-02-20 10:00:00" if i < late else "2018-01-25 10:00:00"
            rows.append(order(f"{week}-{i}", f"{week} 10:00:00", delivered=delivered, promised="2018-02-01"))
    facts = bi.delivery_facts(orders_df(spark, rows))
    levels = {str(r.week_start): r.alert_level for r in analyses.weekly_late_rate_alerts(facts).collect()}
    assert levels == {"2018-01-01": "none", "2018-01-08": "critical", "2018-01-22": "none"}
