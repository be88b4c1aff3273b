"""Every job returns its declared columns, in order, with their types."""

from __future__ import annotations

import importlib

import pytest

EXPECTED = {
    "analyses.review_response_time": (
        "month_start date, reviews bigint, unanswered bigint, avg_response_days decimal(10,2), "
        "p50_response_days double, p90_response_days double"
    ),
    "analyses.installment_mix": (
        "payment_type string, payment_installments int, payments bigint, "
        "amount decimal(22,2), pct_of_type_payments decimal(6,2)"
    ),
    "analyses.approx_buyers_by_month": "month_start date, delivered_orders bigint, buyers bigint",
    "analyses.approx_lead_time_quantiles": "orders bigint, p50 int, p90 int, p95 int",
    "analyses.approx_state_lead_time": "customer_state string, delivered_orders bigint, p50 int, p90 int",
    "analyses.first_sales_days": (
        "purchase_date date, delivered_orders bigint, "
        "revenue_without_freight decimal(22,2), freight_total decimal(22,2), "
        "gross_sales decimal(23,2)"
    ),
    "analyses.lead_time_distribution": "bucket_start int, orders bigint",
    "analyses.lead_time_percentiles": (
        "orders bigint, avg_lead_time_days double, p50_lead_time_days double, "
        "p75_lead_time_days double, p90_lead_time_days double"
    ),
    "analyses.longest_lead_times": "order_id string, purchase_date date, lead_time_days int",
    "analyses.monthly_late_rate": (
        "month_start date, delivered_orders bigint, late_orders bigint, "
        "late_rate_pct decimal(6,2)"
    ),
    "analyses.repeat_rate": (
        "buyers bigint, repeat_buyers bigint, repeat_rate_pct decimal(6,2), "
        "orders_per_buyer decimal(10,2)"
    ),
    "analyses.review_score_by_lateness": (
        "delivery string, reviews bigint, avg_review_score decimal(4,2), "
        "low_score_pct decimal(6,2)"
    ),
    "analyses.seller_performance": (
        "seller_id string, seller_state string, delivered_orders bigint, items bigint, "
        "gross_sales decimal(23,2), late_orders bigint, late_rate_pct decimal(6,2), "
        "avg_lead_time_days decimal(10,2)"
    ),
    "analyses.slowest_states": (
        "rank int, customer_state string, delivered_orders bigint, "
        "avg_lead_time_days decimal(10,2)"
    ),
    "analyses.state_monthly_late_rate": (
        "customer_state string, month_start date, delivered_orders bigint, "
        "late_orders bigint, late_rate_pct decimal(6,2)"
    ),
    "analyses.weekly_extreme_late_orders": (
        "week_start date, order_id string, lead_time_days int, p95_lead_time_days double"
    ),
    "analyses.weekly_invalid_ratio_alerts": (
        "week_start date, total_orders bigint, invalid_orders bigint, "
        "invalid_ratio decimal(6,4), alert int"
    ),
    "analyses.weekly_late_rate_alerts": (
        "week_start date, delivered_orders bigint, late_orders bigint, "
        "late_rate_pct decimal(6,2), alert_level string"
    ),
    "bi.bi_key_counts": (
        "orders_core bigint, daily_sales_days bigint, late_orders bigint, "
        "payment_types bigint"
    ),
    "bi.category_sales_monthly": (
        "month_start date, product_category string, delivered_orders bigint, "
        "revenue_without_freight decimal(22,2), freight_total decimal(22,2), "
        "gross_sales decimal(23,2)"
    ),
    "bi.daily_sales": (
        "purchase_date date, delivered_orders bigint, "
        "revenue_without_freight decimal(22,2), freight_total decimal(22,2), "
        "gross_sales decimal(23,2)"
    ),
    "bi.delivery_lead_time": "order_id string, purchase_date date, lead_time_days int",
    "bi.kpi_summary": (
        "total_orders_raw bigint, total_orders_clean bigint, invalid_orders bigint, "
        "invalid_ratio_vs_raw decimal(6,4), delivered_orders_valid bigint, "
        "on_time_orders bigint, avg_lead_time_days decimal(10,2), "
        "late_rate_pct decimal(6,2)"
    ),
    "bi.late_orders": (
        "order_id string, purchase_ts timestamp_ntz, actual_delivery_date timestamp_ntz, "
        "estimated_delivery_date date, lead_time_days int, late_flag int"
    ),
    "bi.null_category_probe": "order_id string, order_item_id int, product_category string",
    "bi.order_items_enriched": (
        "order_id string, order_item_id int, product_id string, product_category string, "
        "price decimal(12,2), freight_value decimal(12,2), seller_id string, "
        "seller_city string, seller_state string"
    ),
    "bi.orders_core": (
        "order_id string, customer_id string, customer_city string, customer_state string, "
        "order_status string, purchase_ts timestamp_ntz, approved_fixed timestamp_ntz, "
        "carrier_fixed timestamp_ntz, customer_fixed timestamp_ntz, "
        "estimated_delivery_date date, actual_delivery_date timestamp_ntz, "
        "is_delivered int, lead_time_days int, late_flag int"
    ),
    "bi.payment_mix": (
        "payment_type string, txn_count bigint, amount decimal(22,2), "
        "pct_txn decimal(6,2), pct_amount decimal(6,2)"
    ),
    "bi.payments_per_order": "order_id string, order_payment_total decimal(22,2)",
    "bi.repeat_customers": (
        "customer_unique_id string, orders_count bigint, is_repeater int, "
        "gross_sales decimal(23,2)"
    ),
    "bi.state_lead_time": (
        "customer_state string, delivered_orders bigint, avg_lead_time_days decimal(10,2), "
        "p50_lead_time_days double, p90_lead_time_days double"
    ),
    "checks.deep_quality_checks": "family string, item string, findings bigint",
    "checks.domain_violations": "rule string, failures bigint",
    "checks.duplicate_keys": "tbl string, key_columns string, duplicated_keys bigint, surplus_rows bigint",
    "checks.foreign_key_status": "relationship string, orphan_rows bigint, is_not_trusted int",
    "checks.null_counts": "tbl string, column_name string, null_count bigint",
    "checks.orphan_rows": "relationship string, missing_id string, child_rows bigint",
    "checks.overwide_values": "tbl string, column_name string, max_width int, too_long bigint",
    "checks.payment_item_gaps": (
        "order_id string, items_total decimal(23,2), payments_total decimal(22,2), "
        "gap decimal(24,2), issue string"
    ),
    "checks.table_row_counts": "tbl string, rows bigint",
    "clean.clean_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "clean.clean_geolocation": (
        "geolocation_zip_code_prefix int, geolocation_city string, "
        "geolocation_state string, geolocation_lat double, geolocation_lng double"
    ),
    "clean.clean_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), "
        "freight_value decimal(12,2)"
    ),
    "clean.clean_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "clean.clean_products": (
        "product_id string, product_category_name string, "
        "product_category_name_english string, product_name_lenght smallint, "
        "product_description_lenght smallint, product_photos_qty smallint, "
        "product_weight_g int, product_length_cm smallint, product_height_cm smallint, "
        "product_width_cm smallint"
    ),
    "clean.clean_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "clean.clean_sellers": (
        "seller_id string, seller_zip_code_prefix int, seller_city string, "
        "seller_state string"
    ),
    "clean.customers_by_city": "customer_city string, customer_state string, customers bigint, buyers bigint",
    "clean.dedupe_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "ingest.conform_staged_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2), reject_reason string"
    ),
    "ingest.name_translation_columns": "product_category_name string, product_category_name_english string",
    "ingest.new_payment_keys": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "ingest.parse_staged_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "ingest.read_staged_payments": (
        "order_id string, payment_sequential string, payment_type string, "
        "payment_installments string, payment_value string"
    ),
    "quality.clean_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date date, "
        "delivered_delay_days int, estimated_delay_days int, delivered_on_time int"
    ),
    "quality.invalid_order_count": "invalid_orders bigint",
    "quality.invalid_order_ids": "order_id string",
    "quality.orders_repaired": (
        "order_id string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, approved_fixed timestamp_ntz, "
        "carrier_fixed timestamp_ntz, customer_fixed timestamp_ntz"
    ),
    "quality.quality_sanity_run": (
        "total_orders bigint, invalid_orders bigint, valid_orders bigint, "
        "diff_should_be_zero bigint, still_bad_after_fix bigint, t1 bigint, t2 bigint, "
        "t3 bigint, t4 bigint"
    ),
    "quality.quality_snapshot": (
        "total_orders bigint, invalid_orders bigint, valid_orders bigint, "
        "invalid_ratio decimal(6,4)"
    ),
    "quality.repair_changes": (
        "order_id string, approved_moved int, carrier_moved int, customer_moved int, "
        "is_valid int"
    ),
    "quality.repair_residual": "still_bad_after_fix bigint",
    "quality.time_rule_counts": "t1 bigint, t2 bigint, t3 bigint, t4 bigint, earlier_than_purchase bigint",
    "quality.time_violations": (
        "order_id string, violation_code string, violation_desc string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz"
    ),
    "quality.valid_invalid_reconciliation": (
        "total_orders bigint, invalid_orders bigint, valid_orders bigint, "
        "diff_should_be_zero bigint"
    ),
    "quality.valid_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), "
        "freight_value decimal(12,2)"
    ),
    "quality.valid_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date date, "
        "delivered_delay_days int, estimated_delay_days int, delivered_on_time int"
    ),
    "quality.valid_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "quality.violation_summary": "violation_code string, violation_desc string, violation_count bigint",
}


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_declared_columns(spark, data_dir, job):
    module, name = job.split(".")
    fn = getattr(importlib.import_module(f"marketlens.plans.{module}"), name)
    schema = fn(spark, f"{data_dir}/sf0.001").schema
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) == EXPECTED[job]
