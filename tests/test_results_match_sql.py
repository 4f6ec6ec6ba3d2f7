"""Compare each deterministic job with its DuckDB reference query on typical, edge-case, skewed and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from tests.comparing import assert_matches_sql
from tillroll.analytics import (
    assortment,
    customers,
    fulfilment,
    headline,
    products,
    revenue,
    reviews,
    summaries,
    trends,
)
from tillroll.analytics import duckdb_sql as analytics_sql
from tillroll.ingest import duckdb_sql as ingest_sql
from tillroll.ingest import errors, loads, reload, structure
from tillroll.marketing import accounts, bundles, campaigns, lifecycle, pricing
from tillroll.marketing import duckdb_sql as marketing_sql
from tillroll.plans import duckdb_sql as plans_sql
from tillroll.plans import (
    dashboard,
    end_to_end,
    exports,
    housekeeping,
    order_changes,
    order_history,
    publishing,
    reports,
)
from tillroll.quality import (
    audit,
    checks,
    completeness,
    expectations,
    labels,
    review_checks,
)
from tillroll.quality import duckdb_sql as quality_sql
from tillroll.sources.shop import Shop, read_export
from tillroll.streaming import change_streams, order_streams, review_streams
from tillroll.streaming import duckdb_sql as streaming_sql

REFERENCE_SQL = {
    structure.csv_file_structure: ingest_sql.CSV_FILE_STRUCTURE_SQL,
    reload.csv_full_reload: ingest_sql.CSV_FULL_RELOAD_SQL,
    loads.csv_load_with_quarantine: ingest_sql.CSV_LOAD_WITH_QUARANTINE_SQL,
    errors.csv_load_errors: ingest_sql.CSV_LOAD_ERRORS_SQL,
    loads.csv_load_products: ingest_sql.CSV_LOAD_PRODUCTS_SQL,
    loads.csv_load_customers: ingest_sql.CSV_LOAD_CUSTOMERS_SQL,
    loads.csv_load_orders: ingest_sql.CSV_LOAD_ORDERS_SQL,
    loads.csv_load_order_items: ingest_sql.CSV_LOAD_ORDER_ITEMS_SQL,
    loads.csv_load_reviews: ingest_sql.CSV_LOAD_REVIEWS_SQL,
    end_to_end.csv_to_insights: plans_sql.CSV_TO_INSIGHTS_SQL,
    reports.insights_report: plans_sql.INSIGHTS_REPORT_SQL,
    publishing.summary_views_publish: plans_sql.SUMMARY_VIEWS_PUBLISH_SQL,
    exports.csv_export: plans_sql.CSV_EXPORT_SQL,
    exports.dataset_acceptance_checks: plans_sql.DATASET_ACCEPTANCE_CHECKS_SQL,
    dashboard.sales_dashboard_publish: plans_sql.SALES_DASHBOARD_PUBLISH_SQL,
    order_history.order_history_build: plans_sql.ORDER_HISTORY_BUILD_SQL,
    order_changes.orders_upsert: plans_sql.ORDERS_UPSERT_SQL,
    order_changes.monthly_revenue_refresh: plans_sql.MONTHLY_REVENUE_REFRESH_SQL,
    housekeeping.deduplicated_snapshot: plans_sql.DEDUPLICATED_SNAPSHOT_SQL,
    housekeeping.order_total_rollup: plans_sql.ORDER_TOTAL_ROLLUP_SQL,
    housekeeping.cascading_purge: plans_sql.CASCADING_PURGE_SQL,
    headline.high_value_customers: analytics_sql.HIGH_VALUE_CUSTOMERS_SQL,
    headline.product_performance_by_category: analytics_sql.PRODUCT_PERFORMANCE_BY_CATEGORY_SQL,
    headline.monthly_revenue_trends: analytics_sql.MONTHLY_REVENUE_TRENDS_SQL,
    headline.customer_cohorts: analytics_sql.CUSTOMER_COHORTS_SQL,
    headline.rating_impact_on_sales: analytics_sql.RATING_IMPACT_ON_SALES_SQL,
    summaries.product_sales_summary: analytics_sql.PRODUCT_SALES_SUMMARY_SQL,
    summaries.product_sales_summary_completed: analytics_sql.PRODUCT_SALES_SUMMARY_COMPLETED_SQL,
    summaries.top_selling_products: analytics_sql.TOP_SELLING_PRODUCTS_SQL,
    summaries.customer_order_summary: analytics_sql.CUSTOMER_ORDER_SUMMARY_SQL,
    summaries.customer_lifetime_value_top: analytics_sql.CUSTOMER_LIFETIME_VALUE_TOP_SQL,
    summaries.monthly_sales_summary: analytics_sql.MONTHLY_SALES_SUMMARY_SQL,
    summaries.monthly_sales_summary_per_order: analytics_sql.MONTHLY_SALES_SUMMARY_PER_ORDER_SQL,
    summaries.product_review_summary: analytics_sql.PRODUCT_REVIEW_SUMMARY_SQL,
    revenue.executive_summary: analytics_sql.EXECUTIVE_SUMMARY_SQL,
    revenue.category_revenue_share: analytics_sql.CATEGORY_REVENUE_SHARE_SQL,
    revenue.rating_bucket_share: analytics_sql.RATING_BUCKET_SHARE_SQL,
    revenue.month_seasonality_weight: analytics_sql.MONTH_SEASONALITY_WEIGHT_SQL,
    revenue.seasonal_index: analytics_sql.SEASONAL_INDEX_SQL,
    revenue.revenue_by_state: analytics_sql.REVENUE_BY_STATE_SQL,
    trends.category_mix_trend: analytics_sql.CATEGORY_MIX_TREND_SQL,
    trends.top_rated_revenue_trend: analytics_sql.TOP_RATED_REVENUE_TREND_SQL,
    trends.new_vs_returning_revenue: analytics_sql.NEW_VS_RETURNING_REVENUE_SQL,
    fulfilment.fulfilment_on_time: analytics_sql.FULFILMENT_ON_TIME_SQL,
    customers.new_top_customers: analytics_sql.NEW_TOP_CUSTOMERS_SQL,
    customers.cohort_outliers: analytics_sql.COHORT_OUTLIERS_SQL,
    customers.customer_acquisition: analytics_sql.CUSTOMER_ACQUISITION_SQL,
    customers.cohort_retention: analytics_sql.COHORT_RETENTION_SQL,
    customers.customer_segments: analytics_sql.CUSTOMER_SEGMENTS_SQL,
    customers.customer_profiles: analytics_sql.CUSTOMER_PROFILES_SQL,
    products.best_sellers_by_category: analytics_sql.BEST_SELLERS_BY_CATEGORY_SQL,
    products.profit_by_category: analytics_sql.PROFIT_BY_CATEGORY_SQL,
    products.inventory_turnover: analytics_sql.INVENTORY_TURNOVER_SQL,
    products.discount_effectiveness: analytics_sql.DISCOUNT_EFFECTIVENESS_SQL,
    products.low_rated_products: analytics_sql.LOW_RATED_PRODUCTS_SQL,
    assortment.product_abc_classes: analytics_sql.PRODUCT_ABC_CLASSES_SQL,
    assortment.supplier_scorecard: analytics_sql.SUPPLIER_SCORECARD_SQL,
    reviews.ratings_by_category: analytics_sql.RATINGS_BY_CATEGORY_SQL,
    reviews.review_coverage: analytics_sql.REVIEW_COVERAGE_SQL,
    reviews.rating_sales_correlation: analytics_sql.RATING_SALES_CORRELATION_SQL,
    reviews.review_sentiment: analytics_sql.REVIEW_SENTIMENT_SQL,
    audit.data_quality_report: quality_sql.DATA_QUALITY_REPORT_SQL,
    checks.dq_null_required: quality_sql.DQ_NULL_REQUIRED_SQL,
    checks.dq_duplicate_keys: quality_sql.DQ_DUPLICATE_KEYS_SQL,
    checks.dq_unique_email: quality_sql.DQ_UNIQUE_EMAIL_SQL,
    checks.dq_check_constraints: quality_sql.DQ_CHECK_CONSTRAINTS_SQL,
    checks.dq_orphan_rows: quality_sql.DQ_ORPHAN_ROWS_SQL,
    checks.dq_unused_records: quality_sql.DQ_UNUSED_RECORDS_SQL,
    checks.dq_business_rule_violations: quality_sql.DQ_BUSINESS_RULE_VIOLATIONS_SQL,
    labels.dq_label_variants: quality_sql.DQ_LABEL_VARIANTS_SQL,
    completeness.dq_change_feed: quality_sql.DQ_CHANGE_FEED_SQL,
    completeness.dq_volume_anomalies: quality_sql.DQ_VOLUME_ANOMALIES_SQL,
    review_checks.dq_review_date_after_order: quality_sql.DQ_REVIEW_DATE_AFTER_ORDER_SQL,
    review_checks.dq_review_purchase_check: quality_sql.DQ_REVIEW_PURCHASE_CHECK_SQL,
    review_checks.dq_duplicate_reviews: quality_sql.DQ_DUPLICATE_REVIEWS_SQL,
    expectations.revenue_concentration: quality_sql.REVENUE_CONCENTRATION_SQL,
    expectations.order_value_by_category_presence: quality_sql.ORDER_VALUE_BY_CATEGORY_PRESENCE_SQL,
    expectations.discount_distribution: quality_sql.DISCOUNT_DISTRIBUTION_SQL,
    expectations.rating_distribution: quality_sql.RATING_DISTRIBUTION_SQL,
    expectations.order_status_mix: quality_sql.ORDER_STATUS_MIX_SQL,
    pricing.product_price_percentile: marketing_sql.PRODUCT_PRICE_PERCENTILE_SQL,
    pricing.product_selection_weight: marketing_sql.PRODUCT_SELECTION_WEIGHT_SQL,
    pricing.rating_probabilities: marketing_sql.RATING_PROBABILITIES_SQL,
    campaigns.cross_sell_targets: marketing_sql.CROSS_SELL_TARGETS_SQL,
    campaigns.review_candidates: marketing_sql.REVIEW_CANDIDATES_SQL,
    lifecycle.loyalty_tiers: marketing_sql.LOYALTY_TIERS_SQL,
    lifecycle.reactivation_targets: marketing_sql.REACTIVATION_TARGETS_SQL,
    bundles.product_bundles: marketing_sql.PRODUCT_BUNDLES_SQL,
    bundles.frequent_product_sets: marketing_sql.FREQUENT_PRODUCT_SETS_SQL,
    accounts.linked_customer_accounts: marketing_sql.LINKED_CUSTOMER_ACCOUNTS_SQL,
    accounts.unique_email_key: marketing_sql.UNIQUE_EMAIL_KEY_SQL,
    order_streams.stream_monthly_revenue: streaming_sql.STREAM_MONTHLY_REVENUE_SQL,
    order_streams.stream_order_reconciliation: streaming_sql.STREAM_ORDER_RECONCILIATION_SQL,
    order_streams.stream_line_validation: streaming_sql.STREAM_LINE_VALIDATION_SQL,
    change_streams.stream_order_state: streaming_sql.STREAM_ORDER_STATE_SQL,
    change_streams.stream_hourly_orders: streaming_sql.STREAM_HOURLY_ORDERS_SQL,
    review_streams.stream_product_ratings: streaming_sql.STREAM_PRODUCT_RATINGS_SQL,
}

SHOPS = ["small_shop", "odd_shop", "hot_shop", "empty_shop"]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[tuple, Future]:
    """Return a future per selected comparison. They run concurrently, as a job on so few rows uses only one core."""

    def compare_with_reference(job, shop_dir: str) -> None:
        assert_matches_sql(job(spark, shop_dir), shop_dir, REFERENCE_SQL[job])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["job"], case["shop"]): pool.submit(
                compare_with_reference,
                case["job"],
                request.getfixturevalue(case["shop"]),
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("job", REFERENCE_SQL)
@pytest.mark.parametrize("shop", SHOPS)
def test_job_matches_reference_sql(comparisons, job, shop):
    comparisons[job, shop].result()


@pytest.mark.parametrize(
    "job",
    [
        revenue.executive_summary,
        products.discount_effectiveness,
        checks.dq_business_rule_violations,
        expectations.discount_distribution,
        campaigns.review_candidates,
    ],
)
def test_job_matches_reference_sql_with_decimal_cents_as_in_csv_loads(
    spark, odd_shop, job
):
    shop = Shop(spark, partial(read_export, spark, odd_shop), whole_cents=False)
    assert_matches_sql(job(spark, shop), odd_shop, REFERENCE_SQL[job])
