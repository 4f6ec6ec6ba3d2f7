"""Registry of all jobs, grouped by topic. The CLI exposes each job under its function name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.analytics import (
    assortment,
    customers,
    estimates,
    fulfilment,
    headline,
    products,
    revenue,
    reviews,
    summaries,
    trends,
)
from tillroll.ingest import errors, loads, reload, structure
from tillroll.learning import customer_models, demand, recommendations, review_text
from tillroll.marketing import accounts, bundles, campaigns, lifecycle, pricing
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
from tillroll.streaming import change_streams, order_streams, review_streams

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Loading CSV deliveries": [
        structure.csv_file_structure,
        reload.csv_full_reload,
        loads.csv_load_with_quarantine,
        errors.csv_load_errors,
        loads.csv_load_products,
        loads.csv_load_customers,
        loads.csv_load_orders,
        loads.csv_load_order_items,
        loads.csv_load_reviews,
        end_to_end.csv_to_insights,
    ],
    "Reports and exports": [
        reports.insights_report,
        reports.business_review_report,
        reports.custom_query_report,
        publishing.summary_views_publish,
        dashboard.sales_dashboard_publish,
        exports.csv_export,
        exports.dataset_acceptance_checks,
    ],
    "Maintaining tables": [
        order_changes.orders_upsert,
        order_history.order_history_build,
        order_changes.monthly_revenue_refresh,
        housekeeping.deduplicated_snapshot,
        housekeeping.order_total_rollup,
        housekeeping.cascading_purge,
    ],
    "Headline analytics": [
        headline.high_value_customers,
        headline.product_performance_by_category,
        headline.monthly_revenue_trends,
        headline.customer_cohorts,
        headline.rating_impact_on_sales,
    ],
    "Summaries": [
        summaries.product_sales_summary,
        summaries.product_sales_summary_completed,
        summaries.top_selling_products,
        summaries.customer_order_summary,
        summaries.customer_lifetime_value_top,
        summaries.monthly_sales_summary,
        summaries.monthly_sales_summary_per_order,
        summaries.product_review_summary,
    ],
    "Revenue": [
        revenue.executive_summary,
        revenue.category_revenue_share,
        revenue.rating_bucket_share,
        revenue.month_seasonality_weight,
        revenue.seasonal_index,
        revenue.revenue_by_state,
        trends.category_mix_trend,
        trends.top_rated_revenue_trend,
        trends.new_vs_returning_revenue,
        fulfilment.fulfilment_on_time,
    ],
    "Customers": [
        customers.new_top_customers,
        customers.cohort_outliers,
        customers.customer_acquisition,
        customers.cohort_retention,
        customers.customer_segments,
        customers.customer_profiles,
    ],
    "Products and reviews": [
        products.best_sellers_by_category,
        products.profit_by_category,
        products.inventory_turnover,
        products.discount_effectiveness,
        products.low_rated_products,
        assortment.product_abc_classes,
        assortment.supplier_scorecard,
        reviews.ratings_by_category,
        reviews.review_coverage,
        reviews.rating_sales_correlation,
        reviews.review_sentiment,
    ],
    "Estimates": [
        estimates.approx_distinct_buyers,
        estimates.approx_order_value_percentiles,
        estimates.approx_frequent_products,
    ],
    "Data quality": [
        audit.data_quality_report,
        checks.dq_null_required,
        checks.dq_duplicate_keys,
        checks.dq_unique_email,
        checks.dq_check_constraints,
        checks.dq_orphan_rows,
        checks.dq_unused_records,
        checks.dq_business_rule_violations,
        labels.dq_label_variants,
        completeness.dq_change_feed,
        completeness.dq_volume_anomalies,
        review_checks.dq_review_date_after_order,
        review_checks.dq_review_purchase_check,
        review_checks.dq_duplicate_reviews,
        expectations.revenue_concentration,
        expectations.order_value_by_category_presence,
        expectations.discount_distribution,
        expectations.rating_distribution,
        expectations.order_status_mix,
    ],
    "Marketing": [
        pricing.product_price_percentile,
        pricing.product_selection_weight,
        pricing.rating_probabilities,
        campaigns.cross_sell_targets,
        campaigns.review_candidates,
        campaigns.weighted_sample,
        campaigns.weighted_category_draw,
        lifecycle.loyalty_tiers,
        lifecycle.reactivation_targets,
        bundles.product_bundles,
        bundles.frequent_product_sets,
        accounts.linked_customer_accounts,
        accounts.unique_email_key,
    ],
    "Learning": [
        customer_models.customer_clusters,
        customer_models.churn_prediction,
        customer_models.customer_value_prediction,
        demand.demand_forecast,
        demand.replenishment_plan,
        recommendations.product_recommendations,
        review_text.review_sentiment_model,
        review_text.review_complaint_topics,
    ],
    "Streams": [
        order_streams.stream_monthly_revenue,
        order_streams.stream_order_reconciliation,
        order_streams.stream_line_validation,
        change_streams.stream_order_state,
        change_streams.stream_hourly_orders,
        review_streams.stream_product_ratings,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}

# Jobs that act as quality gates, each mapped to the SQL predicate that identifies a failure in its output.
GATE_FAILURE_CONDITIONS: dict[Job, str] = {
    structure.csv_file_structure: "blocks_load",
    reload.csv_full_reload: "outcome = 'failed'",
    exports.dataset_acceptance_checks: "NOT passed",
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0].replace("``", "`")
