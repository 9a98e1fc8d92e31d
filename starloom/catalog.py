"""Registry of jobs by name. A job takes a SparkSession and input and output directories, and returns a DataFrame."""

from starloom.analytics.customers import (
    customer_category_ranks,
    customer_cohort_retention,
    customer_revenue_classes,
    customer_rfm_scores,
    customer_spend_trend,
    customer_top_craftsmen,
)
from starloom.analytics.fulfilment import (
    craftsman_completion_percentiles,
    current_order_status,
    open_order_backlog,
)
from starloom.analytics.history import craftsman_address_history, product_price_history
from starloom.analytics.identity import customer_identity_clusters, source_near_matches
from starloom.analytics.sales import commission_rollup, top_products_per_category
from starloom.analytics.sketches import (
    approx_active_customers,
    approx_completion_percentiles,
    approx_dominant_members,
    approx_source_overlap,
)
from starloom.audits.datamart import (
    datamart_constraint_check,
    datamart_drift_audit,
    recompute_inflation_audit,
    unreported_customers,
)
from starloom.audits.facts import order_rule_violations, orphan_orders
from starloom.audits.loads import (
    delta_change_causes,
    late_order_restatements,
    load_volume_by_interval,
    totals_as_of_load_dates,
)
from starloom.audits.source import (
    dimension_change_feed,
    merge_key_conflicts,
    source_column_profile,
    source_warehouse_reconciliation,
    staging_row_counts,
)
from starloom.audits.storage import run_sql, stored_constraint_check
from starloom.jobs.erasure import erase_dormant_customers
from starloom.jobs.exports import (
    craftsman_monthly_report,
    monthly_customer_report,
    order_star_export,
)
from starloom.jobs.maintenance import (
    compact_repeated_orders,
    consolidate_duplicate_members,
    rewrite_table,
)
from starloom.jobs.merges import (
    land_source_orders,
    merge_craftsmen,
    merge_customers,
    merge_orders,
    merge_orders_null_safe,
    merge_products,
    resolve_order_keys,
    unresolved_source_orders,
)
from starloom.jobs.monthly import (
    backfill_report_periods,
    rebuild_monthly_datamart,
    refresh_monthly_datamart,
    resume_refresh_after_stop,
)
from starloom.jobs.onboarding import (
    onboard_changes,
    onboard_source,
    onboard_source_repeatable,
)
from starloom.jobs.refresh import (
    advance_load_date,
    changed_customer_report,
    changed_known_customers,
    extract_delta,
    new_customer_report,
    publish_datamart,
    rebuild_datamart,
    refresh_datamart,
    reset_datamart,
    source_to_datamart,
)
from starloom.jobs.replay import replay_load_history
from starloom.jobs.retries import release_waiting_orders, retry_quarantined_orders
from starloom.jobs.stages import refresh_by_stages
from starloom.jobs.transfer import export_table, import_table
from starloom.models.categories import predict_product_type
from starloom.models.completion import predict_completion_days
from starloom.models.loyalty import predict_repeat_order
from starloom.models.recommendations import recommend_craftsmen
from starloom.models.segments import customer_segments
from starloom.streaming.boards import stream_load_monitor, stream_order_status_board
from starloom.streaming.customers import stream_merge_customers
from starloom.streaming.landing import stream_land_source_orders
from starloom.streaming.onboarding import (
    stream_onboard_orders,
    stream_source_to_datamart,
)
from starloom.streaming.reports import stream_monthly_report

BATCH_JOBS = (
    source_to_datamart,
    # Star schema loads
    onboard_source,
    onboard_changes,
    onboard_source_repeatable,
    land_source_orders,
    merge_customers,
    merge_craftsmen,
    merge_products,
    resolve_order_keys,
    merge_orders,
    merge_orders_null_safe,
    unresolved_source_orders,
    retry_quarantined_orders,
    release_waiting_orders,
    # Datamart at customer grain
    refresh_datamart,
    rebuild_datamart,
    reset_datamart,
    extract_delta,
    changed_known_customers,
    new_customer_report,
    changed_customer_report,
    publish_datamart,
    advance_load_date,
    refresh_by_stages,
    # Datamart at customer-month grain
    refresh_monthly_datamart,
    rebuild_monthly_datamart,
    backfill_report_periods,
    resume_refresh_after_stop,
    # Full reports
    monthly_customer_report,
    craftsman_monthly_report,
    order_star_export,
    replay_load_history,
    # Maintenance
    compact_repeated_orders,
    consolidate_duplicate_members,
    erase_dormant_customers,
    rewrite_table,
    import_table,
    export_table,
)
STREAMS = (
    stream_land_source_orders,
    stream_merge_customers,
    stream_onboard_orders,
    stream_source_to_datamart,
    stream_monthly_report,
    stream_order_status_board,
    stream_load_monitor,
)
AUDITS = (
    datamart_constraint_check,
    datamart_drift_audit,
    unreported_customers,
    recompute_inflation_audit,
    orphan_orders,
    order_rule_violations,
    delta_change_causes,
    late_order_restatements,
    load_volume_by_interval,
    totals_as_of_load_dates,
    staging_row_counts,
    source_column_profile,
    merge_key_conflicts,
    dimension_change_feed,
    source_warehouse_reconciliation,
    run_sql,
    stored_constraint_check,
)
ANALYSES = (
    customer_category_ranks,
    customer_top_craftsmen,
    customer_revenue_classes,
    customer_spend_trend,
    customer_cohort_retention,
    customer_rfm_scores,
    current_order_status,
    open_order_backlog,
    craftsman_completion_percentiles,
    product_price_history,
    craftsman_address_history,
    source_near_matches,
    customer_identity_clusters,
    commission_rollup,
    top_products_per_category,
    approx_completion_percentiles,
    approx_active_customers,
    approx_dominant_members,
    approx_source_overlap,
)
MODELS = (
    predict_product_type,
    predict_completion_days,
    predict_repeat_order,
    recommend_craftsmen,
    customer_segments,
)

JOBS = {
    job.__name__: job for job in (*BATCH_JOBS, *STREAMS, *AUDITS, *ANALYSES, *MODELS)
}
