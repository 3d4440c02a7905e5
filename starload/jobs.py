"""Job registry. Each job takes a session and a source directory and returns a DataFrame."""

from starload.learning import (
    anomalies,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from starload.mining import baskets, identity
from starload.plans import (
    dimensions,
    facts,
    increments,
    loads,
    operations,
    sampling,
    staging,
)
from starload.quality import arrivals, business_keys, drift, reconciliation
from starload.reports import catalogue, customers, estimates, sales
from starload.streaming import customers as customer_stream
from starload.streaming import sales as sales_streams
from starload.streaming import staging as staging_stream

JOBS_BY_TOPIC = {
    "Warehouse loads": (
        loads.warehouse_full_load,
        increments.warehouse_repeated_loads,
        increments.warehouse_publish_tables,
        loads.warehouse_from_landed_files,
        increments.inferred_dimension_members,
    ),
    "Staging": (
        staging.stage_source_tables,
        staging.land_and_load_csv,
        staging.landed_record_validation,
        staging.stage_landed_customers,
        staging.stage_landed_invoices,
        staging.stage_customer_replace,
        staging.stage_invoice_lines,
        sampling.customer_sample_extract,
    ),
    "Dimensions": (
        dimensions.customer_dim_scd2,
        dimensions.artist_dim_scd2,
        dimensions.artist_dim_null_safe,
        dimensions.customer_dim_with_deletes,
        dimensions.customer_dim_rep_overwrite,
        dimensions.customer_dim_current,
        dimensions.customer_latest_upsert,
        dimensions.customer_row_hash,
        dimensions.scd2_merge_step,
    ),
    "Facts": (
        facts.sales_fact,
        facts.sales_fact_append,
        facts.sales_fact_track_bridge,
        facts.sales_fact_rekey_as_of,
        facts.invoice_fact,
        facts.surrogate_keys,
        facts.invoice_total_allocation,
        facts.artist_month_summary_upsert,
    ),
    "Data quality": (
        business_keys.landed_key_conflicts,
        reconciliation.fact_rejects,
        reconciliation.invoice_total_reconciliation,
        reconciliation.revenue_control_totals,
        reconciliation.orphan_keys,
        reconciliation.artist_attribution_audit,
        arrivals.extract_arrival_report,
        drift.scd2_missed_changes,
        drift.customer_column_changes,
        drift.customer_column_profile,
    ),
    "Sales reports": (
        sales.latest_sales,
        sales.sales_star,
        sales.sales_by_calendar,
        sales.sales_by_day,
        sales.sales_by_time_of_day,
        sales.sales_by_second_of_day,
        sales.daily_sales_trend,
        sales.sales_geography_rollup,
        estimates.approx_invoice_percentiles,
    ),
    "Catalogue reports": (
        catalogue.top_artists_by_country,
        catalogue.artist_quarterly_growth,
        catalogue.genre_share_by_quarter,
        catalogue.artist_revenue_concentration,
        estimates.approx_buyers_rollup,
        estimates.approx_heavy_tracks,
    ),
    "Customer reports": (
        customers.customer_as_of_sale,
        customers.country_revenue_then_and_now,
        customers.support_rep_sales,
        customers.customer_headcount_by_month,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.customer_running_spend,
    ),
    "Mining": (
        baskets.artist_pair_lift,
        baskets.artist_influence_rank,
        baskets.frequent_track_sets,
        baskets.approx_similar_artists,
        identity.customer_name_matches,
        identity.customer_identity_clusters,
    ),
    "Models": (
        recommendations.artist_recommendations,
        segments.customer_segments,
        repeat_purchase.repeat_purchase_scores,
        forecast.daily_sales_forecast,
        anomalies.unusual_invoices,
    ),
    "Streams": (
        staging_stream.stream_landed_to_stage,
        customer_stream.stream_customer_scd2,
        sales_streams.stream_sales_fact,
        sales_streams.stream_daily_sales,
        sales_streams.stream_purchase_sessions,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

# These operate on a warehouse directory, so they either require extra arguments or take no source directory.
OPERATIONS = (
    loads.warehouse_from_database,
    operations.warehouse_increment,
    operations.warehouse_check,
    operations.warehouse_history,
    operations.warehouse_sql,
    operations.warehouse_sales_by,
    operations.warehouse_publish,
    operations.warehouse_compact,
    operations.warehouse_undo,
    operations.warehouse_drop_repeated_facts,
    operations.warehouse_unused_folders,
)
