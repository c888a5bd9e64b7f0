"""Name → job lookup for the command line and tests."""

from __future__ import annotations

from tillroll.plans import approx, bronze, customers, gold, history, loader, quality, sales, steps
from tillroll.streaming import jobs as streams


JOBS = {
    "bronze_products": bronze.bronze_products,
    "bronze_stores": bronze.bronze_stores,
    "bronze_customers": bronze.bronze_customers,
    "bronze_transactions": bronze.bronze_transactions,
    "silver_products": bronze.silver_products,
    "silver_stores": bronze.silver_stores,
    "silver_customers": bronze.silver_customers,
    "silver_transactions": bronze.silver_transactions,
    "silver_transactions_latest_version": bronze.silver_transactions_latest_version,
    "latest_product_versions": bronze.latest_product_versions,
    "preview_latest_products": bronze.preview_latest_products,
    "gold_sales_summary": gold.gold_sales_summary,
    "gold_category_summary": gold.gold_category_summary,
    "gold_product_sales": gold.gold_product_sales,
    "gold_store_performance": gold.gold_store_performance,
    "gold_citywise_customers": gold.gold_citywise_customers,
    "gold_sales_summary_incremental": gold.gold_sales_summary_incremental,
    "star_join_transactions": gold.star_join_transactions,
    "sales_by_product": sales.sales_by_product,
    "sales_by_store": sales.sales_by_store,
    "sales_by_category": sales.sales_by_category,
    "daily_sales_trend": sales.daily_sales_trend,
    "monthly_category_sales_pivot": sales.monthly_category_sales_pivot,
    "sales_rollup_location_category": sales.sales_rollup_location_category,
    "top_products_per_category": sales.top_products_per_category,
    "store_sales_rank_in_location": sales.store_sales_rank_in_location,
    "running_sales_per_store": sales.running_sales_per_store,
    "product_moving_average_7d": sales.product_moving_average_7d,
    "store_week_over_week_growth": sales.store_week_over_week_growth,
    "store_daily_anomalies": sales.store_daily_anomalies,
    "store_sales_share": sales.store_sales_share,
    "city_sales_vs_customers": customers.city_sales_vs_customers,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "customer_rfm": customers.customer_rfm,
    "revenue_pareto_customers": customers.revenue_pareto_customers,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "new_vs_returning_customers": customers.new_vs_returning_customers,
    "customer_purchase_gaps": customers.customer_purchase_gaps,
    "customer_duplicate_remap": customers.customer_duplicate_remap,
    "sales_with_remapped_customers": customers.sales_with_remapped_customers,
    "customer_identity_clusters": customers.customer_identity_clusters,
    "fuzzy_customer_matching": customers.fuzzy_customer_matching,
    "product_price_history": history.product_price_history,
    "store_history": history.store_history,
    "customer_history": history.customer_history,
    "price_change_frequency": history.price_change_frequency,
    "sales_at_time_of_sale_price": history.sales_at_time_of_sale_price,
    "dimension_change_report": history.dimension_change_report,
    "missing_dimension_keys": history.missing_dimension_keys,
    "store_data_freshness": history.store_data_freshness,
    "category_price_statistics": history.category_price_statistics,
    "transaction_corrections": history.transaction_corrections,
    "batch_quality_counts": quality.batch_quality_counts,
    "reject_quarantine": quality.reject_quarantine,
    "column_profile": quality.column_profile,
    "schema_conformance_check": quality.schema_conformance_check,
    "orphan_transactions": quality.orphan_transactions,
    "late_arrivals_report": quality.late_arrivals_report,
    "layer_reconciliation": quality.layer_reconciliation,
    "approx_distinct_customers_per_store": approx.approx_distinct_customers_per_store,
    "approx_quantity_quantiles_by_category": approx.approx_quantity_quantiles_by_category,
    "approx_top_products": approx.approx_top_products,
    "stratified_sample_transactions": approx.stratified_sample_transactions,
    "load_batch_all_layers": loader.load_batch_all_layers,
    "replay_all_batches": loader.replay_all_batches,
    "resume_after_failure": loader.resume_after_failure,
    "seed_silver_tables": loader.seed_silver_tables,
    "register_layer_tables": loader.register_layer_tables,
    "scan_source": steps.scan_source,
    "scan_layer": steps.scan_layer,
    "scan_table": steps.scan_table,
    "append_batch": steps.append_batch,
    "replace_table": steps.replace_table,
    "temp_view": steps.temp_view,
    "seed_table": loader.seed_silver_tables,
    "register_external": loader.register_layer_tables,
    "select_rename": steps.select_rename,
    "audit_stamp": steps.audit_stamp,
    "fill_defaults": steps.fill_defaults,
    "require_not_null": steps.require_not_null,
    "filter_non_negative": steps.filter_non_negative,
    "filter_positive": steps.filter_positive,
    "filter_before_cutoff": steps.filter_before_cutoff,
    "detect_changes": steps.detect_changes,
    "join_products": steps.join_products,
    "join_customers": steps.join_customers,
    "join_stores": steps.join_stores,
    "star_join": gold.star_join_transactions,
    "merge_update_changed": steps.merge_update_changed,
    "merge_insert_new": steps.merge_insert_new,
    "dedup_transactions": bronze.bronze_transactions,
    "dedup_customers": bronze.bronze_customers,
    "group_by": gold.gold_sales_summary,
    "agg_sum": steps.sales_value,
    "agg_count": gold.gold_citywise_customers,
    "agg_avg": steps.sales_value,
    "rank_versions": steps.rank_versions,
    "latest_per_key": bronze.latest_product_versions,
    "preview": bronze.preview_latest_products,
    "title_case": steps.title_case,
    "trim_spaces": steps.trim_spaces,
    "cast_price": steps.cast_price,
    "conform_types": steps.conform_types,
    "stream_bronze_transactions": streams.stream_bronze_transactions,
    "stream_daily_sales_windows": streams.stream_daily_sales_windows,
    "stream_dimension_upserts": streams.stream_dimension_upserts,
}
