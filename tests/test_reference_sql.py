"""Every job with a reference query returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from benchmart import jobs
from benchmart.operators import (classify, extended, filters, flatten, history, keys, kpis, migration, panels, raw, reliability,
                                 star, warehouse)
from benchmart.plans import dimensions, etl, export, load, members, release
from benchmart.sources import workbooks

from .conftest import assert_matches_sql, data_dir, duck

CASES = {
    "star_flatten_inner": (jobs.star_flatten_inner_job, flatten.STAR_FLATTEN_INNER_SQL),
    "latency_summary": (jobs.latency_summary_job, panels.LATENCY_SUMMARY_SQL),
    "latency_ci95": (jobs.latency_ci95_job, panels.LATENCY_CI95_SQL),
    "kem_ranking": (jobs.kem_ranking_job, panels.KEM_RANKING_SQL),
    "security_vs_speed": (jobs.security_vs_speed_job, panels.SECURITY_VS_SPEED_SQL),
    "signature_comparison": (jobs.signature_comparison_job, panels.SIGNATURE_COMPARISON_SQL),
    "cloud_latency_distribution": (jobs.cloud_latency_distribution_job, panels.CLOUD_LATENCY_DISTRIBUTION_SQL),
    "local_latency_distribution": (jobs.local_latency_distribution_job, panels.LOCAL_LATENCY_DISTRIBUTION_SQL),
    "rsa_vs_mlkem": (jobs.rsa_vs_mlkem_job, panels.RSA_VS_MLKEM_SQL),
    "median_order": (jobs.median_order_job, panels.MEDIAN_ORDER_SQL),
    "filter_in": (jobs.filter_in_job, jobs.FILTER_IN_SQL),
    "filter_crypto_type": (jobs.filter_crypto_type_job, jobs.FILTER_CRYPTO_TYPE_SQL),
    "filter_latency_range": (jobs.filter_latency_range_job, jobs.FILTER_LATENCY_RANGE_SQL),
    "apply_filters": (jobs.apply_filters_job, jobs.APPLY_FILTERS_SQL),
    "filter_contains_any": (jobs.filter_contains_any_job, filters.FILTER_CONTAINS_ANY_SQL),
    "filter_env_type": (jobs.filter_env_type_job, filters.FILTER_ENV_TYPE_CLOUD_SQL),
    "preset_payments": (jobs.preset_payments_job, filters.PRESET_PAYMENTS_SQL),
    "preset_contracts": (jobs.preset_contracts_job, filters.PRESET_CONTRACTS_SQL),
    "detail_kem": (jobs.detail_kem_job, filters.DETAIL_KEM_SQL),
    "detail_security": (jobs.detail_security_job, filters.DETAIL_SECURITY_SQL),
    "detail_signature": (jobs.detail_signature_job, filters.DETAIL_SIGNATURE_SQL),
    "detail_cloud": (jobs.detail_cloud_job, filters.DETAIL_CLOUD_SQL),
    "detail_local": (jobs.detail_local_job, filters.DETAIL_LOCAL_SQL),
    "detail_rsa_mlkem": (jobs.detail_rsa_mlkem_job, filters.DETAIL_RSA_MLKEM_SQL),
    "detail_page": (jobs.detail_page_job, jobs.DETAIL_PAGE_SQL),
    "kpi_best_kem": (jobs.kpi_best_kem_job, kpis.KPI_BEST_KEM_SQL),
    "kpi_best_signature": (jobs.kpi_best_signature_job, kpis.KPI_BEST_SIGNATURE_SQL),
    "kpi_max_latency": (jobs.kpi_max_latency_job, kpis.KPI_MAX_LATENCY_SQL),
    "kpi_algorithm_count": (jobs.kpi_algorithm_count_job, kpis.KPI_ALGORITHM_COUNT_SQL),
    "kpi_hybrid_kem_latency": (jobs.kpi_hybrid_kem_latency_job, kpis.KPI_HYBRID_KEM_LATENCY_SQL),
    "kpi_summary": (jobs.kpi_summary_job, kpis.KPI_SUMMARY_SQL),
    "default_latency_range": (jobs.default_latency_range_job, kpis.DEFAULT_LATENCY_RANGE_SQL),
    "filter_options": (jobs.filter_options_job, kpis.FILTER_OPTIONS_SQL),
    "active_value_summary": (jobs.active_value_summary_job, kpis.ACTIVE_VALUE_SUMMARY_SQL),
    "latency_extent": (jobs.latency_extent_job, kpis.LATENCY_EXTENT_KEM_SQL),
    "mean_latency_by_algorithm": (jobs.mean_latency_by_algorithm_job, warehouse.MEAN_LATENCY_BY_ALGORITHM_SQL),
    "hybrid_overhead_by_algorithm": (jobs.hybrid_overhead_by_algorithm_job, warehouse.HYBRID_OVERHEAD_BY_ALGORITHM_SQL),
    "latency_by_provider": (jobs.latency_by_provider_job, warehouse.LATENCY_BY_PROVIDER_SQL),
    "lower_median_by_algorithm": (jobs.lower_median_by_algorithm_job, warehouse.LOWER_MEDIAN_BY_ALGORITHM_SQL),
    "latest_facts": (jobs.latest_facts_job, warehouse.LATEST_FACTS_SQL),
    "fastest_encap_algorithm": (jobs.fastest_encap_algorithm_job, warehouse.FASTEST_ENCAP_ALGORITHM_SQL),
    "fastest_n": (jobs.fastest_n_job, warehouse.FASTEST_N_SQL),
    "latency_percentiles": (jobs.latency_percentiles_job, extended.LATENCY_PERCENTILES_SQL),
    "sla_breaches": (jobs.sla_breaches_job, extended.SLA_BREACHES_SQL),
    "vs_classic_pct": (jobs.vs_classic_pct_job, extended.VS_CLASSIC_PCT_SQL),
    "hybrid_overhead_pct": (jobs.hybrid_overhead_pct_job, extended.HYBRID_OVERHEAD_PCT_SQL),
    "payload_sensitivity": (jobs.payload_sensitivity_job, extended.PAYLOAD_SENSITIVITY_SQL),
    "throughput": (jobs.throughput_job, extended.THROUGHPUT_SQL),
    "compare_libraries": (jobs.compare_libraries_job, extended.COMPARE_LIBRARIES_SQL),
    "machine_speedup": (jobs.machine_speedup_job, extended.MACHINE_SPEEDUP_SQL),
    "infer_crypto_type": (jobs.infer_crypto_type_job, classify.INFER_CRYPTO_TYPE_SQL),
    "ranking_category": (jobs.ranking_category_job, classify.RANKING_CATEGORY_SQL),
    "tradeoff_category": (jobs.tradeoff_category_job, classify.TRADEOFF_CATEGORY_SQL),
    "security_ordinal": (jobs.security_ordinal_job, classify.SECURITY_ORDINAL_SQL),
    "infer_environment_type": (jobs.infer_environment_type_job, classify.INFER_ENVIRONMENT_TYPE_SQL),
    "functional_operation": (jobs.functional_operation_job, classify.FUNCTIONAL_OPERATION_SQL),
    "key_size_weight": (jobs.key_size_weight_job, classify.KEY_SIZE_WEIGHT_SQL),
    "format_metrics": (jobs.format_metrics_job, classify.FORMAT_METRICS_SQL),
    "scan_raw_workbooks": (jobs.scan_raw_workbooks_job, workbooks.SCAN_RAW_WORKBOOKS_SQL),
    "canonicalize_raw": (jobs.canonicalize_raw_job, raw.CANONICALIZE_RAW_SQL),
    "infer_missing_columns": (jobs.infer_missing_columns_job, raw.INFER_MISSING_COLUMNS_SQL),
    "normalize_flat": (jobs.normalize_flat_job, raw.NORMALIZE_FLAT_SQL),
    "drop_incomplete": (jobs.drop_incomplete_job, raw.DROP_INCOMPLETE_SQL),
    "fact_measures": (jobs.fact_measures_job, raw.FACT_MEASURES_SQL),
    "normalize_category": (jobs.normalize_category_job, classify.NORMALIZE_CATEGORY_SQL),
    "extract_family": (jobs.extract_family_job, classify.EXTRACT_FAMILY_SQL),
    "resolve_surrogate_keys": (jobs.resolve_surrogate_keys_job, keys.RESOLVE_SURROGATE_KEYS_SQL),
    "unresolved_rows": (jobs.unresolved_rows_job, keys.UNRESOLVED_ROWS_SQL),
    "top_unresolved_hardware": (jobs.top_unresolved_hardware_job, keys.TOP_UNRESOLVED_HARDWARE_SQL),
    "assign_fact_keys": (jobs.assign_fact_keys_job, etl.ASSIGN_FACT_KEYS_SQL),
    "raw_rejects": (jobs.raw_rejects_job, etl.RAW_REJECTS_SQL),
    "run_etl": (jobs.run_etl_job, etl.RUN_ETL_SQL),
    "bootstrap_if_empty": (jobs.bootstrap_if_empty_job, etl.BOOTSTRAP_IF_EMPTY_SQL),
    "validate_facts": (jobs.validate_facts_job, etl.VALIDATE_FACTS_SQL),
    "upsert_dimensions": (jobs.upsert_dimensions_job, dimensions.UPSERT_DIMENSIONS_SQL),
    "coverage_check": (jobs.coverage_check_job, etl.COVERAGE_CHECK_SQL),
    "etl_audit": (jobs.etl_audit_job, etl.ETL_AUDIT_SQL),
    "load_flat": (jobs.load_flat_job, load.LOAD_FLAT_RAW_SQL),
    "latest_snapshot": (jobs.latest_snapshot_job, workbooks.LATEST_SNAPSHOT_SQL),
    "snapshot_info": (jobs.snapshot_info_job, workbooks.SNAPSHOT_INFO_SQL),
    "scan_star_workbook": (jobs.scan_star_workbook_job, workbooks.SCAN_STAR_WORKBOOK_SQL),
    "star_flatten_left": (jobs.star_flatten_left_job, star.STAR_FLATTEN_LEFT_SQL),
    "workbook_rename_fill": (jobs.workbook_rename_fill_job, star.WORKBOOK_RENAME_FILL_SQL),
    "resource_usage": (jobs.resource_usage_job, star.RESOURCE_USAGE_SQL),
    "report_panels": (jobs.report_panels_job, jobs.REPORT_PANELS_SQL),
    "batch_dashboard_requests": (jobs.batch_dashboard_requests_job, jobs.BATCH_DASHBOARD_REQUESTS_SQL),
    "load_increment": (jobs.load_increment_job, jobs.LOAD_INCREMENT_SQL),
    "repair_rejects": (jobs.repair_rejects_job, jobs.REPAIR_REJECTS_SQL),
    "quality_metrics": (jobs.quality_metrics_job, jobs.QUALITY_METRICS_SQL),
    "latency_regressions": (jobs.latency_regressions_job, jobs.LATENCY_REGRESSIONS_SQL),
    "migration_plan": (jobs.migration_plan_job, migration.MIGRATION_PLAN_SQL),
    "fact_history": (jobs.fact_history_job, history.FACT_HISTORY_SQL),
    "merge_duplicate_members": (jobs.merge_duplicate_members_job, members.MERGE_DUPLICATE_MEMBERS_SQL),
    "release_facts": (jobs.release_facts_job, release.RELEASE_FACTS_SQL),
    "screen_outliers": (jobs.screen_outliers_job, reliability.SCREEN_OUTLIERS_SQL),
    "measurement_plan": (jobs.measurement_plan_job, reliability.MEASUREMENT_PLAN_SQL),
    "export_star": (jobs.export_star_job, export.EXPORT_STAR_SQL),
    "vcpu_demand": (jobs.vcpu_demand_job, jobs.VCPU_DEMAND_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    import os
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), con, sql)
