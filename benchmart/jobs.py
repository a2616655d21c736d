"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``root`` (one ``<table>.parquet`` per table), applies
the operators of this package and returns a lazy DataFrame. Jobs that write (loads,
exports, streams) write under the session's shared work folder and return what they
wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (classify, costs, extended, filters, history, keys, kpis, migration, panels, quality, raw, reliability, repairs,
                        star, trends, warehouse)
from .operators.flatten import star_flatten_inner
from .plans import dimensions, etl, export, increment, load, members, release, report
from .plans.store import Warehouse
from .schemas import FACT_BENCHMARK
from .session import materialize, new_run_dir
from .sources import workbooks
from .sources.tables import DIMENSIONS, Tables


def warehouse_flat(spark: SparkSession, root: str, keep_key: bool = False) -> DataFrame:
    """The flat measurement table of the warehouse folder ``root``."""
    t = Tables(spark, root)
    return star_flatten_inner(t.fact, t.dim_algorithm, t.dim_operation, t.dim_hardware, keep_key=keep_key)


def star_flatten_inner_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fact joined to its three dimensions: the sixteen flat columns plus sk_benchmark."""
    return warehouse_flat(spark, root, keep_key=True)


def latency_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and count of latency per algorithm and operation."""
    return panels.latency_summary(warehouse_flat(spark, root))


def latency_ci95_job(spark: SparkSession, root: str) -> DataFrame:
    """Half-width of the 95% Student-t interval of mean latency per algorithm and operation."""
    return panels.latency_ci95(warehouse_flat(spark, root))


def kem_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """ML-KEM algorithms ranked by mean encapsulation latency, with median, n and 95% interval."""
    return panels.kem_ranking(warehouse_flat(spark, root))


def security_vs_speed_job(spark: SparkSession, root: str) -> DataFrame:
    """Per algorithm and security level: latency, median key size, category and marker size."""
    return panels.security_vs_speed(warehouse_flat(spark, root))


def signature_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Sign and verify latency per signature algorithm, in ML-DSA and SLH-DSA series."""
    return panels.signature_comparison(warehouse_flat(spark, root))


def cloud_latency_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of latency per algorithm on cloud machines, ranked by median."""
    return panels.latency_distribution(warehouse_flat(spark, root), "cloud")


def local_latency_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of latency per algorithm on local machines, ranked by median."""
    return panels.latency_distribution(warehouse_flat(spark, root), "local")


def rsa_vs_mlkem_job(spark: SparkSession, root: str) -> DataFrame:
    """Key generation: RSA-2048 median against the mean of ML-KEM medians, and their ratio."""
    return panels.rsa_vs_mlkem(warehouse_flat(spark, root))


def median_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Algorithms in ascending order of median latency."""
    return panels.median_order(warehouse_flat(spark, root))


# ---- filters, presets and detail tables ----------------------------------------------

# Parameters of the registered example jobs.
EXAMPLE_ENVIRONMENTS = ["AWS EC2", "Azure", "Local"]
EXAMPLE_SELECTION = filters.Selection.of(
    environments=["AWS EC2", "Azure", "Local", "Google Cloud Platform"],
    operations=["encap", "keygen", "sign"], crypto_types=["ML-KEM", " ml-dsa ", "RSA"],
    latency_range=(0.0, 1000.0))
EXAMPLE_CATEGORIES = ["ML-KEM", " rsa ", "ECC"]
EXAMPLE_RANGE = (0.05, 5.0)
EXAMPLE_PAGE = 2


def filter_in_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose provider is one of the example environments."""
    return filters.filter_in(warehouse_flat(spark, root), "environment", EXAMPLE_ENVIRONMENTS).select("row_order")


def filter_crypto_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose normalised category is among the example categories."""
    return filters.filter_crypto_type(warehouse_flat(spark, root), EXAMPLE_CATEGORIES).select(
        "row_order", "crypto_type")


def filter_latency_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose latency lies in the example inclusive range."""
    return filters.filter_latency_range(warehouse_flat(spark, root), EXAMPLE_RANGE).select(
        "row_order", "response_ms")


def apply_filters_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the example dashboard selection, category normalised."""
    return filters.apply_filters(warehouse_flat(spark, root), EXAMPLE_SELECTION).select(
        *filters.APPLY_FILTERS_COLUMNS)


def filter_contains_any_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose algorithm names any of the default family markers."""
    return filters.filter_contains_any(warehouse_flat(spark, root)).select(
        "row_order", F.col("library").alias("value"))


def filter_env_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows on cloud machines."""
    return panels.filter_env_type(warehouse_flat(spark, root), "cloud").select(
        "row_order", "library", "environment", "environment_type", "response_ms")


def preset_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the instant-payments preset (ML-KEM-512 key operations)."""
    return filters.preset_payments(warehouse_flat(spark, root)).select(
        "row_order", "library", "operation", "response_ms")


def preset_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the digital-contracts preset (ML-DSA signature operations)."""
    return filters.preset_contracts(warehouse_flat(spark, root)).select(
        "row_order", "library", "operation", "response_ms")


def detail_kem_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail table of encapsulation rows."""
    return filters.detail_table(warehouse_flat(spark, root), "kem")


def detail_security_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail table of rows with a security level."""
    return filters.detail_table(warehouse_flat(spark, root), "security")


def detail_signature_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail table of signing and verifying rows."""
    return filters.detail_table(warehouse_flat(spark, root), "signature")


def detail_cloud_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail table of rows whose provider name mentions cloud."""
    return filters.detail_table(warehouse_flat(spark, root), "cloud")


def detail_local_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail table of rows whose provider name mentions local."""
    return filters.detail_table(warehouse_flat(spark, root), "local")


def detail_rsa_mlkem_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail table of RSA and ML-KEM rows."""
    return filters.detail_table(warehouse_flat(spark, root), "rsa_mlkem")


def detail_page_job(spark: SparkSession, root: str) -> DataFrame:
    """Second page of ten rows of the encapsulation detail table."""
    return filters.detail_page(filters.detail_table(warehouse_flat(spark, root), "kem"), EXAMPLE_PAGE)


# ---- headline indicators ---------------------------------------------------------------

def kpi_best_kem_job(spark: SparkSession, root: str) -> DataFrame:
    """ML-KEM algorithm of the single fastest encapsulation."""
    return kpis.kpi_best_kem(warehouse_flat(spark, root))


def kpi_best_signature_job(spark: SparkSession, root: str) -> DataFrame:
    """ML-DSA algorithm of the single fastest signing."""
    return kpis.kpi_best_signature(warehouse_flat(spark, root))


def kpi_max_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Largest latency and its label."""
    return kpis.kpi_max_latency(warehouse_flat(spark, root))


def kpi_algorithm_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct algorithms."""
    return kpis.kpi_algorithm_count(warehouse_flat(spark, root))


def kpi_hybrid_kem_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the ranked mean latencies of hybrid ML-KEM algorithms."""
    return kpis.kpi_hybrid_kem_latency(warehouse_flat(spark, root))


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The headline strip in one row."""
    return kpis.kpi_summary(warehouse_flat(spark, root))


def default_latency_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Default slider range: 0 to the 99th percentile latency."""
    return kpis.default_latency_range(warehouse_flat(spark, root))


def filter_options_job(spark: SparkSession, root: str) -> DataFrame:
    """Dropdown options of provider, algorithm, operation and environment type."""
    return kpis.filter_options(warehouse_flat(spark, root))


def active_value_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One line naming the algorithms, operations, levels and providers covered."""
    return kpis.active_value_summary(warehouse_flat(spark, root))


def latency_extent_job(spark: SparkSession, root: str) -> DataFrame:
    """Latency extent of the encapsulation detail table, for colour scaling."""
    return kpis.latency_extent(filters.detail_table(warehouse_flat(spark, root), "kem"))


def dataset_version_job(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent fingerprint of the flat table."""
    return kpis.dataset_version(warehouse_flat(spark, root))


# ---- warehouse statistics ---------------------------------------------------------------

def mean_latency_by_algorithm_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population deviation and rows per algorithm, family and operation."""
    t = Tables(spark, root)
    return warehouse.mean_latency_by_algorithm(t.fact, t.dim_algorithm, t.dim_operation)


def hybrid_overhead_by_algorithm_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean recorded hybrid overhead and its count per algorithm."""
    t = Tables(spark, root)
    return warehouse.hybrid_overhead_by_algorithm(t.fact, t.dim_algorithm)


def latency_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean latency and rows per provider and environment type, ranked."""
    t = Tables(spark, root)
    return warehouse.latency_by_provider(t.fact, t.dim_hardware)


def lower_median_by_algorithm_job(spark: SparkSession, root: str) -> DataFrame:
    """Lower median latency per algorithm."""
    t = Tables(spark, root)
    return warehouse.lower_median_by_algorithm(t.fact, t.dim_algorithm)


def latest_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The 10,000 newest flattened facts."""
    return warehouse.latest_facts(warehouse_flat(spark, root, keep_key=True))


def fastest_encap_algorithm_job(spark: SparkSession, root: str) -> DataFrame:
    """The algorithm with the lowest mean encapsulation latency."""
    t = Tables(spark, root)
    return warehouse.fastest_encap_algorithm(t.fact, t.dim_algorithm, t.dim_operation)


def fastest_n_job(spark: SparkSession, root: str) -> DataFrame:
    """The five algorithms with the lowest mean encapsulation latency."""
    t = Tables(spark, root)
    return warehouse.fastest_n(t.fact, t.dim_algorithm, t.dim_operation)


# ---- extended analyses ----------------------------------------------------------------

def latency_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p95, p99 and maximum latency per algorithm and operation."""
    return extended.latency_percentiles(warehouse_flat(spark, root))


def latency_percentiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based p50, p95, p99 per algorithm and operation for very large inputs."""
    return extended.latency_percentiles_approx(warehouse_flat(spark, root))


def sla_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    """Algorithm-operation pairs over the p99 budget or the signing budget."""
    return extended.sla_breaches(warehouse_flat(spark, root))


def vs_classic_pct_job(spark: SparkSession, root: str) -> DataFrame:
    """Each fact's latency change against RSA-2048 in the same cell."""
    t = Tables(spark, root)
    return extended.vs_classic_pct(t.fact, t.dim_algorithm, t.dim_operation)


def hybrid_overhead_pct_job(spark: SparkSession, root: str) -> DataFrame:
    """Each hybrid fact's latency change against its post-quantum component."""
    t = Tables(spark, root)
    return extended.hybrid_overhead_pct(t.fact, t.dim_algorithm, t.dim_operation)


def payload_sensitivity_job(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of latency on payload per algorithm and operation."""
    return extended.payload_sensitivity(warehouse_flat(spark, root))


def throughput_job(spark: SparkSession, root: str) -> DataFrame:
    """Operations per second per algorithm, operation and payload."""
    return extended.throughput(warehouse_flat(spark, root))


def machine_speedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Machines ranked per algorithm and operation by mean latency, against the fastest."""
    return extended.machine_speedup(warehouse_flat(spark, root))


def compare_libraries_job(spark: SparkSession, root: str) -> DataFrame:
    """RSA-2048 against ML-KEM-512 per functional operation."""
    return extended.compare_libraries(warehouse_flat(spark, root))


# ---- derived label columns --------------------------------------------------------------

def infer_crypto_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical category of every algorithm name."""
    return classify.algorithm_crypto_type(Tables(spark, root).table("dim_algorithm"))


def ranking_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranking colour category of every algorithm name."""
    return classify.algorithm_ranking_category(Tables(spark, root).table("dim_algorithm"))


def tradeoff_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade-off panel category of every algorithm name."""
    return classify.algorithm_tradeoff_category(Tables(spark, root).table("dim_algorithm"))


def security_ordinal_job(spark: SparkSession, root: str) -> DataFrame:
    """NIST-scale position of every algorithm's security level."""
    return classify.algorithm_security_ordinal(Tables(spark, root).table("dim_algorithm"))


def infer_environment_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Environment type inferred from every provider name."""
    return classify.hardware_environment_type(Tables(spark, root).table("dim_hardware"))


def functional_operation_job(spark: SparkSession, root: str) -> DataFrame:
    """Functional equivalent of every operation."""
    return classify.operation_functional(Tables(spark, root).table("dim_operation"))


def key_size_weight_job(spark: SparkSession, root: str) -> DataFrame:
    """Marker size of every fact's key size."""
    return classify.fact_key_size_weight(Tables(spark, root).fact)


def format_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Brazilian-style labels of every fact's latency, overhead and iterations."""
    return classify.fact_metric_labels(Tables(spark, root).fact)


# ---- reference SQL of the parameterised example jobs --------------------------------

FILTER_IN_SQL = filters.with_flat(
    "SELECT row_order FROM flat WHERE environment IN " + filters.in_list_sql(EXAMPLE_ENVIRONMENTS))
FILTER_CRYPTO_TYPE_SQL = filters.with_flat(
    "SELECT row_order, " + filters.normalize_category_sql("crypto_type") + " AS crypto_type FROM flat WHERE "
    + filters.normalize_category_sql("crypto_type") + " IN "
    + filters.in_list_sql(sorted({filters._normalize_category_text(c) for c in EXAMPLE_CATEGORIES})))
FILTER_LATENCY_RANGE_SQL = filters.with_flat(
    f"SELECT row_order, response_ms FROM flat WHERE response_ms BETWEEN {EXAMPLE_RANGE[0]!r} AND {EXAMPLE_RANGE[1]!r}")
APPLY_FILTERS_SQL = filters.apply_filters_sql(EXAMPLE_SELECTION)
DETAIL_PAGE_SQL = filters.with_flat(f"""
SELECT CAST(row_number() OVER (ORDER BY response_ms NULLS LAST, row_order) AS INTEGER) AS position, *
FROM (SELECT row_order, library, operation, response_ms, security_level, environment FROM flat
      WHERE lower(operation) = 'encap'
      ORDER BY response_ms NULLS LAST, row_order
      LIMIT {filters.PAGE_SIZE} OFFSET {(EXAMPLE_PAGE - 1) * filters.PAGE_SIZE})
""")


# ---- raw workbooks and the full load ------------------------------------------------------

def _raw(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    t = Tables(spark, root)
    return workbooks.scan_raw_workbooks(t.table("bench_raw"), t.table("bench_files"), columns=columns)


def _raw_canonical(spark: SparkSession, root: str) -> DataFrame:
    rows = Tables(spark, root).table("bench_raw")
    return raw.canonicalize_raw(_raw(spark, root, raw.alias_sources(rows.columns)))


def _dims(t: Tables) -> dict[str, DataFrame]:
    return {"dim_algorithm": t.dim_algorithm, "dim_operation": t.dim_operation, "dim_hardware": t.dim_hardware}


def scan_raw_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw measurement rows of qualifying workbooks, as text; workbooks lacking the sheet are recorded."""
    listing = Tables(spark, root).table("bench_files")
    Warehouse(spark, new_run_dir(spark, "scan")).write("skipped_files", workbooks.skipped_raw_files(listing))
    return _raw(spark, root).select(*workbooks.RAW_TEXT_COLUMNS)


def canonicalize_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows under flat column names, text unchanged."""
    return _raw_canonical(spark, root)


def infer_missing_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Category and environment type after per-file inference."""
    return raw.infer_missing_columns(_raw_canonical(spark, root)).select(
        "source_file", "row_index", "crypto_type", "environment_type")


def normalize_flat_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw numbers parsed and the category normalised."""
    df = raw.normalize_flat(raw.infer_missing_columns(_raw_canonical(spark, root)))
    return df.select("source_file", "row_index", "crypto_type", *raw.NUMERIC_FLAT)


def drop_incomplete_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with both an algorithm and an operation."""
    return raw.drop_incomplete(_raw_canonical(spark, root)).select(
        "source_file", "row_index", "library", "operation")


def fact_measures_job(spark: SparkSession, root: str) -> DataFrame:
    """The six raw measures coerced to fact types."""
    return raw.fact_measures(_raw(spark, root, [header for header, _, _ in raw.FACT_MEASURES]))


def normalize_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalised category of every raw row."""
    return classify.raw_category(_raw(spark, root, ["tipo_cripto"]))


def extract_family_job(spark: SparkSession, root: str) -> DataFrame:
    """Family label of every raw row."""
    return classify.raw_family(_raw(spark, root, ["algoritmo", "tipo_cripto"]))


KEY_HEADERS = ["algoritmo", "operacao", "Provedor", "processador"]


def resolve_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose three keys resolve, with their surrogate keys."""
    t = Tables(spark, root)
    return keys.resolve_surrogate_keys(_raw(spark, root, KEY_HEADERS), t.dim_algorithm, t.dim_operation,
                                       t.dim_hardware)


def unresolved_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a failed lookup, and which lookups failed."""
    t = Tables(spark, root)
    return keys.unresolved_rows(_raw(spark, root, KEY_HEADERS), t.dim_algorithm, t.dim_operation, t.dim_hardware)


def top_unresolved_hardware_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent provider/CPU pairs among rejected rows."""
    return keys.top_unresolved_hardware(unresolved_rows_job(spark, root))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return etl.classify_raw(t.table("bench_raw"), t.table("bench_files"), _dims(t))


def assign_fact_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys of the accepted raw rows, in file and row order."""
    acc = _classified(spark, root).where(F.col("reason").isNull())
    return keys.assign_fact_keys(acc).select("source_file", "row_index", "sk_benchmark")


def raw_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the full load, written and read back."""
    wh = Warehouse(spark, new_run_dir(spark, "quarantine"))
    wh.write("raw_rejects", etl.raw_rejects(_classified(spark, root)))
    return wh.read("raw_rejects")


def run_etl_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table written by a full load into a new warehouse folder."""
    t = Tables(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    result = etl.run_etl(spark, wh, t.table("bench_raw"), t.table("bench_files"), _dims(t))
    if result.status != "ok":
        raise RuntimeError(result.message)
    return wh.read("fact_benchmark")


def seed_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Star tables of a new warehouse after seeding, with the rows added."""
    t = Tables(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return etl.seed_dimensions(spark, wh, _dims(t))


def bootstrap_if_empty_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after a start-up that loads only when it is empty."""
    t = Tables(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return etl.bootstrap_if_empty(spark, wh, t.path("fact_benchmark"), t.table("bench_raw"),
                                  t.table("bench_files"), _dims(t))


def validate_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Reject reason of every fact; rejects and clean facts are written."""
    fact = Tables(spark, root).fact
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    etl.quarantine_facts(wh, fact)
    return etl.validate_facts(fact).select("sk_benchmark", "latencia_ms", "reject_reason")


def upsert_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every dimension row after upserting the raw natural keys."""
    t = Tables(spark, root)
    out = dimensions.upsert_dimensions(t.table("bench_raw"), t.table("dim_algorithm"), t.table("dim_operation"),
                                       t.table("dim_hardware"))
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    for name in ("dim_algorithm", "dim_operation", "dim_hardware"):
        wh.write(name, out[name])
    return out["report"]


def coverage_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per algorithm and machine before and after a candidate load."""
    t = Tables(spark, root)
    new = etl.accepted_facts(_classified(spark, root))
    return etl.coverage_check(t.table("dim_algorithm"), t.table("dim_hardware"), t.fact, new)


def etl_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recent load runs from the stage log."""
    return etl.etl_audit(Tables(spark, root).table("etl_log"))


def load_flat_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean flat table from the first available source."""
    return load.load_flat(spark, root).df


def load_increment_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after loading every delivered workbook incrementally into a new warehouse folder."""
    t = Tables(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    increment.load_increment(spark, wh, t.table("bench_raw"), t.table("bench_files"), _dims(t))
    return increment.loaded_facts(spark, wh)


def repair_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Refused raw rows after a second, lenient pass; repaired facts and the remaining rejects are written."""
    t = Tables(spark, root)
    rows = etl.classify_raw(t.table("bench_raw"), t.table("bench_files"), _dims(t), with_names=True)
    found = materialize(repairs.repair_rejects(rows, _dims(t)), "second-pass")
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    measures = [name for _, name, _ in raw.FACT_MEASURES]
    wh.write("repaired_facts", found.where("repaired").select(*raw.LINEAGE, *trends.SERIES, *measures))
    wh.write("raw_rejects", found.where("not repaired").select(
        *raw.LINEAGE, F.col("remaining_reason").alias("reason"), F.col("_latency_text").alias("latencia_ms")))
    return found.select(*raw.LINEAGE, "reason", "repaired", "remaining_reason", *trends.SERIES, "latencia_ms")


def quality_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality metrics of every delivered raw workbook, appended to a quality table with the run's id."""
    t = Tables(spark, root)
    metrics = quality.quality_metrics(t.table("bench_raw"), t.table("bench_files"), _classified(spark, root))
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    rows = metrics.withColumn("run_id", F.lit(uuid.uuid4().hex))
    wh.append("quality_metrics", rows)
    return wh.read_log("quality_metrics", rows.schema).drop("run_id")


def latency_regressions_job(spark: SparkSession, root: str) -> DataFrame:
    """Algorithms that became slower or faster on the same machine from month to month."""
    accepted = _classified(spark, root).where("reason is null")
    return trends.latency_regressions(accepted, Tables(spark, root).table("bench_files"))


def latency_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected latency of every algorithm and operation on every machine, measured there or not."""
    return trends.latency_estimates(Tables(spark, root).fact)


def migration_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """The fastest replacement of every classical algorithm per machine, use and least security level."""
    t = Tables(spark, root)
    return migration.migration_plan(t.fact, t.table("dim_algorithm"), t.table("dim_operation"))


LATENCY_REGRESSIONS_SQL = etl.CLASSIFIED_SQL + trends.LATENCY_REGRESSIONS_BODY_SQL
REPAIR_REJECTS_SQL = etl.CLASSIFIED_SQL + repairs.REPAIR_REJECTS_BODY_SQL
QUALITY_METRICS_SQL = etl.CLASSIFIED_SQL + quality.QUALITY_METRICS_BODY_SQL
LOAD_INCREMENT_SQL = etl.CLASSIFIED_SQL + increment.LOAD_INCREMENT_BODY_SQL


# ---- care of the warehouse, reliability of measurements --------------------------------------

def merge_duplicate_members_job(spark: SparkSession, root: str) -> DataFrame:
    """All facts after duplicate dimension members were merged; facts and dimensions are replaced together."""
    t = Tables(spark, root)
    merged = members.merge_duplicate_members(t.fact, {n: t.table(n) for n in DIMENSIONS})
    star_version = Warehouse(spark, new_run_dir(spark, "warehouse")).write_together("star", merged)
    return spark.read.parquet(f"{star_version}/fact_benchmark")


def release_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The facts after a full load that replaces them only if no algorithm disappears from a machine."""
    t = Tables(spark, root)
    production, staged = [Warehouse(spark, new_run_dir(spark, name)) for name in ("warehouse", "candidate")]
    production.write("fact_benchmark", t.fact)
    result = etl.run_etl(spark, staged, t.table("bench_raw"), t.table("bench_files"), _dims(t))
    if result.status != "ok":
        raise RuntimeError(result.message)
    release.release_facts(production, staged.read("fact_benchmark", FACT_BENCHMARK), t.table("dim_algorithm"), t.table("dim_hardware"))
    return production.read("fact_benchmark")


def screen_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Measurements far outside the usual latency of equal work; the others become a clean fact table."""
    fact = Tables(spark, root).fact
    flagged = reliability.with_outlier_flag(fact)
    outliers = flagged.where("is_outlier").select("sk_benchmark", "latencia_ms", "n", "median_ms", "lower_ms", "upper_ms")
    version = Warehouse(spark, new_run_dir(spark, "warehouse")).write_together("screened", {
        "fact_benchmark": flagged.where("not is_outlier").select(*fact.columns), "quarantine": outliers})
    return spark.read.parquet(f"{version}/quarantine")


def measurement_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Measurements still missing per algorithm, operation and machine."""
    t = Tables(spark, root)
    return reliability.measurement_plan(t.fact, t.table("dim_hardware"))


def ranking_confidence_job(spark: SparkSession, root: str) -> DataFrame:
    """Algorithms ranked per machine and operation, with the probability of really being the fastest."""
    t = Tables(spark, root)
    return reliability.ranking_confidence(t.fact, t.table("dim_algorithm"))


# ---- star workbooks ----------------------------------------------------------------------

def latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """The most recently modified star workbook."""
    return workbooks.latest_snapshot(Tables(spark, root).table("bench_files"))


def snapshot_info_job(spark: SparkSession, root: str) -> DataFrame:
    """Sheets and row counts of the latest star workbook."""
    t = Tables(spark, root)
    dims = {n: t.table(n) for n in ("dim_algorithm", "dim_operation", "dim_hardware")}
    return workbooks.snapshot_info(t.table("bench_files"), t.table("sheet_facts"), dims)


def scan_star_workbook_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact sheet of the latest star workbook."""
    t = Tables(spark, root)
    return workbooks.scan_star_workbook(t.table("sheet_facts"), t.table("bench_files"))


def fact_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every fact across the delivered star workbooks, written as a history table."""
    t = Tables(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.write("fact_history", history.fact_history(t.table("sheet_facts"), t.table("bench_files")))
    return wh.read("fact_history")


def _star_left(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return star.star_flatten_left(t.table("sheet_facts"), t.table("bench_files"), t.table("dim_algorithm"),
                                  t.table("dim_operation"), t.table("dim_hardware"))


def star_flatten_left_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact sheet of the latest star workbook left-joined to its dimension sheets."""
    return _star_left(spark, root)


def workbook_rename_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest star workbook under flat names with zero-filled numbers."""
    return star.workbook_rename_fill(_star_left(spark, root))


def resource_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Memory and CPU use per algorithm from the latest star workbook."""
    return star.resource_usage(_star_left(spark, root))


# ---- cloud cost model ----------------------------------------------------------------------

EXAMPLE_MONTHLY_OPS = costs.DEFAULT_MONTHLY_OPS


def _hardware_environments(t: Tables) -> DataFrame:
    """Distinct providers of the machine dimension, in order of first key."""
    return t.table("dim_hardware").groupBy(F.col("provider").alias("environment")).agg(
        F.min("sk_hardware").alias("order")).where(F.col("environment").isNotNull())


def provider_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """The price book after overlaying the latest pricing file."""
    return costs.provider_prices(Tables(spark, root).table("price_files"))


def unit_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Price per vCPU-second of providers not billed as VPS."""
    return costs.unit_prices(provider_prices_job(spark, root))


def select_providers_job(spark: SparkSession, root: str) -> DataFrame:
    """Priced providers matched by the machine dimension's provider names."""
    t = Tables(spark, root)
    return costs.select_providers(costs.provider_prices(t.table("price_files")), _hardware_environments(t))


def _demand(spark: SparkSession, root: str, prices: DataFrame) -> DataFrame:
    settings = costs.cost_settings(prices)
    return costs.vcpu_demand(warehouse_flat(spark, root), EXAMPLE_MONTHLY_OPS, settings["vcpu_per_op"])


def _cost_inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    prices = costs.price_book(t.table("price_files"))
    selected = costs.select_providers(prices, _hardware_environments(t))
    return _demand(spark, root, prices), costs.selected_provider_settings(prices, selected)


def vcpu_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly vCPU-seconds per crypto category at a billion operations."""
    return _demand(spark, root, costs.price_book(Tables(spark, root).table("price_files")))


def vps_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost on VPS-billed providers with free-tier hours."""
    demand, providers = _cost_inputs(spark, root)
    return costs.vps_cost(demand, providers, "free").select(
        "provider", "category", "mean_hours", "p95_hours", "cost_mean_usd", "cost_p95_usd", "is_missing_price")


def cpu_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost on providers billed per vCPU-second."""
    demand, providers = _cost_inputs(spark, root)
    return costs.cpu_cost(demand, providers).select(
        "provider", "category", "unit_price", "cost_mean_usd", "cost_p95_usd", "is_missing_price")


def cloud_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost per category and selected provider by billing model."""
    demand, providers = _cost_inputs(spark, root)
    return costs.cloud_cost(demand, providers).select(
        "provider", "category", "pricing_model", "cost_mean_usd", "cost_p95_usd", "is_missing_price")


def cost_per_million_ops_job(spark: SparkSession, root: str) -> DataFrame:
    """Cloud cost per million operations, per provider and crypto category."""
    demand, providers = _cost_inputs(spark, root)
    return costs.cost_per_million_ops(costs.cloud_cost(demand, providers), EXAMPLE_MONTHLY_OPS)


# ---- reports ----------------------------------------------------------------------------

def report_panels_job(spark: SparkSession, root: str) -> DataFrame:
    """Visibility and size of the six panels for the example selection."""
    return report.report_panels(warehouse_flat(spark, root), EXAMPLE_SELECTION, persist=False).visibility


def batch_dashboard_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Panel visibility, sizes and fastest ML-KEM per saved request."""
    return report.batch_dashboard_requests(warehouse_flat(spark, root), Tables(spark, root).table("dashboard_requests"))


def startup_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count and visibility of every part of the start-up report."""
    return report.startup_report_frame(spark, root)


REPORT_PANELS_SQL = report.report_panels_sql(EXAMPLE_SELECTION)
BATCH_DASHBOARD_REQUESTS_SQL = report.batch_dashboard_requests_sql()


# ---- exports ------------------------------------------------------------------------------

def export_star_job(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of a dated star-schema snapshot."""
    t = Tables(spark, root)
    tables = {n: t.table(n) for n in export.EXPORT_ORDER}
    return export.export_star(spark, tables, new_run_dir(spark, "snapshots"))


def export_detail_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The signing detail table written as CSV and read back."""
    detail = filters.detail_table(warehouse_flat(spark, root), "signature").drop("row_order")
    path = export.export_csv(detail, new_run_dir(spark, "export") + "/detail_signature.csv")
    return export.read_csv_text(spark, path, detail.columns)


def _vcpu_demand_sql() -> str:
    from .functions.sql import lower_strip_sql
    ops = float(EXAMPLE_MONTHLY_OPS)
    return filters.with_flat(f"""
, latest AS (SELECT body FROM price_files ORDER BY modified_at DESC, path LIMIT 1)
, setting AS (SELECT CASE WHEN json_valid(body)
                          THEN try_cast(json_extract_string(body, '$.cost_model.assumed_vcpu_per_operation') AS DOUBLE)
                     END AS v FROM latest)
, vpo AS (SELECT coalesce((SELECT CASE WHEN v > 0 THEN v END FROM setting), 1.0) AS vpo)
SELECT category, mean_ms, p95_ms,
       CASE WHEN mean_ms IS NOT NULL THEN greatest(mean_ms, 0.0) / 1000.0 * {ops!r} * vpo END AS req_mean_vcpu_s,
       CASE WHEN p95_ms IS NOT NULL THEN greatest(p95_ms, 0.0) / 1000.0 * {ops!r} * vpo END AS req_p95_vcpu_s
FROM (SELECT {lower_strip_sql('crypto_type')} AS category, avg(response_ms) AS mean_ms,
             quantile_cont(response_ms, 0.95) AS p95_ms
      FROM flat GROUP BY 1), vpo
""")


VCPU_DEMAND_SQL = _vcpu_demand_sql()
