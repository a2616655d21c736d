"""The full load of raw measurements into the warehouse, and the jobs around it.

``run_etl`` reads the delivered raw rows, resolves the dimension keys, coerces the
measures, splits accepted rows from rejects, numbers the facts and replaces the fact
table atomically. Only counts come back to the driver (through observations of the
writes), and every stage is appended to the stage log.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import lower_strip, strip, to_num
from ..operators.keys import LINEAGE, assign_fact_keys, dimension_lookups
from ..operators.keys import with_lookups
from ..operators.raw import fact_measures_select_sql, measure_columns
from ..schemas import DIM_ALGORITHM, DIM_HARDWARE, DIM_OPERATION, FACT_BENCHMARK, STAR_TABLES
from ..session import broadcast_if_small, materialize, release
from ..sources.workbooks import raw_workbook_files, scan_raw_workbooks, skipped_raw_files
from .seeds import SEED_ALGORITHMS, SEED_HARDWARE, SEED_OPERATIONS
from .store import Warehouse

DIMENSION_KEYS = {"dim_algorithm": "sk_algorithm", "dim_operation": "sk_operation", "dim_hardware": "sk_hardware"}
# Raw headers the load reads.
CLASSIFY_HEADERS = ["algoritmo", "operacao", "Provedor", "processador", "payload_kb", "latencia_ms",
                    "tamanho_chave_bytes", "iteracoes", "vs_classico_pct", "overhead_hibrido_pct"]
REJECT_REASONS = ["unresolved_algorithm", "unresolved_operation", "unresolved_hardware", "null_latency",
                  "out_of_range"]

ETL_LOG = T.StructType([
    T.StructField("session_id", T.StringType(), False),
    T.StructField("stage_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("records_processed", T.LongType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("logged_at", T.TimestampNTZType(), False),
])
REJECTS = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("row_index", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("latencia_ms", T.StringType()),
])


def seed_frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "dim_algorithm": spark.createDataFrame(SEED_ALGORITHMS, DIM_ALGORITHM),
        "dim_operation": spark.createDataFrame(SEED_OPERATIONS, DIM_OPERATION),
        "dim_hardware": spark.createDataFrame(SEED_HARDWARE, DIM_HARDWARE),
    }


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def seed_dimensions(spark: SparkSession, wh: Warehouse, current: dict[str, DataFrame] | None = None) -> DataFrame:
    """Create the four star tables if absent and add seed rows whose keys are missing.

    ``current`` optionally gives the existing dimension rows (an imported warehouse).
    Rerunnable: a second run adds nothing. Returns one row per table with its row count
    and the number of seed rows added.
    """
    current = current or {}
    added = None
    writes = []
    for name, seed in seed_frames(spark).items():
        key = DIMENSION_KEYS[name]
        schema = STAR_TABLES[name]
        exists = wh.exists(name)
        if exists:
            have = wh.read(name)
        elif name in current:
            have = _conform(current[name], schema)
        else:
            have = spark.createDataFrame([], schema)
        missing = seed.join(have.select(key), key, "left_anti")
        if not exists or missing.limit(1).count() > 0:
            writes.append((name, _conform(have.unionByName(missing), schema)))
        n = missing.agg(F.count("*").alias("n_seeded")).select(F.lit(name).alias("table_name"), "n_seeded")
        added = n if added is None else added.unionByName(n)
    if not wh.exists("fact_benchmark"):
        writes.append(("fact_benchmark", spark.createDataFrame([], FACT_BENCHMARK)))
    write_all(wh, writes)
    counts = None
    for name in STAR_TABLES:
        c = wh.read(name).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(added, "table_name", "left").select(
        "table_name", "n_rows", F.coalesce("n_seeded", F.lit(0)).cast("bigint").alias("n_seeded"))


def create_star_tables(spark: SparkSession, wh: Warehouse, current: dict[str, DataFrame] | None = None) -> None:
    """Create the star tables that are absent: dimensions from ``current``, else from the seed rows.

    Dimensions that exist stay as they are, so a load resolves its rows against the same keys
    as every other job.
    """
    seeds = {**seed_frames(spark), "fact_benchmark": spark.createDataFrame([], FACT_BENCHMARK)}
    write_all(wh, [(name, _conform((current or {}).get(name, seed), STAR_TABLES[name]))
                   for name, seed in seeds.items() if not wh.exists(name)])


def write_all(wh: Warehouse, writes: list[tuple[str, DataFrame]]) -> None:
    """Write independent small tables concurrently: each is its own Spark job, submitted
    from its own thread so that one-task jobs share the cluster instead of queueing."""
    if len(writes) <= 1:
        for name, df in writes:
            wh.write(name, df)
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(wh.write, name, df) for name, df in writes]:
            f.result()


def classify_raw(raw_rows: DataFrame, files: DataFrame, dims: dict[str, DataFrame],
                 with_names: bool = False) -> DataFrame:
    """Classify raw rows in one plan: lookups are broadcast joins, the measures a projection.

    The text of every measure is parsed once, before the joins; types and checks use the number.

    ``with_names`` adds the stripped names that were looked up and whether a measure is out of range.
    """
    scanned = scan_raw_workbooks(raw_rows, files, columns=CLASSIFY_HEADERS)
    a, o, h = dimension_lookups(dims["dim_algorithm"], dims["dim_operation"], dims["dim_hardware"])
    k = scanned.select(*LINEAGE, strip("algoritmo").alias("_alg"), lower_strip("operacao").alias("_op"),
                       strip("Provedor").alias("_prov"), strip("processador").alias("_cpu"),
                       F.col("latencia_ms").alias("_latency_text"),
                       *[to_num(h_).alias(h_) for h_ in ("payload_kb", "latencia_ms", "tamanho_chave_bytes", "iteracoes",
                                                         "vs_classico_pct", "overhead_hibrido_pct")])
    j = (k.join(a, k["_alg"] == a["_a"], "left").join(o, k["_op"] == o["_o"], "left")
          .join(h, (k["_prov"] == h["_p"]) & (k["_cpu"] == h["_c"]), "left"))
    cols = measure_columns(j, parse=F.col)
    bad_range = None
    for _, p, t in cols:
        c = p.isNotNull() & t.isNull()
        bad_range = c if bad_range is None else (bad_range | c)
    latency = F.col("latencia_ms")
    reason = (F.when(F.col("sk_algorithm").isNull(), F.lit("unresolved_algorithm"))
              .when(F.col("sk_operation").isNull(), F.lit("unresolved_operation"))
              .when(F.col("sk_hardware").isNull(), F.lit("unresolved_hardware"))
              .when(latency.isNull(), F.lit("null_latency"))
              .when(bad_range, F.lit("out_of_range")))
    return j.select(*LINEAGE, F.col("sk_algorithm").cast("int"), F.col("sk_operation").cast("int"),
                    F.col("sk_hardware").cast("int"), *[t.alias(n) for n, _, t in cols],
                    "_latency_text", reason.alias("reason"),
                    *(["_alg", "_op", "_prov", "_cpu", F.coalesce(bad_range, F.lit(False)).alias("_out_of_range")]
                      if with_names else []))


def raw_rejects(classified: DataFrame) -> DataFrame:
    """Every refused row with its first reason and the raw latency text."""
    return classified.where(F.col("reason").isNotNull()).select(
        *LINEAGE, "reason", F.col("_latency_text").alias("latencia_ms"))


def accepted_facts(classified: DataFrame) -> DataFrame:
    """Accepted rows numbered in (file, row) order and typed as the fact table."""
    acc = classified.where(F.col("reason").isNull())
    numbered = assign_fact_keys(acc)
    return _conform(numbered, FACT_BENCHMARK)


@dataclass
class EtlResult:
    status: str
    rows_loaded: int
    message: str
    session_id: str
    rows_read: int = 0
    rows_rejected: int = 0
    stages: list = field(default_factory=list)


def _now() -> dt.datetime:
    return dt.datetime.now()


def run_etl(spark: SparkSession, wh: Warehouse, raw_rows: DataFrame, files: DataFrame,
            current_dims: dict[str, DataFrame] | None = None) -> EtlResult:
    """Seed, read, resolve, validate, number and replace the facts; never raises.

    Rejected rows go to the ``raw_rejects`` quarantine table, files without the sheet to
    ``skipped_files``. With no accepted row the old facts stay current.
    """
    session_id = uuid.uuid4().hex
    stages: list[tuple] = []

    def stage(name, status, n, started, t0=None):
        # stages without work of their own have no duration
        took = None if t0 is None else round(time.time() - t0, 3)
        stages.append((session_id, name, status, n, took, started, _now()))

    classified = None
    try:
        t0, s0 = time.time(), _now()
        create_star_tables(spark, wh, current_dims)
        dims = {n: wh.read(n) for n in DIMENSION_KEYS}
        # classified once into the shared work folder: rejects, numbering and facts all
        # read it instead of re-scanning and re-deduplicating the raw rows; the record of
        # skipped files is written alongside
        with ThreadPoolExecutor(max_workers=1) as pool:
            skipped = pool.submit(wh.write, "skipped_files", skipped_raw_files(files))
            classified = materialize(classify_raw(raw_rows, files, dims), "classified")
            skipped.result()
        seen = Observation("seen")
        observed = classified.observe(seen, F.count("*").alias("rows"),
                                      F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        refused = wh.staging_path("raw_rejects")
        raw_rejects(observed).write.parquet(refused)
        got = seen.get
        n_read, n_rej = int(got["rows"]), int(got["rejected"])
        stage("extract", "ok", n_read, s0, t0)
        stage("lookup", "ok", n_read - n_rej, s0)  # keys are resolved in the same pass
        t2, s2 = time.time(), _now()
        facts = accepted_facts(classified)
        loaded = Observation("loaded")
        staging = wh.staging_path("fact_benchmark")
        facts.observe(loaded, F.count("*").alias("rows")).write.parquet(staging)
        n_loaded = int(loaded.get["rows"])
        stage("transform", "ok", n_loaded, s2, t2)
        t3, s3 = time.time(), _now()
        wh.promote(refused, "raw_rejects")
        if n_loaded == 0:
            stage("load", "warning", 0, s3, t3)
            status, msg = "ok", "no row accepted; the previous facts were kept"
        else:
            wh.promote(staging, "fact_benchmark")
            stage("load", "ok", n_loaded, s3, t3)
            status, msg = "ok", f"{n_loaded} facts loaded, {n_rej} rows rejected"
        stage("report", "ok", n_loaded, _now())
        result = EtlResult(status, n_loaded, msg, session_id, n_read, n_rej, stages)
    except Exception as exc:  # a failed load is reported, not raised
        stage("report", "error", None, _now())
        result = EtlResult("error", 0, f"{type(exc).__name__}: {exc}", session_id, stages=stages)
    try:
        if classified is not None:
            release(classified)
        wh.append("etl_log", spark.createDataFrame(result.stages, ETL_LOG))
    except Exception as exc:
        result.message += f" (stage log not written: {exc})"
    return result


def fact_table_has_rows(spark: SparkSession, path: str | None) -> bool:
    if path is None:
        return False
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except Exception:
        return False


def bootstrap_if_empty(spark: SparkSession, wh: Warehouse, current_fact_path: str | None,
                       raw_rows: DataFrame, files: DataFrame,
                       current_dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run the full load only if the current fact table is missing, unreadable or empty
    and a raw workbook with the measurement sheet exists; return the facts afterwards.
    A failed load gives a warning with its message."""
    if fact_table_has_rows(spark, current_fact_path):
        return spark.read.parquet(current_fact_path)
    if wh.exists("fact_benchmark") and fact_table_has_rows(spark, wh.path("fact_benchmark")):
        return wh.read("fact_benchmark")
    if raw_workbook_files(files).limit(1).count() > 0:
        result = run_etl(spark, wh, raw_rows, files, current_dims)
        if result.status != "ok":
            warnings.warn(f"the start-up load failed: {result.message}", RuntimeWarning, stacklevel=2)
        if wh.exists("fact_benchmark"):
            return wh.read("fact_benchmark")
    return spark.createDataFrame([], FACT_BENCHMARK)


def validate_facts(fact: DataFrame) -> DataFrame:
    """reject_reason per fact: NULL latency, negative latency, else NULL (zero is valid)."""
    reason = (F.when(F.col("latencia_ms").isNull(), F.lit("null_latency"))
              .when(F.col("latencia_ms") < 0, F.lit("negative_latency")))
    return fact.withColumn("reject_reason", reason)


def quarantine_facts(wh: Warehouse, fact: DataFrame) -> tuple[str, str]:
    """Write rejected facts to ``fact_quarantine`` and valid ones to ``fact_clean``."""
    v = validate_facts(fact)
    q = wh.write("fact_quarantine", v.where(F.col("reject_reason").isNotNull()))
    c = wh.write("fact_clean", v.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    return q, c


def coverage_check(dim_algorithm: DataFrame, dim_hardware: DataFrame, old_facts: DataFrame,
                   new_facts: DataFrame) -> DataFrame:
    """Row counts per (algorithm, machine) pair before and after a load, flagging lost and new.

    Every pair of the two dimensions appears: that is the product of two dimension key
    lists, each size-checked and broadcast; the facts are only aggregated.
    """
    pairs = broadcast_if_small(dim_algorithm.select("sk_algorithm").distinct()).crossJoin(
        broadcast_if_small(dim_hardware.select("sk_hardware").distinct()))
    old = old_facts.groupBy("sk_algorithm", "sk_hardware").agg(F.count("*").alias("old_n"))
    new = new_facts.groupBy("sk_algorithm", "sk_hardware").agg(F.count("*").alias("new_n"))
    j = pairs.join(old, ["sk_algorithm", "sk_hardware"], "left").join(new, ["sk_algorithm", "sk_hardware"], "left")
    o, n = F.coalesce("old_n", F.lit(0)), F.coalesce("new_n", F.lit(0))
    status = (F.when((o > 0) & (n == 0), F.lit("lost")).when((o == 0) & (n > 0), F.lit("new"))
              .when((o == 0) & (n == 0), F.lit("none")).otherwise(F.lit("ok")))
    return j.select(F.col("sk_algorithm").cast("int"), F.col("sk_hardware").cast("int"),
                    o.cast("bigint").alias("old_n"), n.cast("bigint").alias("new_n"), status.alias("status"))


def etl_run_summary(log: DataFrame) -> DataFrame:
    """One row per run of the stage log (exact repeated lines once)."""
    lines = log.dropDuplicates()
    severity = F.max(F.when(F.col("status") == "error", 2).when(F.col("status") == "warning", 1).otherwise(0))
    g = lines.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        F.count_distinct("stage_name").cast("int").alias("stages"), severity.alias("_sev"),
        F.max(F.when(F.col("stage_name") == "load", F.col("records_processed"))).alias("records_loaded"),
        F.sum("duration_seconds").alias("duration_seconds"))
    status = (F.when(F.col("_sev") == 2, F.lit("error")).when(F.col("_sev") == 1, F.lit("warning"))
              .otherwise(F.lit("ok")))
    return g.select("session_id", "started_at", "ended_at", "stages", status.alias("status"), "records_loaded",
                    "duration_seconds")


def etl_audit(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent runs (latest start first, ties by session id)."""
    runs = etl_run_summary(log)
    order = [F.col("started_at").desc_nulls_last(), F.col("session_id").asc()]
    top = runs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *runs.columns)



# ---- reference SQL -------------------------------------------------------------------

CLASSIFIED_SQL = with_lookups(f"""
, m AS ({fact_measures_select_sql()})
, c AS (SELECT lk.source_file, lk.row_index, lk.sk_algorithm, lk.sk_operation, lk.sk_hardware, m.*
               EXCLUDE (source_file, row_index), s.latencia_ms AS latency_text,
               CASE WHEN lk.sk_algorithm IS NULL THEN 'unresolved_algorithm'
                    WHEN lk.sk_operation IS NULL THEN 'unresolved_operation'
                    WHEN lk.sk_hardware IS NULL THEN 'unresolved_hardware'
                    WHEN m.latencia_ms IS NULL THEN 'null_latency'
                    WHEN m.out_of_range THEN 'out_of_range' END AS reason
        FROM lk JOIN m ON lk.source_file = m.source_file AND lk.row_index = m.row_index
        JOIN scan s ON s.source_file = lk.source_file AND s.row_index = lk.row_index)
""")
RUN_ETL_SELECT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, row_index) AS BIGINT) AS sk_benchmark,
       CAST(sk_algorithm AS INTEGER) AS sk_algorithm, CAST(sk_operation AS INTEGER) AS sk_operation,
       CAST(sk_hardware AS INTEGER) AS sk_hardware, payload_kb, key_size_bytes, latencia_ms, iterations,
       vt_classico_pct, overhead_hibrido_pct
FROM c WHERE reason IS NULL
"""
RUN_ETL_SQL = CLASSIFIED_SQL + RUN_ETL_SELECT_SQL
RAW_REJECTS_SQL = CLASSIFIED_SQL + """
SELECT source_file, row_index, reason, latency_text AS latencia_ms FROM c WHERE reason IS NOT NULL
"""
ASSIGN_FACT_KEYS_SQL = CLASSIFIED_SQL + """
SELECT source_file, row_index, CAST(row_number() OVER (ORDER BY source_file, row_index) AS BIGINT) AS sk_benchmark
FROM c WHERE reason IS NULL
"""
BOOTSTRAP_IF_EMPTY_SQL = "SELECT * FROM fact_benchmark"
VALIDATE_FACTS_SQL = """
SELECT sk_benchmark, latencia_ms,
       CASE WHEN latencia_ms IS NULL THEN 'null_latency' WHEN latencia_ms < 0 THEN 'negative_latency' END
         AS reject_reason
FROM fact_benchmark
"""
COVERAGE_CHECK_SQL = CLASSIFIED_SQL + f"""
, new AS ({RUN_ETL_SELECT_SQL})
, p AS (SELECT DISTINCT a.sk_algorithm, h.sk_hardware FROM dim_algorithm a, dim_hardware h)
, o AS (SELECT sk_algorithm, sk_hardware, count(*) AS n FROM fact_benchmark GROUP BY 1, 2)
, nn AS (SELECT sk_algorithm, sk_hardware, count(*) AS n FROM new GROUP BY 1, 2)
SELECT CAST(p.sk_algorithm AS INTEGER) AS sk_algorithm, CAST(p.sk_hardware AS INTEGER) AS sk_hardware,
       coalesce(o.n, 0) AS old_n, coalesce(nn.n, 0) AS new_n,
       CASE WHEN coalesce(o.n, 0) > 0 AND coalesce(nn.n, 0) = 0 THEN 'lost'
            WHEN coalesce(o.n, 0) = 0 AND coalesce(nn.n, 0) > 0 THEN 'new'
            WHEN coalesce(o.n, 0) = 0 AND coalesce(nn.n, 0) = 0 THEN 'none' ELSE 'ok' END AS status
FROM p LEFT JOIN o ON p.sk_algorithm = o.sk_algorithm AND p.sk_hardware = o.sk_hardware
LEFT JOIN nn ON p.sk_algorithm = nn.sk_algorithm AND p.sk_hardware = nn.sk_hardware
"""
ETL_RUNS_SQL = """
SELECT session_id, min(started_at) AS started_at, max(logged_at) AS ended_at,
       CAST(count(DISTINCT stage_name) AS INTEGER) AS stages,
       CASE WHEN bool_or(status = 'error') THEN 'error' WHEN bool_or(status = 'warning') THEN 'warning'
            ELSE 'ok' END AS status,
       max(CASE WHEN stage_name = 'load' THEN records_processed END) AS records_loaded,
       sum(duration_seconds) AS duration_seconds
FROM (SELECT DISTINCT * FROM etl_log) GROUP BY session_id
"""
ETL_AUDIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS LAST, session_id) AS INTEGER) AS rank, *
FROM ({ETL_RUNS_SQL}) ORDER BY started_at DESC NULLS LAST, session_id LIMIT 20
"""
