"""Headline indicators, option lists, summary text, colour extents and the data fingerprint.

Each returns a one-row (or small) DataFrame computed with aggregates over the flat table;
nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formatting import MISSING_LABEL, plain_ms_label
from .flatten import with_flat
from .panels import kem_rows
from .quantiles import grouped_quantiles

MS = "response_ms"
OPTION_COLUMNS = ["environment", "library", "operation", "environment_type"]
SUMMARY_COLUMNS = ["library", "operation", "security_level", "environment"]
ALL_DATA_TEXT = "Todos os dados"


def _kem_condition() -> Column:
    return F.lower("library").contains("ml-kem") & (F.lower("operation") == "encap")


def _sign_condition() -> Column:
    return F.lower("library").contains("ml-dsa") & (F.lower("operation") == "sign")


def _hybrid_name(c: Column) -> Column:
    return c.contains("Hybrid") | c.contains("+")



def _per_library(flat: DataFrame) -> DataFrame:
    """One pre-aggregated row per library: the inputs of every headline indicator.

    Grouping by library first keeps the one shuffle small (partial aggregation on the
    map side) and lets the hybrid indicator average per-library means.
    """
    kem = _kem_condition()
    kem_ms = F.when(kem, F.col(MS))
    kem_key = F.when(kem & F.col(MS).isNotNull(), F.struct(F.col(MS), F.col("row_order")))
    sign = _sign_condition()
    sign_key = F.when(sign & F.col(MS).isNotNull(), F.struct(F.col(MS), F.col("row_order")))
    return flat.groupBy("library").agg(
        F.min(kem_key).alias("kem_best"), F.min(sign_key).alias("sign_best"),
        F.max(MS).alias("max_ms"), F.avg(kem_ms).alias("kem_mean"), F.count(kem_ms).alias("kem_n"),
        F.count("*").alias("rows"))


def _headline(flat: DataFrame) -> DataFrame:
    per = _per_library(flat)
    hybrid_mean = F.when(_hybrid_name(F.col("library")) & (F.col("kem_n") > 0), F.col("kem_mean"))
    return per.agg(
        F.min_by(F.when(F.col("kem_best").isNotNull(), F.col("library")), F.col("kem_best")).alias("best_kem"),
        F.min_by(F.when(F.col("sign_best").isNotNull(), F.col("library")), F.col("sign_best")).alias("best_sig"),
        F.max("max_ms").alias("max_ms"),
        F.avg(hybrid_mean).alias("hybrid_ms"),
        F.count("library").alias("n_algorithms"))


def kpi_best_kem(flat: DataFrame) -> DataFrame:
    """The ML-KEM library of the single fastest encapsulation row; '--' when none."""
    return _headline(flat).select(F.coalesce("best_kem", F.lit(MISSING_LABEL)).alias("value"))


def kpi_best_signature(flat: DataFrame) -> DataFrame:
    """The ML-DSA library of the single fastest signing row; '--' when none."""
    return _headline(flat).select(F.coalesce("best_sig", F.lit(MISSING_LABEL)).alias("value"))


def kpi_max_latency(flat: DataFrame) -> DataFrame:
    """The largest latency and its label ('--' when missing or exactly 0)."""
    return flat.agg(F.max(MS).alias("max_ms")).select(
        "max_ms", plain_ms_label("max_ms", zero_is_missing=True).alias("label"))


def kpi_algorithm_count(flat: DataFrame) -> DataFrame:
    """Distinct non-NULL library names, compared exactly."""
    return flat.agg(F.count_distinct("library").alias("n_algorithms"))


def kpi_hybrid_kem_latency(flat: DataFrame) -> DataFrame:
    """Plain mean of the ranked mean encapsulation latencies of hybrid ML-KEM libraries.

    An absolute latency (not an overhead): the libraries whose name has 'Hybrid' or '+'.
    """
    means = kem_rows(flat).where(_hybrid_name(F.col("library"))).groupBy("library").agg(
        F.avg(MS).alias("mean_ms"))
    return means.agg(F.avg("mean_ms").alias("value_ms")).select(
        "value_ms", plain_ms_label("value_ms").alias("label"))


def kpi_summary(flat: DataFrame) -> DataFrame:
    """The headline strip in one row, from one grouped pass over the flat table."""
    h = _headline(flat)
    return h.select(
        F.coalesce("best_kem", F.lit(MISSING_LABEL)).alias("best_kem"),
        F.coalesce("best_sig", F.lit(MISSING_LABEL)).alias("best_signature"),
        plain_ms_label("max_ms", zero_is_missing=True).alias("max_latency"),
        plain_ms_label("hybrid_ms").alias("hybrid_kem_latency"),
        F.coalesce("n_algorithms", F.lit(0)).cast("bigint").alias("n_algorithms"))


def default_latency_range(flat: DataFrame, fallback: tuple[float, float] = (0.0, 1000.0)) -> DataFrame:
    """Slider range: 0 to the 99th percentile, else 0 to the maximum, else the fallback."""
    q = grouped_quantiles(flat, [], {"p99": (MS, 0.99)},
                          aggs=[F.max(MS).alias("max_ms"), F.count("*").alias("rows")])
    hi = (F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit(fallback[1]))
          .when(F.col("p99") > 0, F.col("p99")).otherwise(F.col("max_ms")))
    lo = F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit(fallback[0])).otherwise(F.lit(0.0))
    return q.select(lo.cast("double").alias("lo"), hi.cast("double").alias("hi"))


def _unpivot(flat: DataFrame, columns: Sequence[str]) -> DataFrame:
    present = [c for c in columns if c in flat.columns]
    return flat.select("row_order", *[F.col(c).cast("string").alias(c) for c in present]).unpivot(
        "row_order", present, "column_name", "value")


def filter_options(flat: DataFrame, columns: Sequence[str] = OPTION_COLUMNS, suffix: str = "") -> DataFrame:
    """Dropdown options per column: distinct non-NULL values sorted ignoring case.

    Values equal when lower-cased keep first-seen order. The window runs over the distinct
    values only (one row per option), never over the measurements.
    """
    long = _unpivot(flat, columns).where(F.col("value").isNotNull())
    distinct = long.groupBy("column_name", "value").agg(F.min("row_order").alias("_first"))
    w = Window.partitionBy("column_name").orderBy(F.lower("value"), "_first")
    return distinct.select("column_name", F.row_number().over(w).cast("int").alias("position"), "value",
                           F.concat(F.col("value"), F.lit(suffix)).alias("label"))


def active_value_summary(flat: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS,
                         max_listed: int = 5) -> DataFrame:
    """One line naming the values covered: 'col=v', 'col=[a, b]' for 2..5 values, else nothing.

    NULL counts as a value written 'None'. Only the ``max_listed + 1`` first-seen values
    of each column reach the window, thanks to a per-partition group limit.
    """
    long = _unpivot(flat, columns).withColumn("value", F.coalesce("value", F.lit("None")))
    distinct = long.groupBy("column_name", "value").agg(F.min("row_order").alias("_first"))
    w = Window.partitionBy("column_name").orderBy("_first", "value")
    top = distinct.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= max_listed + 1)
    per_col = top.groupBy("column_name").agg(
        F.count("*").alias("_k"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_rk", "value"))),
                                 lambda s: s["value"]), ", ").alias("_vals"))
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    part = (F.when(F.col("_k") == 1, F.concat(F.col("column_name"), F.lit("="), F.col("_vals")))
            .when(F.col("_k") <= max_listed, F.concat(F.col("column_name"), F.lit("=["), F.col("_vals"),
                                                      F.lit("]"))))
    parts = per_col.select(order[F.col("column_name")].alias("_pos"), part.alias("_part")).where(
        F.col("_part").isNotNull())
    text = parts.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_part"))),
                                              lambda s: s["_part"]), ", ").alias("_t"))
    return text.select(F.when(F.coalesce(F.col("_t"), F.lit("")) == "", F.lit(ALL_DATA_TEXT))
                       .otherwise(F.col("_t")).alias("summary"))


def latency_extent(detail: DataFrame) -> DataFrame:
    """Min and max latency of a detail table with 100*min/max and 100*max/min.

    No row when the table is empty or the two are equal.
    """
    e = detail.agg(F.min(MS).alias("min_ms"), F.max(MS).alias("max_ms"))
    return e.where(F.col("min_ms").isNotNull() & (F.col("min_ms") != F.col("max_ms"))).select(
        "min_ms", "max_ms",
        F.when(F.col("max_ms") != 0, 100.0 * F.col("min_ms") / F.col("max_ms")).alias("pct_min_of_max"),
        F.when(F.col("min_ms") != 0, 100.0 * F.col("max_ms") / F.col("min_ms")).alias("pct_max_of_min"))


def _field(c: str) -> Column:
    """A field as text that tells NULL, empty text and values apart."""
    return F.when(F.col(c).isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("\u0001"), F.col(c).cast("string")))


def dataset_version(flat: DataFrame, columns: Sequence[str] = ("library", "operation", MS)) -> DataFrame:
    """Order-independent fingerprint: ``rows:sum of 64-bit row hashes`` ('empty:0' if empty).

    The sum is taken as decimal(38,0), which cannot overflow, so the result does not depend
    on row order or partitioning.
    """
    h = F.xxhash64(F.concat_ws("\u001f", *[_field(c) for c in columns])).cast("decimal(38,0)")
    agg = flat.agg(F.count("*").alias("n_rows"), F.sum(h).alias("_s"))
    return agg.select("n_rows", F.when(F.col("n_rows") == 0, F.lit("empty:0")).otherwise(
        F.concat(F.col("n_rows").cast("string"), F.lit(":"), F.col("_s").cast("string"))).alias("version"))


# ---- reference SQL -------------------------------------------------------------------

KPI_BEST_KEM_SQL = with_flat("""
SELECT coalesce((SELECT library FROM flat
                 WHERE contains(lower(library), 'ml-kem') AND lower(operation) = 'encap'
                   AND response_ms IS NOT NULL
                 ORDER BY response_ms, row_order LIMIT 1), '--') AS value
""")
KPI_BEST_SIGNATURE_SQL = with_flat("""
SELECT coalesce((SELECT library FROM flat
                 WHERE contains(lower(library), 'ml-dsa') AND lower(operation) = 'sign'
                   AND response_ms IS NOT NULL
                 ORDER BY response_ms, row_order LIMIT 1), '--') AS value
""")
KPI_MAX_LATENCY_SQL = with_flat("""
SELECT max_ms, CASE WHEN max_ms IS NULL OR max_ms = 0 THEN '--' ELSE printf('%.2f', max_ms) || ' ms' END AS label
FROM (SELECT max(response_ms) AS max_ms FROM flat)
""")
KPI_ALGORITHM_COUNT_SQL = with_flat("SELECT count(DISTINCT library) AS n_algorithms FROM flat")
KPI_HYBRID_KEM_LATENCY_SQL = with_flat("""
SELECT value_ms, CASE WHEN value_ms IS NULL THEN '--' ELSE printf('%.2f', value_ms) || ' ms' END AS label
FROM (SELECT avg(m) AS value_ms FROM (
        SELECT library, avg(response_ms) AS m FROM flat
        WHERE contains(lower(library), 'ml-kem') AND lower(operation) = 'encap'
          AND (contains(library, 'Hybrid') OR contains(library, '+'))
        GROUP BY library))
""")
KPI_SUMMARY_SQL = with_flat("""
SELECT coalesce((SELECT library FROM flat WHERE contains(lower(library), 'ml-kem') AND lower(operation) = 'encap'
                   AND response_ms IS NOT NULL ORDER BY response_ms, row_order LIMIT 1), '--') AS best_kem,
       coalesce((SELECT library FROM flat WHERE contains(lower(library), 'ml-dsa') AND lower(operation) = 'sign'
                   AND response_ms IS NOT NULL ORDER BY response_ms, row_order LIMIT 1), '--') AS best_signature,
       (SELECT CASE WHEN max(response_ms) IS NULL OR max(response_ms) = 0 THEN '--'
               ELSE printf('%.2f', max(response_ms)) || ' ms' END FROM flat) AS max_latency,
       (SELECT CASE WHEN avg(m) IS NULL THEN '--' ELSE printf('%.2f', avg(m)) || ' ms' END
          FROM (SELECT library, avg(response_ms) AS m FROM flat
                WHERE contains(lower(library), 'ml-kem') AND lower(operation) = 'encap'
                  AND (contains(library, 'Hybrid') OR contains(library, '+')) GROUP BY library)) AS hybrid_kem_latency,
       (SELECT count(DISTINCT library) FROM flat) AS n_algorithms
""")
DEFAULT_LATENCY_RANGE_SQL = with_flat("""
SELECT CAST(0.0 AS DOUBLE) AS lo,
       CASE WHEN n = 0 THEN 1000.0 WHEN p99 > 0 THEN p99 ELSE mx END AS hi
FROM (SELECT count(*) AS n, quantile_cont(response_ms, 0.99) AS p99, max(response_ms) AS mx FROM flat)
""")
FILTER_OPTIONS_SQL = with_flat("""
, long AS (UNPIVOT (SELECT row_order, environment, library, operation, environment_type FROM flat)
           ON environment, library, operation, environment_type INTO NAME column_name VALUE value)
, d AS (SELECT column_name, value, min(row_order) AS first_seen FROM long WHERE value IS NOT NULL
        GROUP BY column_name, value)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY lower(value), first_seen) AS INTEGER) AS position,
       value, value || '' AS label
FROM d
""")
LATENCY_EXTENT_KEM_SQL = with_flat("""
SELECT min_ms, max_ms,
       CASE WHEN max_ms <> 0 THEN 100.0 * min_ms / max_ms END AS pct_min_of_max,
       CASE WHEN min_ms <> 0 THEN 100.0 * max_ms / min_ms END AS pct_max_of_min
FROM (SELECT min(response_ms) AS min_ms, max(response_ms) AS max_ms FROM flat WHERE lower(operation) = 'encap')
WHERE min_ms IS NOT NULL AND min_ms <> max_ms
""")
ACTIVE_VALUE_SUMMARY_SQL = with_flat("""
, long AS (SELECT 'library' AS c, 0 AS pos, coalesce(library, 'None') AS v, row_order FROM flat
           UNION ALL SELECT 'operation', 1, coalesce(operation, 'None'), row_order FROM flat
           UNION ALL SELECT 'security_level', 2, coalesce(security_level, 'None'), row_order FROM flat
           UNION ALL SELECT 'environment', 3, coalesce(environment, 'None'), row_order FROM flat)
, d AS (SELECT c, pos, v, min(row_order) AS f FROM long GROUP BY c, pos, v)
, per AS (SELECT c, pos, count(*) AS k, string_agg(v, ', ' ORDER BY f, v) AS vals FROM d GROUP BY c, pos)
, parts AS (SELECT pos, CASE WHEN k = 1 THEN c || '=' || vals WHEN k <= 5 THEN c || '=[' || vals || ']' END AS p
            FROM per)
SELECT coalesce(nullif(string_agg(p, ', ' ORDER BY pos), ''), 'Todos os dados') AS summary
FROM parts WHERE p IS NOT NULL
""")
