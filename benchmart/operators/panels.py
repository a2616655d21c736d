"""The six analysis panels and their building blocks, as grouped aggregates.

All take the flat measurement table (``response_ms`` is the latency) and return small,
lazy DataFrames. Ordered outputs carry an explicit ``rank``/``position`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.categories import (SECURITY_ORDINAL, contains_any_ci, key_size_weight,
                                    ranking_category, security_ordinal, tradeoff_category)
from ..functions.sql import (contains_any_ci_sql, key_size_weight_sql, quote, ranking_category_sql,
                             security_ordinal_sql, tradeoff_category_sql)
from ..functions.stats import ci95, ci95_sql
from .boxes import grouped_boxes
from .flatten import with_flat
from .quantiles import grouped_quantiles

MS = "response_ms"
HIGHLIGHT_LIBRARY = "ML-KEM-512"
SIGNATURE_MARKERS = ["ML-DSA", "SLH-DSA", "ECDSA", "RSA"]


def latency_summary(flat: DataFrame, keys: Sequence[str] = ("library", "operation")) -> DataFrame:
    """Mean, interpolated median and count of non-NULL latency per group."""
    return grouped_quantiles(flat, keys, {"median_ms": (MS, 0.5)},
                             aggs=[F.avg(MS).alias("mean_ms"), F.count(MS).alias("n")]) \
        .select(*keys, "mean_ms", "median_ms", "n")


LATENCY_SUMMARY_SQL = with_flat("""
SELECT library, operation, avg(response_ms) AS mean_ms, quantile_cont(response_ms, 0.5) AS median_ms,
       count(response_ms) AS n
FROM flat GROUP BY library, operation
""")


def latency_ci95(flat: DataFrame, keys: Sequence[str] = ("library", "operation")) -> DataFrame:
    """Half-width of the 95% Student-t interval of the mean latency per group."""
    g = flat.groupBy(*keys).agg(F.count(MS).alias("n"), F.stddev_samp(MS).alias("_s"))
    return g.select(*keys, "n", ci95("_s", "n").alias("ci95"))


LATENCY_CI95_SQL = with_flat(f"""
SELECT library, operation, n, {ci95_sql('s', 'n')} AS ci95
FROM (SELECT library, operation, count(response_ms) AS n, stddev_samp(response_ms) AS s
      FROM flat GROUP BY library, operation)
""")


def kem_rows(flat: DataFrame) -> DataFrame:
    """Encapsulation rows of ML-KEM algorithms, hybrids included (case-insensitive)."""
    return flat.where(F.lower("library").contains("ml-kem") & (F.lower("operation") == "encap"))


def kem_ranking(flat: DataFrame, highlight: str = HIGHLIGHT_LIBRARY) -> DataFrame:
    """Rank ML-KEM algorithms by mean encapsulation latency, with median, n and 95% interval."""
    g = grouped_quantiles(kem_rows(flat), ["library"], {"median_ms": (MS, 0.5)},
                          aggs=[F.avg(MS).alias("mean_ms"), F.count(MS).alias("n"),
                                F.stddev_samp(MS).alias("_s")])
    w = Window.orderBy(F.col("mean_ms").asc_nulls_last(), F.col("median_ms").asc_nulls_last(), "library")
    return g.select(
        F.row_number().over(w).cast("int").alias("rank"), "library",
        ranking_category("library").alias("category"), "mean_ms", "median_ms", "n",
        ci95("_s", "n").alias("ci95"), (F.col("library") == highlight).alias("is_highlight"))


KEM_RANKING_SQL = with_flat(f"""
SELECT CAST(row_number() OVER (ORDER BY mean_ms NULLS LAST, median_ms NULLS LAST, library) AS INTEGER) AS rank,
       library, {ranking_category_sql('library')} AS category, mean_ms, median_ms, n,
       {ci95_sql('s', 'n')} AS ci95, library = {quote(HIGHLIGHT_LIBRARY)} AS is_highlight
FROM (SELECT library, avg(response_ms) AS mean_ms, quantile_cont(response_ms, 0.5) AS median_ms,
             count(response_ms) AS n, stddev_samp(response_ms) AS s
      FROM flat WHERE contains(lower(library), 'ml-kem') AND lower(operation) = 'encap'
      GROUP BY library)
""")


def security_vs_speed(flat: DataFrame, level_map: dict[str, int] | None = None) -> DataFrame:
    """Per algorithm and security level: mean and median latency, median key size, n.

    Only levels on the scale of ``level_map`` are kept (by default the exact labels
    'Clássico', 'L1', 'L2', 'L3', 'L5'); the level filter runs before grouping, which is
    equivalent because the level is a grouping key, and reaches the dimension scan.
    """
    level_map = level_map or SECURITY_ORDINAL
    rows = flat.where(F.col("security_level").isin(list(level_map)))
    g = grouped_quantiles(rows, ["library", "security_level"],
                          {"median_ms": (MS, 0.5), "key_bytes": ("key_size_bytes", 0.5)},
                          aggs=[F.avg(MS).alias("mean_ms"), F.count(MS).alias("n")])
    return g.select(
        "library", "security_level", security_ordinal("security_level", level_map).alias("x_level"),
        "mean_ms", "median_ms", "key_bytes", "n", tradeoff_category("library").alias("category"),
        key_size_weight("key_bytes").alias("marker_size"),
        F.coalesce("mean_ms", F.lit(0.0)).alias("plot_mean_ms"))


SECURITY_VS_SPEED_SQL = with_flat(f"""
SELECT library, security_level, {security_ordinal_sql('security_level')} AS x_level, mean_ms, median_ms,
       key_bytes, n, {tradeoff_category_sql('library')} AS category,
       {key_size_weight_sql('key_bytes')} AS marker_size, coalesce(mean_ms, 0.0) AS plot_mean_ms
FROM (SELECT library, security_level, avg(response_ms) AS mean_ms,
             quantile_cont(response_ms, 0.5) AS median_ms, quantile_cont(key_size_bytes, 0.5) AS key_bytes,
             count(response_ms) AS n
      FROM flat GROUP BY library, security_level)
WHERE security_level IN ('Clássico', 'L1', 'L2', 'L3', 'L5')
""")


def signature_comparison(flat: DataFrame, markers: Sequence[str] = SIGNATURE_MARKERS) -> DataFrame:
    """Sign and verify latency per signature algorithm, split into ML-DSA and SLH-DSA series."""
    rows = flat.where(contains_any_ci("library", markers) & F.col("operation").isin("sign", "verify"))
    g = latency_summary(rows, ["library", "operation"])
    lib = F.lower("library")
    series = F.when(lib.contains("ml-dsa"), F.lit("ML-DSA")).when(lib.contains("slh-dsa"), F.lit("SLH-DSA"))
    return g.select("library", "operation", series.alias("series"), "mean_ms", "median_ms", "n")


SIGNATURE_COMPARISON_SQL = with_flat(f"""
SELECT library, operation,
       CASE WHEN contains(lower(library), 'ml-dsa') THEN 'ML-DSA'
            WHEN contains(lower(library), 'slh-dsa') THEN 'SLH-DSA' END AS series,
       avg(response_ms) AS mean_ms, quantile_cont(response_ms, 0.5) AS median_ms, count(response_ms) AS n
FROM flat
WHERE {contains_any_ci_sql('library', SIGNATURE_MARKERS)} AND operation IN ('sign', 'verify')
GROUP BY library, operation
""")


def filter_env_type(flat: DataFrame, env_type: str) -> DataFrame:
    """Rows of one environment type, compared lower-cased; NULL never matches.

    Without an ``environment_type`` column, 'local' means provider 'local' and any other
    type means the remaining rows (NULL providers kept).
    """
    if "environment_type" in flat.columns:
        return flat.where(F.lower("environment_type") == env_type.lower())
    is_local = F.col("environment").eqNullSafe("local")
    return flat.where(is_local if env_type.lower() == "local" else ~is_local)


def latency_distribution(flat: DataFrame, env_type: str) -> DataFrame:
    """Box-plot statistics per algorithm on one environment type, ranked by median.

    Quartiles interpolate linearly; whiskers are the most extreme values within 1.5 IQR
    of the quartiles (Tukey).
    """
    box = grouped_boxes(filter_env_type(flat, env_type), "library", MS)
    w = Window.orderBy(F.col("median").asc_nulls_last(), "library")
    return box.select(F.row_number().over(w).cast("int").alias("rank"), "library", "n", F.col("low").alias("min_ms"),
                      F.col("q1").alias("q1_ms"), F.col("median").alias("median_ms"), F.col("q3").alias("q3_ms"),
                      F.col("high").alias("max_ms"), F.col("mean").alias("mean_ms"), F.col("whisker_lo").alias("whisker_lo_ms"),
                      F.col("whisker_hi").alias("whisker_hi_ms"), "n_outliers")


def _distribution_sql(env_type: str) -> str:
    return with_flat(f"""
, rows AS (SELECT library, response_ms FROM flat
           WHERE lower(environment_type) = {quote(env_type)} AND response_ms IS NOT NULL)
, box AS (SELECT library, count(*) AS n, min(response_ms) AS min_ms,
                 quantile_cont(response_ms, 0.25) AS q1_ms, quantile_cont(response_ms, 0.5) AS median_ms,
                 quantile_cont(response_ms, 0.75) AS q3_ms, max(response_ms) AS max_ms,
                 avg(response_ms) AS mean_ms
          FROM rows GROUP BY library)
, w AS (SELECT r.library,
               min(CASE WHEN r.response_ms BETWEEN b.q1_ms - 1.5 * (b.q3_ms - b.q1_ms)
                                              AND b.q3_ms + 1.5 * (b.q3_ms - b.q1_ms) THEN r.response_ms END) AS lo,
               max(CASE WHEN r.response_ms BETWEEN b.q1_ms - 1.5 * (b.q3_ms - b.q1_ms)
                                              AND b.q3_ms + 1.5 * (b.q3_ms - b.q1_ms) THEN r.response_ms END) AS hi,
               count(*) FILTER (WHERE NOT (r.response_ms BETWEEN b.q1_ms - 1.5 * (b.q3_ms - b.q1_ms)
                                              AND b.q3_ms + 1.5 * (b.q3_ms - b.q1_ms))) AS n_out
        FROM rows r JOIN box b ON r.library = b.library GROUP BY r.library)
SELECT CAST(row_number() OVER (ORDER BY b.median_ms NULLS LAST, b.library) AS INTEGER) AS rank,
       b.library, b.n, b.min_ms, b.q1_ms, b.median_ms, b.q3_ms, b.max_ms, b.mean_ms,
       w.lo AS whisker_lo_ms, w.hi AS whisker_hi_ms, w.n_out AS n_outliers
FROM box b JOIN w ON b.library = w.library
""")


CLOUD_LATENCY_DISTRIBUTION_SQL = _distribution_sql("cloud")
LOCAL_LATENCY_DISTRIBUTION_SQL = _distribution_sql("local")


def rsa_vs_mlkem(flat: DataFrame, rsa: str = "RSA-2048") -> DataFrame:
    """Key generation: median of ``rsa`` against the plain mean of per-library ML-KEM medians.

    One row. ``visible`` tells whether any RSA-2048 or ML-KEM row exists in any operation.
    """
    lib = F.col("library")
    is_mlkem = F.lower(lib).contains("ml-kem")
    keygen = flat.where((F.lower("operation") == "keygen") & ((lib == rsa) | is_mlkem))
    med = grouped_quantiles(keygen, ["library"], {"median_ms": (MS, 0.5)})
    sides = med.select(F.when(F.col("library") == rsa, F.col("median_ms")).alias("_rsa"),
                       F.when(F.lower("library").contains("ml-kem"), F.col("median_ms")).alias("_kem"),
                       F.lit(None).cast("boolean").alias("_any"))
    present = flat.select(F.lit(None).cast("double").alias("_rsa"), F.lit(None).cast("double").alias("_kem"),
                          ((lib == rsa) | is_mlkem).alias("_any"))
    one = sides.unionByName(present).agg(
        F.max("_rsa").alias("rsa_median_ms"), F.avg("_kem").alias("mlkem_ms"),
        F.coalesce(F.max("_any"), F.lit(False)).alias("visible"))
    ratio = F.when(F.col("rsa_median_ms").isNotNull() & (F.col("rsa_median_ms") != 0)
                   & (F.col("mlkem_ms") > 0), F.col("rsa_median_ms") / F.col("mlkem_ms"))
    return one.select("rsa_median_ms", "mlkem_ms", ratio.alias("ratio"), "visible")


RSA_VS_MLKEM_SQL = with_flat("""
, med AS (SELECT library, quantile_cont(response_ms, 0.5) AS m FROM flat
          WHERE lower(operation) = 'keygen' GROUP BY library)
, sides AS (SELECT max(CASE WHEN library = 'RSA-2048' THEN m END) AS rsa_median_ms,
                   avg(CASE WHEN contains(lower(library), 'ml-kem') THEN m END) AS mlkem_ms FROM med)
SELECT rsa_median_ms, mlkem_ms,
       CASE WHEN rsa_median_ms IS NOT NULL AND rsa_median_ms <> 0 AND mlkem_ms > 0
            THEN rsa_median_ms / mlkem_ms END AS ratio,
       (SELECT coalesce(bool_or(library = 'RSA-2048' OR contains(lower(library), 'ml-kem')), false) FROM flat)
         AS visible
FROM sides
""")


def median_order(flat: DataFrame) -> DataFrame:
    """Libraries by ascending median latency (ties by name): the order of the box plots."""
    med = grouped_quantiles(flat, ["library"], {"median_ms": (MS, 0.5)})
    w = Window.orderBy(F.col("median_ms").asc_nulls_last(), "library")
    return med.select(F.row_number().over(w).cast("int").alias("position"), "library", "median_ms")


MEDIAN_ORDER_SQL = with_flat("""
SELECT CAST(row_number() OVER (ORDER BY median_ms NULLS LAST, library) AS INTEGER) AS position, library, median_ms
FROM (SELECT library, quantile_cont(response_ms, 0.5) AS median_ms FROM flat GROUP BY library)
""")
