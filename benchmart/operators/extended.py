"""Tail latency, budgets, baselines, payload sensitivity, throughput and side-by-side comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.categories import functional_operation
from ..functions.sql import functional_operation_sql, quote
from ..session import broadcast_if_small
from .flatten import with_flat
from .quantiles import grouped_quantiles

MS = "response_ms"
KEYS = ("library", "operation")
APPROX_ACCURACY = 10_000


def latency_percentiles(flat: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Exact interpolated p50, p95, p99, the maximum and n of non-NULL latency per group."""
    return grouped_quantiles(flat, keys, {"p50_ms": (MS, 0.5), "p95_ms": (MS, 0.95), "p99_ms": (MS, 0.99)},
                             aggs=[F.count(MS).alias("n"), F.max(MS).alias("max_ms")]).select(
        *keys, "n", "p50_ms", "p95_ms", "p99_ms", "max_ms")


LATENCY_PERCENTILES_SQL = with_flat("""
SELECT library, operation, count(response_ms) AS n, quantile_cont(response_ms, 0.5) AS p50_ms,
       quantile_cont(response_ms, 0.95) AS p95_ms, quantile_cont(response_ms, 0.99) AS p99_ms,
       max(response_ms) AS max_ms
FROM flat GROUP BY library, operation
""")


def latency_percentiles_approx(flat: DataFrame, keys: Sequence[str] = KEYS,
                               accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate percentiles from a mergeable sketch; rank error at most n / accuracy.

    One partial-then-final aggregate with bounded memory per group, whatever the skew.
    """
    q = F.percentile_approx(MS, [0.5, 0.95, 0.99], accuracy)
    g = flat.groupBy(*keys).agg(F.count(MS).alias("n"), q.alias("_q"), F.max(MS).alias("max_ms"))
    return g.select(*keys, "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms"), "max_ms")


def sla_breaches(flat: DataFrame, p99_budget_ms: float = 500.0, sign_budget_ms: float = 2000.0) -> DataFrame:
    """Groups whose p99 exceeds the budget, or whose mean signing time is too slow."""
    g = grouped_quantiles(flat, KEYS, {"p99_ms": (MS, 0.99)}, aggs=[F.avg(MS).alias("mean_ms")])
    p99_breach = F.coalesce(F.col("p99_ms") > p99_budget_ms, F.lit(False))
    sign_breach = F.coalesce((F.col("operation") == "sign") & (F.col("mean_ms") > sign_budget_ms), F.lit(False))
    return g.select(*KEYS, "p99_ms", "mean_ms", p99_breach.alias("p99_breach"),
                    sign_breach.alias("sign_breach")).where(F.col("p99_breach") | F.col("sign_breach"))


SLA_BREACHES_SQL = with_flat("""
SELECT * FROM (
  SELECT library, operation, p99_ms, mean_ms, coalesce(p99_ms > 500.0, false) AS p99_breach,
         coalesce(operation = 'sign' AND mean_ms > 2000.0, false) AS sign_breach
  FROM (SELECT library, operation, quantile_cont(response_ms, 0.99) AS p99_ms, avg(response_ms) AS mean_ms
        FROM flat GROUP BY library, operation))
WHERE p99_breach OR sign_breach
""")


def _cell_join(left: DataFrame, cells: DataFrame, name_left: Column | None = None) -> Column:
    cond = (left["sk_hardware"] == cells["_hw"]) & left["payload_kb"].eqNullSafe(cells["_payload"]) \
        & (left["_fop"] == cells["_fop2"])
    if name_left is not None:
        cond = cond & (name_left == cells["_name"])
    return cond


def _facts_named(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame) -> DataFrame:
    a = dim_algorithm.select("sk_algorithm", "algorithm_name")
    o = dim_operation.select("sk_operation", functional_operation("operation_name").alias("_fop"))
    return fact.join(a, "sk_algorithm").join(o, "sk_operation")


def vs_classic_pct(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
                   baseline: str = "RSA-2048") -> DataFrame:
    """Latency change of each fact against the baseline algorithm's mean in the same cell.

    A cell is (machine, payload, functional operation). The baseline means form a table
    of at most machines x payloads x operations rows, broadcast after a size check.
    """
    f = _facts_named(fact, dim_algorithm, dim_operation)
    cells = (f.where(F.col("algorithm_name") == baseline)
             .groupBy(F.col("sk_hardware").alias("_hw"), F.col("payload_kb").alias("_payload"),
                      F.col("_fop").alias("_fop2"))
             .agg(F.avg("latencia_ms").alias("baseline_mean_ms")))
    cells = broadcast_if_small(cells)
    j = f.join(cells, _cell_join(f, cells), "left")
    pct = F.when(F.col("baseline_mean_ms").isNotNull() & (F.col("baseline_mean_ms") != 0),
                 100.0 * (F.col("latencia_ms") / F.col("baseline_mean_ms") - 1))
    return j.select("sk_benchmark", "baseline_mean_ms", pct.alias("vs_classic_pct"))


def _named_facts_sql() -> str:
    return f"""
SELECT f.*, a.algorithm_name, {functional_operation_sql('o.operation_name')} AS fop
FROM fact_benchmark f JOIN dim_algorithm a ON f.sk_algorithm = a.sk_algorithm
JOIN dim_operation o ON f.sk_operation = o.sk_operation
"""


VS_CLASSIC_PCT_SQL = f"""
WITH nf AS ({_named_facts_sql()}),
cells AS (SELECT sk_hardware, payload_kb, fop, avg(latencia_ms) AS m FROM nf
          WHERE algorithm_name = 'RSA-2048' GROUP BY sk_hardware, payload_kb, fop)
SELECT nf.sk_benchmark, c.m AS baseline_mean_ms,
       CASE WHEN c.m IS NOT NULL AND c.m <> 0 THEN 100.0 * (nf.latencia_ms / c.m - 1) END AS vs_classic_pct
FROM nf LEFT JOIN cells c ON nf.sk_hardware = c.sk_hardware AND nf.payload_kb IS NOT DISTINCT FROM c.payload_kb
     AND nf.fop = c.fop
"""


def hybrid_overhead_pct(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame) -> DataFrame:
    """Each hybrid fact against the mean of its post-quantum component in the same cell.

    The component is the name after the last '+'. Component means are grouped per
    (name, machine, payload, functional operation) and broadcast after a size check.
    """
    f = _facts_named(fact, dim_algorithm, dim_operation)
    hybrids = f.where(F.col("algorithm_name").contains("+")).withColumn(
        "component", F.element_at(F.split("algorithm_name", r"\+"), -1))
    comps = hybrids.select(F.col("component").alias("_c")).distinct()
    comp_facts = f.join(broadcast_if_small(comps), f["algorithm_name"] == comps["_c"], "left_semi")
    cells = (comp_facts.groupBy(F.col("algorithm_name").alias("_name"), F.col("sk_hardware").alias("_hw"),
                                F.col("payload_kb").alias("_payload"), F.col("_fop").alias("_fop2"))
             .agg(F.avg("latencia_ms").alias("component_mean_ms")))
    cells = broadcast_if_small(cells)
    j = hybrids.join(cells, _cell_join(hybrids, cells, hybrids["component"]), "left")
    pct = F.when(F.col("component_mean_ms").isNotNull() & (F.col("component_mean_ms") != 0),
                 100.0 * (F.col("latencia_ms") / F.col("component_mean_ms") - 1))
    return j.select("sk_benchmark", "component", "component_mean_ms", pct.alias("overhead_pct"))


HYBRID_OVERHEAD_PCT_SQL = f"""
WITH nf AS ({_named_facts_sql()}),
h AS (SELECT *, string_split(algorithm_name, '+')[-1] AS component FROM nf WHERE contains(algorithm_name, '+')),
cells AS (SELECT algorithm_name, sk_hardware, payload_kb, fop, avg(latencia_ms) AS m FROM nf
          GROUP BY algorithm_name, sk_hardware, payload_kb, fop)
SELECT h.sk_benchmark, h.component, c.m AS component_mean_ms,
       CASE WHEN c.m IS NOT NULL AND c.m <> 0 THEN 100.0 * (h.latencia_ms / c.m - 1) END AS overhead_pct
FROM h LEFT JOIN cells c ON c.algorithm_name = h.component AND h.sk_hardware = c.sk_hardware
     AND h.payload_kb IS NOT DISTINCT FROM c.payload_kb AND h.fop = c.fop
"""


def payload_sensitivity(flat: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Least-squares line of latency on payload per group, with R^2 and Pearson correlation."""
    rows = flat.where(F.col("payload_kb").isNotNull() & F.col(MS).isNotNull())
    y, x = F.col(MS), F.col("payload_kb")
    g = rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"),
        F.covar_samp(x, y).alias("_cov"), F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    both = fit & (F.col("_vy") > 0)
    corr = F.col("_cov") / (F.col("_sx") * F.col("_sy"))
    return g.select(*keys, "n", F.when(fit, F.col("_slope")).alias("slope"),
                    F.when(fit, F.col("_icpt")).alias("intercept"),
                    F.when(both, corr * corr).alias("r2"), F.when(both, corr).alias("corr"))


PAYLOAD_SENSITIVITY_SQL = with_flat("""
SELECT library, operation, n,
       CASE WHEN n >= 2 AND vx > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN power(covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)), 2) END AS r2,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr
FROM (SELECT library, operation, payload_kb AS x, response_ms AS y,
             count(*) OVER w AS n, var_pop(payload_kb) OVER w AS vx, var_pop(response_ms) OVER w AS vy
      FROM flat WHERE payload_kb IS NOT NULL AND response_ms IS NOT NULL
      WINDOW w AS (PARTITION BY library, operation))
GROUP BY library, operation, n, vx, vy
""")


def throughput(flat: DataFrame, keys: Sequence[str] = ("library", "operation", "payload_kb")) -> DataFrame:
    """Operations per second from mean latency per algorithm, operation and payload."""
    g = flat.groupBy(*keys).agg(F.avg(MS).alias("mean_ms"), F.count(MS).alias("n"))
    return g.select(*keys, "mean_ms", "n",
                    F.when(F.col("mean_ms") > 0, 1000.0 / F.col("mean_ms")).alias("ops_per_second"))


THROUGHPUT_SQL = with_flat("""
SELECT library, operation, payload_kb, mean_ms, n, CASE WHEN mean_ms > 0 THEN 1000.0 / mean_ms END AS ops_per_second
FROM (SELECT library, operation, payload_kb, avg(response_ms) AS mean_ms, count(response_ms) AS n
      FROM flat GROUP BY library, operation, payload_kb)
""")


def compare_libraries(flat: DataFrame, a: str = "RSA-2048", b: str = "ML-KEM-512") -> DataFrame:
    """Mean latency of two algorithms per functional operation, and their ratio."""
    rows = flat.where(F.col("library").isin(a, b)).withColumn("_op", functional_operation("operation"))
    ms_a = F.when(F.col("library") == a, F.col(MS))
    ms_b = F.when(F.col("library") == b, F.col(MS))
    g = rows.groupBy(F.col("_op").alias("operation")).agg(
        F.avg(ms_a).alias("mean_a_ms"), F.avg(ms_b).alias("mean_b_ms"),
        F.count(ms_a).alias("n_a"), F.count(ms_b).alias("n_b"))
    ratio = F.when(F.col("mean_a_ms").isNotNull() & F.col("mean_b_ms").isNotNull() & (F.col("mean_b_ms") != 0),
                   F.col("mean_a_ms") / F.col("mean_b_ms"))
    return g.select("operation", "mean_a_ms", "mean_b_ms", "n_a", "n_b", ratio.alias("ratio"))


def compare_libraries_sql(a: str = "RSA-2048", b: str = "ML-KEM-512") -> str:
    return with_flat(f"""
SELECT operation, mean_a_ms, mean_b_ms, n_a, n_b,
       CASE WHEN mean_a_ms IS NOT NULL AND mean_b_ms IS NOT NULL AND mean_b_ms <> 0 THEN mean_a_ms / mean_b_ms END AS ratio
FROM (SELECT {functional_operation_sql('operation')} AS operation,
             avg(CASE WHEN library = {quote(a)} THEN response_ms END) AS mean_a_ms,
             avg(CASE WHEN library = {quote(b)} THEN response_ms END) AS mean_b_ms,
             count(CASE WHEN library = {quote(a)} THEN response_ms END) AS n_a,
             count(CASE WHEN library = {quote(b)} THEN response_ms END) AS n_b
      FROM flat WHERE library IN ({quote(a)}, {quote(b)})
      GROUP BY 1)
""")


COMPARE_LIBRARIES_SQL = compare_libraries_sql()


MACHINE_KEYS = ["environment", "processor", "operating_system"]


def machine_speedup(flat: DataFrame) -> DataFrame:
    """Machines ranked per algorithm and operation by mean latency, against the fastest one.

    One row per (algorithm, operation, machine) with non-NULL latency: ``mean_ms``, ``n``,
    ``slowdown`` = mean / the fastest machine's mean (1.0 for the fastest; NULL when that
    mean is not positive) and ``rank`` (1 = fastest, ties by machine names). The window runs
    over the per-machine means only, one partition per algorithm and operation.
    """
    keys = ["library", "operation"]
    g = flat.where(F.col(MS).isNotNull()).groupBy(*keys, *MACHINE_KEYS).agg(
        F.avg(MS).alias("mean_ms"), F.count(MS).alias("n"))
    pair = Window.partitionBy(*keys)
    order = Window.partitionBy(*keys).orderBy(F.col("mean_ms").asc(),
                                              *[F.col(c).asc_nulls_last() for c in MACHINE_KEYS])
    best = F.min("mean_ms").over(pair)
    return g.select(*keys, *MACHINE_KEYS, "mean_ms", "n",
                    F.when(best > 0, F.col("mean_ms") / best).alias("slowdown"),
                    F.row_number().over(order).cast("int").alias("rank"))


MACHINE_SPEEDUP_SQL = with_flat("""
SELECT library, operation, environment, processor, operating_system, mean_ms, n,
       CASE WHEN min(mean_ms) OVER (PARTITION BY library, operation) > 0
            THEN mean_ms / min(mean_ms) OVER (PARTITION BY library, operation) END AS slowdown,
       CAST(row_number() OVER (PARTITION BY library, operation
                               ORDER BY mean_ms, environment NULLS LAST, processor NULLS LAST,
                                        operating_system NULLS LAST) AS INTEGER) AS rank
FROM (SELECT library, operation, environment, processor, operating_system, avg(response_ms) AS mean_ms,
             count(response_ms) AS n
      FROM flat WHERE response_ms IS NOT NULL
      GROUP BY library, operation, environment, processor, operating_system)
""")
