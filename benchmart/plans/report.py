"""Dashboard reports: the six panels of a selection, their visibility, saved requests in bulk.

A panel is shown only when it has rows and the selection's inferred preset does not hide
it. Visibility needs the number of groups each panel would show, not the panels
themselves, so it is computed in one grouped pass over the filtered rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.categories import SECURITY_ORDINAL, contains_any_ci, normalize_category
from ..operators import filters, kpis, panels
from ..operators.filters import CLEAR, CONTRACTS, PAYMENTS, Selection
from ..session import materialize

PANELS = ["kem_ranking", "security_vs_speed", "signature_comparison", "cloud_latency", "local_latency",
          "rsa_vs_mlkem"]
PAYMENT_OPERATIONS = ["encap", "decap", "keygen", "encrypt", "decrypt"]
CONTRACT_OPERATIONS = ["sign", "verify", "keygen"]
MS = "response_ms"


def infer_preset(selection: Selection) -> str | None:
    """'payments', 'contracts' or None, from the libraries and operations selected."""
    libs, ops = list(selection.libraries), list(selection.operations)
    if (len(libs) == 1 and libs[0] == "ML-KEM-512") or (ops and all(o in PAYMENT_OPERATIONS for o in ops)):
        return "payments"
    if (libs and all("ML-DSA" in str(x) for x in libs)) or (ops and all(o in CONTRACT_OPERATIONS for o in ops)):
        return "contracts"
    return None


def _flags(lib: Column, op: Column, level: Column, env_type: Column) -> dict[str, Column]:
    low = F.lower(lib)
    sig = contains_any_ci(lib, panels.SIGNATURE_MARKERS) & op.isin("sign", "verify")
    return {
        "kem": F.coalesce(low.contains("ml-kem") & (F.lower(op) == "encap"), F.lit(False)),
        "sec": F.coalesce(level.isin(list(SECURITY_ORDINAL)), F.lit(False)),
        "sig": F.coalesce(sig, F.lit(False)),
        "series": F.coalesce(sig & (low.contains("ml-dsa") | low.contains("slh-dsa")), F.lit(False)),
        "cloud": F.coalesce(F.lower(env_type) == "cloud", F.lit(False)),
        "local": F.coalesce(F.lower(env_type) == "local", F.lit(False)),
        "rsa_kem": F.coalesce((lib == "RSA-2048") | low.contains("ml-kem"), F.lit(False)),
    }


def _panel_counts(cells: DataFrame, weight: str) -> list[Column]:
    """Aggregates over cells (rows carrying flags and a row count ``weight``)."""
    has = F.col(weight) > 0
    lib = F.col("library")
    return [
        F.sum(weight).alias("n_filtered"),
        F.count_distinct(F.when(has & F.col("kem"), lib)).alias("n_kem_ranking"),
        F.count_distinct(F.when(has & F.col("sec"), F.struct(lib, F.col("security_level")))).alias(
            "n_security_vs_speed"),
        F.count_distinct(F.when(has & F.col("sig"), F.struct(lib, F.col("operation")))).alias(
            "n_signature_comparison"),
        F.max(has & F.col("series")).alias("any_series"),
        F.count_distinct(F.when((F.col("n_ms") > 0) & F.col("cloud"), lib)).alias("n_cloud_latency"),
        F.count_distinct(F.when((F.col("n_ms") > 0) & F.col("local"), lib)).alias("n_local_latency"),
        F.max(has & F.col("rsa_kem")).alias("any_rsa_kem"),
    ]


def _visibility_rows(payments: Column, contracts: Column) -> Column:
    """Six (panel, visible, n_rows) structs from the per-selection counts."""
    rows = []
    some = F.coalesce(F.col("n_filtered"), F.lit(0)) > 0
    for p in PANELS:
        n = F.lit(1).cast("bigint") if p == "rsa_vs_mlkem" else F.coalesce(F.col(f"n_{p}"), F.lit(0)).cast("bigint")
        vis = some & (n > 0)
        if p == "signature_comparison":
            vis = vis & F.coalesce(F.col("any_series"), F.lit(False)) & ~payments
        if p == "rsa_vs_mlkem":
            vis = vis & F.coalesce(F.col("any_rsa_kem"), F.lit(False)) & ~contracts
        if p == "kem_ranking":
            vis = vis & ~contracts
        rows.append(F.struct(F.lit(p).alias("panel"), vis.alias("visible"), n.alias("n_rows")))
    return F.array(*rows)


def panel_visibility(filtered: DataFrame, selection: Selection) -> DataFrame:
    """Six rows: each panel, whether it is shown, and its row count over the filtered rows."""
    preset = infer_preset(selection)
    f = _flags(F.col("library"), F.col("operation"), F.col("security_level"), F.col("environment_type"))
    cells = (filtered.groupBy("library", "operation", "security_level", "environment_type")
             .agg(F.count("*").alias("_rows"), F.count(MS).alias("n_ms"))
             .withColumns(f))
    counts = cells.agg(*_panel_counts(cells, "_rows"))
    rows = _visibility_rows(F.lit(preset == "payments"), F.lit(preset == "contracts"))
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")


@dataclass
class Report:
    """The filtered rows of one selection, their panel visibility and (built on first use) the panels."""

    filtered: DataFrame
    visibility: DataFrame

    @cached_property
    def panels(self) -> dict[str, DataFrame]:
        f = self.filtered
        return {
            "kem_ranking": panels.kem_ranking(f),
            "security_vs_speed": panels.security_vs_speed(f),
            "signature_comparison": panels.signature_comparison(f),
            "cloud_latency": panels.latency_distribution(f, "cloud"),
            "local_latency": panels.latency_distribution(f, "local"),
            "rsa_vs_mlkem": panels.rsa_vs_mlkem(f),
        }


def report_panels(flat: DataFrame, selection: Selection, persist: bool = True) -> Report:
    """Filter once, then the six panels over the same filtered rows and their visibility.

    With ``persist`` the filtered rows are kept (memory, then disk) for the panels to
    reuse instead of re-reading the measurements six times.
    """
    filtered = filters.apply_filters(flat, selection)
    if persist:
        filtered = filtered.persist(StorageLevel.MEMORY_AND_DISK)
    return Report(filtered, panel_visibility(filtered, selection))


# ---- saved requests in bulk -------------------------------------------------------------

# Each saved list and the attribute it filters.
LISTS = {"environments": "environment", "libraries": "library", "operations": "operation",
         "environment_types": "environment_type", "processors": "processor", "operating_systems": "operating_system",
         "crypto_types": "_category"}


def _list(c: str) -> Column:
    """A saved list without NULL entries; NULL or empty means no filter."""
    return F.coalesce(F.filter(F.col(c), lambda x: x.isNotNull()), F.array().cast("array<string>"))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Per request: the effective lists after presets, the range and the inferred preset."""
    preset = F.lower(F.col("preset"))
    cols = {}
    for c in LISTS:
        given = _list(c)
        pay = F.array(*[F.lit(v) for v in getattr(PAYMENTS, c)]).cast("array<string>")
        con = F.array(*[F.lit(v) for v in getattr(CONTRACTS, c)]).cast("array<string>")
        empty = F.array().cast("array<string>")
        cols[c] = (F.when(preset == "payments", pay).when(preset == "contracts", con)
                   .when(preset == "clear", empty).otherwise(given))
    r = requests.select("request_id", *[v.alias(k) for k, v in cols.items()],
                        F.col("latency_range").alias("_range"))
    lo, hi = F.get("_range", 0), F.get("_range", 1)
    ok = F.coalesce(F.size("_range") == 2, F.lit(False)) & lo.isNotNull() & hi.isNotNull()
    r = r.withColumns({"lo": F.when(ok, lo).otherwise(F.lit(filters.DEFAULT_RANGE[0])),
                       "hi": F.when(ok, hi).otherwise(F.lit(filters.DEFAULT_RANGE[1]))})
    r = r.withColumn("crypto_types", F.transform("crypto_types", lambda x: normalize_category(x)))
    libs, ops = F.col("libraries"), F.col("operations")
    pay_ops = F.array(*[F.lit(o) for o in PAYMENT_OPERATIONS])
    con_ops = F.array(*[F.lit(o) for o in CONTRACT_OPERATIONS])
    is_pay = ((F.size(libs) == 1) & F.coalesce(F.get(libs, 0) == "ML-KEM-512", F.lit(False))) | _only(ops, pay_ops)
    is_con = ((F.size(libs) > 0) & F.forall(libs, lambda x: x.contains("ML-DSA"))) | _only(ops, con_ops)
    return r.withColumns({"is_payments": is_pay, "is_contracts": ~is_pay & is_con}).drop("_range")


def _only(arr: Column, allowed: Column) -> Column:
    """Non-empty and every item allowed."""
    return (F.size(arr) > 0) & (F.size(F.array_except(arr, allowed)) == 0)


# Different latencies that one task sorts, and range ends that it looks up among them.
SLICE_LATENCIES = 250_000
SLICE_ENDS = 20_000
# What :func:`_visibility_rows` needs to know of a selection besides its number of rows.
COUNTS = [*[f"n_{p}" for p in PANELS if p != "rsa_vs_mlkem"], "any_series", "any_rsa_kem"]
REQUEST = ["_request", "request_id", "is_payments", "is_contracts"]


@dataclass
class LatencyIndex:
    """The measured latencies, cut into slices of ascending values (:func:`index_latencies`).

    ``cells`` has one row per combination of filterable attributes, so its size is bounded by the
    dimensions. ``latencies`` has each different latency of a cell with its count and first row.
    ``later`` sums up, per slice and cell, the latencies of all later slices in one row of the same form.
    """

    cells: pd.DataFrame
    latencies: DataFrame
    later: DataFrame
    cuts: list[float]

    def slice_of(self, df: DataFrame, column: str) -> DataFrame:
        """``df`` with the number of the slice that a value belongs to; NaN is in the last one."""
        return Bucketizer(splits=self.cuts, inputCol=column, outputCol="_slice", handleInvalid="keep").transform(df)


def _panel_groups() -> dict[str, Column]:
    """For each count of :func:`_visibility_rows`, the group in which a cell is shown, or NULL."""
    flag = _flags(F.col("library"), F.col("operation"), F.col("security_level"), F.col("environment_type"))
    lib = F.col("library")
    return {
        "n_kem_ranking": F.when(flag["kem"], lib),
        "n_security_vs_speed": F.when(flag["sec"], F.to_json(F.array(lib, "security_level"))),
        "n_signature_comparison": F.when(flag["sig"], F.to_json(F.array(lib, "operation"))),
        "n_cloud_latency": F.when(flag["cloud"], lib),
        "n_local_latency": F.when(flag["local"], lib),
        "any_series": F.when(flag["series"], F.lit("any")),
        "any_rsa_kem": F.when(flag["rsa_kem"], F.lit("any")),
    }


def index_latencies(flat: DataFrame) -> LatencyIndex:
    """Prepare the measurements for :func:`answer_requests`; one index serves any number of calls."""
    attributes = [c for c in LISTS.values() if c != "_category"] + ["crypto_type", "security_level"]
    # the hash skips NULLs, so their places are hashed too
    rows = flat.where(F.col(MS).isNotNull()).withColumn("_cell", F.xxhash64(*attributes, *[F.col(c).isNull() for c in attributes]))
    cells = rows.select("_cell", *attributes).distinct()
    cells = cells.withColumns({"_category": normalize_category("crypto_type"), **_panel_groups()}).toPandas().sort_values("_cell", ignore_index=True)
    latencies = materialize(rows.groupBy("_cell", F.col(MS).alias("_ms")).agg(
        F.count("*").alias("_n"), F.min("row_order").alias("_row_order")), "latencies")
    n = -(-latencies.count() // SLICE_LATENCIES)
    inner = latencies.approxQuantile("_ms", [i / n for i in range(1, n)], 0.25 / n) if n > 1 else []
    index = LatencyIndex(cells, latencies, latencies, sorted({-math.inf, 0.0, *inner, math.inf}))
    sums = index.slice_of(latencies, "_ms").groupBy("_slice", "_cell").agg(
        F.sum("_n").alias("_n"), F.min("_ms").alias("_ms"), F.min_by("_row_order", "_ms").alias("_row_order"))
    every = flat.sparkSession.range(len(index.cuts)).select(F.col("id").cast("double").alias("_slice")).crossJoin(
        F.broadcast(sums.select("_cell").distinct()))
    after = Window.partitionBy("_cell").orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    first = F.when(F.col("_n").isNotNull(), F.struct("_ms", "_row_order"))  # NULL where a slice has none of the cell
    later = every.join(sums, ["_slice", "_cell"], "left").select(
        "_slice", "_cell", F.sum("_n").over(after).alias("_n"), F.min(first).over(after).alias("_first"))
    index.later = materialize(later.where("_n > 0").select("_slice", "_cell", "_first._ms", "_n", "_first._row_order"),
                              "later-latencies")
    return index


def _look_up(cells: pd.DataFrame):
    """A function that looks up range ends among the latencies of their slice, from the highest down.

    On the way it keeps, for each cell, the number of latencies passed and the last of them: the
    cell's first latency in a range that begins here.
    """
    ids, library = cells["_cell"].to_numpy(), cells["library"].to_numpy()
    having = {name: {v: (cells[c] == v).to_numpy() for v in cells[c].dropna().unique()} for name, c in LISTS.items()}
    codes = [pd.factorize(cells[c]) for c in COUNTS]
    # the groups of all panels are numbered in one go; each panel begins with a number for "not shown"
    begin = np.cumsum([0, *[len(names) + 1 for _, names in codes]])[:-1]
    groups = np.stack([code + 1 + b for (code, _), b in zip(codes, begin)], axis=1)
    n_groups = sum(len(names) + 1 for _, names in codes)
    is_kem = cells["n_kem_ranking"].notna().to_numpy()

    def selected(lists: dict) -> np.ndarray:
        chosen = np.ones(len(ids), bool)
        for name, cells_of in having.items():
            if lists[name]:
                chosen &= np.any([cells_of[v] for v in lists[name] if v in cells_of] or [np.zeros(len(ids), bool)], axis=0)
        return np.flatnonzero(chosen)

    def look_up(ends: pa.Table, latencies: pa.Table) -> pa.Table:
        ms, order = latencies["_ms"].to_numpy(), latencies["_row_order"].to_numpy()
        by_value = np.lexsort((order, ms))
        ms, n = ms[by_value], latencies["_n"].to_numpy()[by_value]
        cell = np.searchsorted(ids, latencies["_cell"].to_numpy()[by_value])
        lower, at = ends["_lower"].to_numpy(), ends["_at"].to_numpy()
        start = np.where(lower, np.searchsorted(ms, at, "left"), np.searchsorted(ms, at, "right"))
        stop = np.searchsorted(ms, ends["hi"].to_numpy(), "right")
        lists = ends.select(list(LISTS)).to_pylist()
        passed, first, reached = np.zeros(len(ids), np.int64), np.full(len(ids), len(ms)), len(ms)
        total, best = np.zeros(len(at), np.int64), [None] * len(at)
        counts = np.zeros((len(at), len(COUNTS)), np.int64)
        for i in np.argsort(-start, kind="stable"):
            if start[i] < reached:
                down = np.arange(reached - 1, start[i] - 1, -1)
                np.add.at(passed, cell[down], n[down])
                first[cell[down]] = down
                reached = start[i]
            chosen = selected(lists[i])
            total[i] = passed[chosen].sum() * (1 if lower[i] else -1)
            if lower[i]:
                found = chosen[first[chosen] < stop[i]]
                shown = np.zeros(n_groups, np.int64)
                shown[groups[found]] = 1
                shown[begin] = 0
                counts[i] = np.add.reduceat(shown, begin)
                kem = first[found[is_kem[found]]]
                best[i] = library[cell[kem.min()]] if len(kem) else None
        return pa.table({**{c: ends[c] for c in REQUEST}, "_total": total, "best_kem": pa.array(best, pa.string()),
                         **{c: counts[:, k] for k, c in enumerate(COUNTS)}})

    return look_up


def answer_requests(index: LatencyIndex, requests: DataFrame) -> DataFrame:
    """Panel visibility, sizes, filtered row count and fastest ML-KEM algorithm per request.

    Both ends of a request's range go to the slice of latencies that they fall into. The lower end
    finds the first latency of every selected cell and so the cells with a latency in the range. The
    range holds as many rows as follow its lower end, less those after its upper end. A slice with
    many ends is given to several tasks.
    """
    req = normalize_requests(requests).withColumn("_request", F.monotonically_increasing_id())
    both = F.array(F.struct(F.lit(True).alias("_lower"), F.col("lo").alias("_at")),
                   F.struct(F.lit(False).alias("_lower"), F.col("hi").alias("_at")))
    ends = req.select(*REQUEST, *LISTS, "hi", F.explode(both).alias("_end")).select("*", "_end.*").drop("_end")
    ends = index.slice_of(ends, "_at")
    parts = F.broadcast(ends.groupBy("_slice").agg(F.ceil(F.count("*") / SLICE_ENDS).alias("_parts")))
    dealt = ends.join(parts, "_slice").withColumn("_part", F.pmod(F.hash("_request"), "_parts").cast("long")).drop("_parts")
    latencies = index.slice_of(index.latencies, "_ms").unionByName(index.later).join(parts, "_slice").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    found = dealt.groupBy("_slice", "_part").cogroup(latencies.groupBy("_slice", "_part")).applyInArrow(
        _look_up(index.cells), "_request long, request_id long, is_payments boolean, is_contracts boolean, _total long, "
        "best_kem string, " + ", ".join(f"{c} long" for c in COUNTS))
    answers = found.groupBy(*REQUEST).agg(
        F.greatest(F.sum("_total"), F.lit(0)).alias("n_filtered"), F.coalesce(F.max("best_kem"), F.lit("--")).alias("best_kem"),
        *[(F.max(c) > 0 if c.startswith("any_") else F.max(c)).alias(c) for c in COUNTS])
    rows = _visibility_rows(F.col("is_payments"), F.col("is_contracts"))
    return answers.select("request_id", F.explode(rows).alias("_r"), "n_filtered", "best_kem").select(
        "request_id", "_r.panel", "_r.visible", "_r.n_rows", "n_filtered", "best_kem")


def batch_dashboard_requests(flat: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer saved requests over the measurements (:func:`answer_requests`)."""
    return answer_requests(index_latencies(flat), requests)


def startup_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Load the flat table, then the unfiltered panels, headline strip, options, summary and details."""
    from .load import load_flat
    # every part reads the same flat rows: write them once to the shared work folder
    flat = materialize(load_flat(spark, root).df, "startup-flat")
    report = report_panels(flat, CLEAR, persist=False)
    out = {f"panel_{k}": v for k, v in report.panels.items()}
    out["panel_visibility"] = report.visibility
    out["kpi_summary"] = kpis.kpi_summary(flat)
    out["filter_options"] = kpis.filter_options(flat)
    out["active_value_summary"] = kpis.active_value_summary(flat)
    for section in filters.DETAIL_COLUMNS:
        out[f"detail_{section}"] = filters.detail_table(flat, section)
    return out


def startup_report_frame(spark: SparkSession, root: str) -> DataFrame:
    """The start-up report as one long table: part, row count and visibility of each piece."""
    parts = startup_report(spark, root)
    vis = parts["panel_visibility"].select(F.concat(F.lit("panel_"), "panel").alias("part"),
                                           F.col("visible"))
    counts = None
    for name, df in parts.items():
        c = df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("part"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(vis, "part", "left").select("part", "n_rows", F.coalesce("visible", F.lit(True)).alias("shown"))



# ---- reference SQL -------------------------------------------------------------------

def _panel_sql(filtered_cte: str, key: str, pay: str, con: str) -> str:
    """Per-key panel counts over a CTE of filtered rows, unpivoted to six panel rows."""
    from ..functions.sql import contains_any_ci_sql, quote
    levels = ", ".join(quote(x) for x in SECURITY_ORDINAL)
    sig = f"({contains_any_ci_sql('library', panels.SIGNATURE_MARKERS)} AND operation IN ('sign', 'verify'))"
    kem = "(contains(lower(library), 'ml-kem') AND lower(operation) = 'encap')"
    return f"""
, agg AS (SELECT {key}, count(*) AS n_filtered,
                 count(DISTINCT library) FILTER (WHERE {kem}) AS n_kem,
                 count(DISTINCT library || chr(1) || security_level) FILTER (WHERE security_level IN ({levels})) AS n_sec,
                 count(DISTINCT library || chr(1) || operation) FILTER (WHERE {sig}) AS n_sig,
                 coalesce(bool_or({sig} AND (contains(lower(library), 'ml-dsa') OR contains(lower(library), 'slh-dsa'))),
                          false) AS any_series,
                 count(DISTINCT library) FILTER (WHERE lower(environment_type) = 'cloud' AND response_ms IS NOT NULL)
                   AS n_cloud,
                 count(DISTINCT library) FILTER (WHERE lower(environment_type) = 'local' AND response_ms IS NOT NULL)
                   AS n_local,
                 coalesce(bool_or(library = 'RSA-2048' OR contains(lower(library), 'ml-kem')), false) AS any_rk,
                 coalesce(first(library ORDER BY response_ms, row_order) FILTER (WHERE {kem} AND response_ms IS NOT NULL),
                          '--') AS best_kem
          FROM {filtered_cte} GROUP BY {key})
, full_agg AS (SELECT k.{key}, k.pay, k.con, coalesce(a.n_filtered, 0) AS n_filtered, coalesce(a.n_kem, 0) AS n_kem,
                      coalesce(a.n_sec, 0) AS n_sec, coalesce(a.n_sig, 0) AS n_sig,
                      coalesce(a.any_series, false) AS any_series, coalesce(a.n_cloud, 0) AS n_cloud,
                      coalesce(a.n_local, 0) AS n_local, coalesce(a.any_rk, false) AS any_rk,
                      coalesce(a.best_kem, '--') AS best_kem
               FROM keys k LEFT JOIN agg a ON k.{key} = a.{key})
, p AS (
  SELECT {key}, 'kem_ranking' AS panel, n_filtered > 0 AND n_kem > 0 AND NOT con AS visible,
         CAST(n_kem AS BIGINT) AS n_rows, n_filtered, best_kem FROM full_agg
  UNION ALL SELECT {key}, 'security_vs_speed', n_filtered > 0 AND n_sec > 0, n_sec, n_filtered, best_kem FROM full_agg
  UNION ALL SELECT {key}, 'signature_comparison', n_filtered > 0 AND n_sig > 0 AND any_series AND NOT pay, n_sig,
                   n_filtered, best_kem FROM full_agg
  UNION ALL SELECT {key}, 'cloud_latency', n_filtered > 0 AND n_cloud > 0, n_cloud, n_filtered, best_kem FROM full_agg
  UNION ALL SELECT {key}, 'local_latency', n_filtered > 0 AND n_local > 0, n_local, n_filtered, best_kem FROM full_agg
  UNION ALL SELECT {key}, 'rsa_vs_mlkem', n_filtered > 0 AND any_rk AND NOT con, 1, n_filtered, best_kem FROM full_agg)
"""


def report_panels_sql(selection: Selection) -> str:
    from ..operators.flatten import with_flat
    preset = infer_preset(selection)
    body = filters.apply_filters_body_sql(selection, extra_columns="1 AS k, security_level, ")
    keys = (f", keys AS (SELECT 1 AS k, {str(preset == 'payments').lower()} AS pay, "
            f"{str(preset == 'contracts').lower()} AS con)\n")
    return with_flat(f", filtered AS ({body})\n" + keys + _panel_sql("filtered", "k", "pay", "con")
                     + "SELECT panel, visible, n_rows FROM p")


def batch_dashboard_requests_sql() -> str:
    from ..functions.sql import normalize_category_sql, quote
    from ..operators.flatten import with_flat

    def lst(c):
        return f"list_filter(coalesce({c}, []::VARCHAR[]), lambda x: x IS NOT NULL)"

    def preset_list(c):
        pay = "[" + ", ".join(quote(v) for v in getattr(PAYMENTS, c)) + "]::VARCHAR[]"
        con = "[" + ", ".join(quote(v) for v in getattr(CONTRACTS, c)) + "]::VARCHAR[]"
        return (f"CASE lower(preset) WHEN 'payments' THEN {pay} WHEN 'contracts' THEN {con} "
                f"WHEN 'clear' THEN []::VARCHAR[] ELSE {lst(c)} END")
    names = ["environments", "libraries", "operations", "environment_types", "processors", "operating_systems",
             "crypto_types"]
    pay_ops = ", ".join(quote(o) for o in PAYMENT_OPERATIONS)
    con_ops = ", ".join(quote(o) for o in CONTRACT_OPERATIONS)
    norm_x = normalize_category_sql("x")
    body = f"""
, r0 AS (SELECT request_id, {', '.join(f'{preset_list(c)} AS {c}' for c in names)},
                CASE WHEN len(latency_range) = 2 AND latency_range[1] IS NOT NULL AND latency_range[2] IS NOT NULL
                     THEN latency_range[1] ELSE 0.0 END AS lo,
                CASE WHEN len(latency_range) = 2 AND latency_range[1] IS NOT NULL AND latency_range[2] IS NOT NULL
                     THEN latency_range[2] ELSE 1000.0 END AS hi
         FROM dashboard_requests)
, r AS (SELECT * REPLACE (list_transform(crypto_types, lambda x: {norm_x}) AS crypto_types),
               (len(libraries) = 1 AND libraries[1] = 'ML-KEM-512')
               OR (len(operations) > 0 AND len(list_filter(operations, lambda x: x NOT IN ({pay_ops}))) = 0) AS pay0,
               (len(libraries) > 0 AND len(list_filter(libraries, lambda x: NOT contains(x, 'ML-DSA'))) = 0)
               OR (len(operations) > 0 AND len(list_filter(operations, lambda x: x NOT IN ({con_ops}))) = 0) AS con0
        FROM r0)
, keys AS (SELECT request_id, pay0 AS pay, (NOT pay0) AND con0 AS con, * EXCLUDE (request_id) FROM r)
, filtered AS (
    SELECT k.request_id, f.* FROM keys k JOIN flat f
      ON (len(k.environments) = 0 OR list_contains(k.environments, f.environment))
     AND (len(k.libraries) = 0 OR list_contains(k.libraries, f.library))
     AND (len(k.operations) = 0 OR list_contains(k.operations, f.operation))
     AND (len(k.environment_types) = 0 OR list_contains(k.environment_types, f.environment_type))
     AND (len(k.processors) = 0 OR list_contains(k.processors, f.processor))
     AND (len(k.operating_systems) = 0 OR list_contains(k.operating_systems, f.operating_system))
     AND (len(k.crypto_types) = 0 OR list_contains(k.crypto_types, {normalize_category_sql('f.crypto_type')}))
     AND f.response_ms BETWEEN k.lo AND k.hi)
"""
    return with_flat(body + _panel_sql("filtered", "request_id", "pay", "con")
                     + "SELECT request_id, panel, visible, n_rows, n_filtered, best_kem FROM p")
