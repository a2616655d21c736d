"""Delivered workbooks: the raw measurement sheet and star-schema snapshots.

The listing of delivered files (``bench_files``: path, kind, modified_at, arrived_at,
sheets) decides which files are read. Decoded sheet rows are tables of text
(``bench_raw`` for raw sheets, ``sheet_facts`` for fact sheets); :mod:`.xlsx` decodes
workbook files into the same shape on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import RAW_HEADERS, RAW_ROWS, RAW_SHEET_NAME, SHEET_FACT_COLUMNS
from ..session import broadcast_if_small

STAR_SHEETS = ["dim_algorithm", "dim_operation", "dim_hardware", "fact_benchmark"]


def has_sheet(sheet: str = RAW_SHEET_NAME) -> Column:
    """The file lists exactly this sheet name (case and spacing matter)."""
    return F.coalesce(F.array_contains("sheets", sheet), F.lit(False))


def raw_workbook_files(files: DataFrame, sheet: str = RAW_SHEET_NAME) -> DataFrame:
    """Raw workbooks that carry the measurement sheet."""
    return files.where((F.col("kind") == "raw") & has_sheet(sheet))


def skipped_raw_files(files: DataFrame, sheet: str = RAW_SHEET_NAME) -> DataFrame:
    """Raw workbooks lacking the measurement sheet, with the sheets they do have."""
    return files.where((F.col("kind") == "raw") & ~has_sheet(sheet)).select(
        "path", "modified_at", "arrived_at", "sheets",
        F.lit(f"no sheet '{sheet}'").alias("reason"))


def as_text_rows(rows: DataFrame) -> DataFrame:
    """Impose the all-text raw schema: lineage columns plus every known header as string.

    Headers the rows lack become NULL columns; extra headers are kept after them.
    """
    known = [f.name for f in RAW_ROWS.fields]
    cols = [F.col(c).cast(RAW_ROWS[c].dataType).alias(c) if c in rows.columns
            else F.lit(None).cast(RAW_ROWS[c].dataType).alias(c) for c in known]
    extra = [F.col(c).cast("string") for c in rows.columns if c not in known]
    return rows.select(*cols, *extra)


def scan_raw_workbooks(rows: DataFrame, files: DataFrame, sheet: str = RAW_SHEET_NAME,
                       columns: list[str] | None = None) -> DataFrame:
    """Rows of the measurement sheet of every qualifying raw workbook, as text.

    A row delivered twice (same file and row index) counts once. Re-delivered rows are
    exact copies, so the de-duplication is a ``distinct`` of the projected rows: a hash
    aggregate with map-side partial de-duplication (no sort), shuffled on whole rows,
    which spreads even a huge file evenly. The file list is broadcast after a size check,
    so the scan is filtered without a shuffle. ``columns`` limits the headers kept,
    before the shuffle, so only the needed text moves.
    """
    ok = broadcast_if_small(raw_workbook_files(files, sheet).select(F.col("path").alias("_path")))
    kept = as_text_rows(rows.join(ok, rows["source_file"] == ok["_path"], "left_semi"))
    if columns is not None:
        kept = kept.select("source_file", "row_index", *[c for c in columns if c not in ("source_file", "row_index")])
    return kept.distinct()


def latest_snapshot(files: DataFrame, kind: str = "star") -> DataFrame:
    """Exactly one row: the most recently modified workbook of ``kind`` (ties: smallest path).

    ``available`` is false, with NULL path and time, when there is none. The arrival time
    plays no part.
    """
    star = files.where(F.col("kind") == kind)
    newest = star.agg(F.max("modified_at").alias("_m"))
    cand = star.join(newest, star["modified_at"] == newest["_m"])
    one = cand.agg(F.min("path").alias("path"), F.max("modified_at").alias("modified_at"))
    return one.select("path", "modified_at", F.col("path").isNotNull().alias("available"))


def latest_snapshot_file(files: DataFrame, kind: str = "star") -> DataFrame:
    """The listing row of the latest workbook (no row if none)."""
    pick = latest_snapshot(files, kind).where("available").select(F.col("path").alias("_p"))
    return files.join(pick, files["path"] == pick["_p"], "left_semi")


def snapshot_info(files: DataFrame, sheet_facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Name, path, time and row count per sheet of the latest star workbook."""
    f = latest_snapshot_file(files)
    sheets = f.select("path", "modified_at", F.posexplode("sheets").alias("_pos", "sheet"))
    fact_n = sheet_facts.join(f.select(F.col("path").alias("source_file")), "source_file", "left_semi") \
        .agg(F.count("*").alias("n_rows")).select(F.lit("fact_benchmark").alias("sheet"), "n_rows")
    counts = fact_n
    for name, d in dims.items():
        counts = counts.unionByName(d.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("sheet"), "n_rows"))
    counts = broadcast_if_small(counts)
    out = sheets.join(counts, "sheet", "left")
    return out.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path", "modified_at",
                      (F.col("_pos") + 1).cast("int").alias("sheet_position"), "sheet", "n_rows")


def scan_star_workbook(sheet_facts: DataFrame, files: DataFrame) -> DataFrame:
    """The fact sheet of the latest star workbook; known columns first (NULL if missing), extras last."""
    f = latest_snapshot_file(files).where(has_sheet("fact_benchmark")).select(F.col("path").alias("_p"))
    rows = sheet_facts.join(broadcast_if_small(f), sheet_facts["source_file"] == f["_p"], "left_semi")
    known = [F.col(c).cast(t).alias(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
             for c, t in SHEET_FACT_COLUMNS]
    names = {c for c, _ in SHEET_FACT_COLUMNS} | {"source_file"}
    extra = [c for c in rows.columns if c not in names]
    return rows.select(*known, *extra)


def star_sheet_flags(files: DataFrame) -> DataFrame:
    """One row for the latest star workbook: its path and whether each star sheet is present."""
    f = latest_snapshot_file(files)
    return f.select(F.col("path").alias("_p"),
                    *[has_sheet(s).alias(f"_has_{s}") for s in STAR_SHEETS])


RAW_TEXT_COLUMNS = ["source_file", "row_index"] + RAW_HEADERS


# ---- reference SQL (DuckDB, views named after the tables) -----------------------------

SCAN_RAW_WORKBOOKS_SQL = """
SELECT DISTINCT r.source_file, r.row_index, r.algoritmo, r.operacao, r.Provedor, r.processador, r.payload_kb,
       r.latencia_ms, r.tamanho_chave_bytes, r.iteracoes, r.vs_classico_pct, r.overhead_hibrido_pct,
       r.nivel_seguranca, r.tipo_cripto, r.tipo_ambiente, r.ram_gb, r.vcpu, r.sistema_operacional, r.observacao
FROM bench_raw r
WHERE r.source_file IN (SELECT path FROM bench_files WHERE kind = 'raw' AND list_contains(sheets, 'Dados Brutos'))
"""


def with_scan(body: str) -> str:
    """Prefix a DuckDB query with the scanned raw rows as CTE ``scan``."""
    return f"WITH scan AS ({SCAN_RAW_WORKBOOKS_SQL})\n{body}"


LATEST_SNAPSHOT_SQL = """
WITH l AS (SELECT path, modified_at FROM bench_files WHERE kind = 'star' ORDER BY modified_at DESC, path LIMIT 1)
SELECT (SELECT path FROM l) AS path, (SELECT modified_at FROM l) AS modified_at,
       (SELECT count(*) FROM l) > 0 AS available
"""
SNAPSHOT_INFO_SQL = """
WITH l AS (SELECT path, modified_at, sheets FROM bench_files WHERE kind = 'star'
           ORDER BY modified_at DESC, path LIMIT 1),
s AS (SELECT path, modified_at, unnest(sheets) AS sheet, generate_subscripts(sheets, 1) AS pos FROM l),
c AS (SELECT 'fact_benchmark' AS sheet, (SELECT count(*) FROM sheet_facts WHERE source_file IN (SELECT path FROM l)) AS n
      UNION ALL SELECT 'dim_algorithm', (SELECT count(*) FROM dim_algorithm)
      UNION ALL SELECT 'dim_operation', (SELECT count(*) FROM dim_operation)
      UNION ALL SELECT 'dim_hardware', (SELECT count(*) FROM dim_hardware))
SELECT string_split(s.path, '/')[-1] AS file_name, s.path, s.modified_at, CAST(s.pos AS INTEGER) AS sheet_position,
       s.sheet, c.n AS n_rows
FROM s LEFT JOIN c ON s.sheet = c.sheet
"""
SCAN_STAR_WORKBOOK_SQL = """
WITH l AS (SELECT path, sheets FROM bench_files WHERE kind = 'star' ORDER BY modified_at DESC, path LIMIT 1)
SELECT sk_benchmark, sk_algorithm, sk_operation, sk_hardware, payload_kb, key_size_bytes, execution_time_ms,
       memory_usage_mb, cpu_usage_percent, variation_pct, overhead_pct, anotacao
FROM sheet_facts WHERE source_file IN (SELECT path FROM l WHERE list_contains(sheets, 'fact_benchmark'))
"""
