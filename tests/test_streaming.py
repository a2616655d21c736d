"""Streams resume after a stop without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import tempfile


from benchmart.plans.etl import ETL_LOG, etl_run_summary
from benchmart.schemas import RAW_ROWS
from benchmart.streaming.alerts import latency_alerts_stream, not_counted_yet, read_alerts, written_alerts
from benchmart.streaming.etl_status import etl_run_status_stream, read_status

FILES = ("path string, kind string, modified_at timestamp_ntz, arrived_at timestamp_ntz, size_bytes bigint, "
         "sheets array<string>")


def raw_row(f, i, alg, op, ms):
    values = {"algoritmo": alg, "operacao": op, "Provedor": "Local", "processador": "cpu", "latencia_ms": ms}
    return tuple([f, i] + [values.get(h.name) for h in RAW_ROWS.fields[2:]])


def test_run_status_stream_equals_batch_summary(spark):
    base = tempfile.mkdtemp(prefix="benchmart-test-status-")
    t0 = dt.datetime(2026, 3, 1, 8, 0, 0)
    # made-up stage log lines for the test, one logged days late and one repeated
    lines = [("r1", "extract", "ok", 10, 1.0, t0, t0), ("r1", "load", "ok", 9, 2.0, t0, t0),
             ("r2", "extract", "warning", 5, None, t0, t0), ("r1", "load", "ok", 9, 2.0, t0, t0),
             ("r1", "report", "ok", 9, 0.5, t0, t0 + dt.timedelta(days=3))]
    args = (f"{base}/landing/*", f"{base}/wh", f"{base}/ckpt")
    for i, chunk in enumerate([lines[:2], lines[2:4]]):
        spark.createDataFrame(chunk, ETL_LOG).coalesce(1).write.parquet(f"{base}/landing/{i:03d}")
        etl_run_status_stream(spark, *args).awaitTermination()
    spark.createDataFrame(lines[4:], ETL_LOG).coalesce(1).write.parquet(f"{base}/landing/002")
    etl_run_status_stream(spark, *args).awaitTermination()
    streamed = sorted(tuple(r) for r in read_status(spark, f"{base}/wh").collect())
    batch = sorted(tuple(r) for r in etl_run_summary(spark.createDataFrame(lines, ETL_LOG)).collect())
    assert streamed == batch


def test_alerts_survive_a_restart_and_are_written_once(spark):
    base = tempfile.mkdtemp(prefix="benchmart-test-alerts-")
    day = dt.datetime(2026, 1, 1)
    listing = [(name, "raw", day, day, 1, ["Dados Brutos"]) for name in ("a.xlsx", "b.xlsx", "late.xlsx")]
    spark.createDataFrame(listing[:2], FILES).write.parquet(f"{base}/files")
    dims = {"dim_algorithm": spark.createDataFrame([(1, "ML-KEM-512")], "sk_algorithm int, algorithm_name string"),
            "dim_operation": spark.createDataFrame([(2, "encap"), (3, "sign")], "sk_operation int, operation_name string"),
            "dim_hardware": spark.createDataFrame([(4, "Local", "cpu")], "sk_hardware int, provider string, cpu_model string")}

    def arrive(number, rows):
        spark.createDataFrame(rows, RAW_ROWS).coalesce(1).write.parquet(f"{base}/landing/{number:03d}")
        latency_alerts_stream(spark, f"{base}/landing/*", f"{base}/files", dims, f"{base}/out", f"{base}/ckpt").awaitTermination()
        return {r["sk_operation"]: tuple(r)[3:] for r in read_alerts(spark, f"{base}/out", f"{base}/files").collect()}

    def written():
        return sorted((r["batch"], r["sk_operation"], r["n"]) for r in written_alerts(spark, f"{base}/out").collect())

    slow = [raw_row("a.xlsx", 2, "ML-KEM-512", "encap", "900"), raw_row("a.xlsx", 3, "ML-KEM-512", "encap", "bad"),
            raw_row("a.xlsx", 4, "unknown", "encap", "900"), raw_row("a.xlsx", 5, "ML-KEM-512", "sign", "-1")]
    assert arrive(0, slow) == {2: (1, 1, 1, True), 3: (0, 0, 1, False)}
    assert written() == [(0, 2, 1)]
    # repeated rows count once; enough fast rows end the alert, which stays written
    fast = [raw_row("b.xlsx", n, "ML-KEM-512", "encap", "1.5") for n in range(99)]
    assert arrive(1, slow + fast)[2] == (100, 1, 1, False)
    assert arrive(2, [raw_row("b.xlsx", 200, "ML-KEM-512", "encap", "501"), raw_row("late.xlsx", 1, "ML-KEM-512", "sign", "700")])[2] \
        == (101, 2, 1, True)
    assert written() == [(0, 2, 1)]
    # rows of a workbook that is listed late count as soon as it is
    spark.createDataFrame(listing[2:], FILES).write.mode("append").parquet(f"{base}/files")
    assert arrive(3, [raw_row("b.xlsx", 201, "ML-KEM-512", "encap", "1")])[3] == (1, 1, 1, True)
    assert written() == [(0, 2, 1), (3, 3, 1)]


def test_alerts_read_stored_rows_only_of_workbooks_that_come_again(spark, tmp_path):
    known = spark.createDataFrame([("a.xlsx", 1), ("a.xlsx", 2), ("b.xlsx", 1)], "source_file string, row_index long")
    out = str(tmp_path / "out")
    assert not_counted_yet(known, out, 0) is known
    for table in ("rows", "counts"):
        known.where("row_index = 1").write.parquet(f"{out}/{table}/batch=0")
    new = spark.createDataFrame([("c.xlsx", 1)], known.schema)
    assert not_counted_yet(new, out, 1) is new  # no join with rows of other workbooks
    assert [tuple(r) for r in not_counted_yet(known, out, 1).collect()] == [("a.xlsx", 2)]
    assert not_counted_yet(known, out, 0).count() == 3  # a batch that is run again doesn't count itself
