"""Store tokenized corpora compactly, with access to any part of them.

Documents are stored in order of their id. A block of them is compressed with a grammar of
its own: the most frequent pairs of neighbouring symbols are replaced by new symbols, again
and again, and the rules are stored with the length that each new symbol expands to. From
the lengths a reader finds the symbols that hold any range of ids and expands only those.

A file is a Parquet table with a row per block: part and first (the part of the table and
the ids before the block in it), doc_ids, lengths (ids per document), rules (pairs of
symbols; rule n defines symbol 65536 + n), expansions (ids per rule) and symbols, the last
three as little-endian 32-bit integers. Tasks write through Spark's commit, so a lost
executor leaves no partial block.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .batches import map_batches, read_table, texts_of
from .tokens import tokenizer_path, word_ids

FIRST_RULE = 1 << 16  # above every id of the vocabularies in use
BLOCK_IDS = 2_000_000
ROUNDS, RULES_PER_ROUND, LEAST_COUNT = 8, 2000, 32
TABLE_BITS = 18  # pairs are counted in a table that fits a processor cache
MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rules, symbols) of a grammar for ``ids``: each round replaces the most frequent pairs."""
    symbols, rules = ids.astype(np.uint32), []
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        slots = (symbols[:-1] * MIX[0] + symbols[1:]) * MIX[1] >> np.uint32(32 - TABLE_BITS)
        counts = np.bincount(slots, minlength=1 << TABLE_BITS)
        top = np.argpartition(counts, -RULES_PER_ROUND)[-RULES_PER_ROUND:]
        top = top[counts[top] >= LEAST_COUNT]
        if not len(top):
            break
        rule_of = np.full(1 << TABLE_BITS, -1, np.int16)
        rule_of[top] = np.arange(len(top))
        found = rule_of[slots]
        at = np.flatnonzero(found >= 0)
        found = found[at]
        # one pair per slot; others that share the slot stay as they are
        left, right = np.zeros((2, len(top)), np.uint32)
        left[found], right[found] = symbols[at], symbols[at + 1]
        same = (symbols[at] == left[found]) & (symbols[at + 1] == right[found])
        at, found = at[same], found[same]
        # of pairs that overlap, every second one is replaced
        begin = np.flatnonzero(np.append(True, np.diff(at) != 1))
        use = (np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))) % 2 == 0
        at, found = at[use], found[use]
        symbols[at] = FIRST_RULE + len(rules) + found.astype(np.uint32)
        rules += zip(left.tolist(), right.tolist())
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
    return np.array(rules, np.uint32).reshape(-1, 2), symbols


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append(sum(1 if x < FIRST_RULE else lengths[x - FIRST_RULE] for x in (left, right)))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    done: list[bytes] = []
    for left, right in rules.tolist():
        done.append(b"".join(x.to_bytes(4, "little") if x < FIRST_RULE else done[x - FIRST_RULE] for x in (left, right)))
    flat = np.frombuffer(b"".join(done), "<u4")
    sizes = np.array([len(x) // 4 for x in done], np.int64)
    starts = np.cumsum(sizes) - sizes
    ruled = symbols >= FIRST_RULE
    length = np.ones(len(symbols), np.int64)
    length[ruled] = sizes[symbols[ruled] - FIRST_RULE]
    out = np.repeat(symbols, length)
    within = np.arange(len(out)) - np.repeat(np.cumsum(length) - length, length)
    inside = out >= FIRST_RULE
    out[inside] = flat[starts[out[inside] - FIRST_RULE] + within[inside]]
    return out


def read_range(row, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of one block, expanding no more than the symbols that hold them."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    symbols, sizes = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["expansions"], "<u4")
    length = np.ones(len(symbols), np.int64)
    length[symbols >= FIRST_RULE] = sizes[symbols[symbols >= FIRST_RULE] - FIRST_RULE]
    ends = np.cumsum(length)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], rules)[start - skipped:stop - skipped]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode documents, append ``end_id`` to each, and write them to ``path`` in order of doc_id.

    Null texts count as empty; rows without an id come first; repeated rows are all written.
    """

    def encode(batches):
        table, end, part = word_ids(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        doc_ids, texts, size, first = [], [], 0, 0

        def block():
            ids = np.frombuffer(b"".join(texts), "<u4")
            rules, symbols = compress(ids)
            return {"part": [part], "first": [first], "doc_ids": [doc_ids], "lengths": [[len(t) // 4 for t in texts]],
                    "rules": [rules.astype("<u4").tobytes()],
                    "expansions": [expansion_lengths(rules).astype("<u4").tobytes()],
                    "symbols": [symbols.astype("<u4").tobytes()]}

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                texts.append(table.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, texts, size, first = [], [], 0, first + size
        if texts:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encode, "part int,first bigint,doc_ids array<bigint>,lengths array<bigint>,rules binary,"
                                 "expansions binary,symbols binary").write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    files = spark.read.parquet(path)

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rules"], "<u4").reshape(-1, 2))
                data = memoryview(ids.astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield {"part": [row["part"]] * len(ends), "start": starts + row["first"], "doc_id": row["doc_ids"],
                       "n_tokens": row["lengths"],
                       "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)]}

    docs = map_batches(files.select("part", "first", "doc_ids", "lengths", "rules", "symbols"), decode,
                       "part int,start bigint,doc_id bigint,n_tokens bigint,ids_crc32 bigint")
    sizes = files.select("part", F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return docs.join(F.broadcast(before), "part").select(  # a row per part of the table
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files in the shared work folder and read them back."""
    path = new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return read_token_files(spark, path)
