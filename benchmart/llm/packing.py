"""Pack tokenized documents into as few training sequences as possible.

How many pieces there are of each length is all that packing needs to know, and that table
has one row per length. Pieces above a third of the capacity are matched first: at most
two of them share a sequence, and each takes the largest partner that fits. Shorter pieces
then go, longest first, into the tightest gap that holds them. Equal lengths are placed as
runs, so planning takes the same time for any corpus, and every piece finds its place in
the plan through its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .batches import map_batches, read_table, texts_of
from .tokens import tokenizer_path, word_ids

CAPACITY = 2048
# Pieces of one length that are ranked in one window, about.
RANKED_TOGETHER = 500_000

Run = tuple[int, int, int, int, int, int]


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenized pieces of at most ``capacity`` ids.

    A document is its ids and ``end_id``; only longer ones are cut, the first piece taking
    what is left over. Returns doc_id, piece, start (ids before it), length and ids
    (little-endian 32-bit integers). Null texts count as empty.
    """

    def encode(batches):
        table, end = word_ids(tokenizer), end_id.to_bytes(4, "little")
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                names = ("doc_id", "piece", "start", "length", "ids")
                out = {name: [] for name in names}
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                    ids = table.encode(text) + end
                    total = len(ids) // 4
                    start, stop, piece = 0, (total - 1) % capacity + 1, 0
                    while start < total:
                        for name, value in zip(names, (doc_id, piece, start, stop - start, ids[4 * start:4 * stop])):
                            out[name].append(value)
                        start, stop, piece = stop, stop + capacity, piece + 1
                yield out

    return map_batches(docs.select("doc_id", "text"), encode,
                       "doc_id bigint,piece int,start bigint,length bigint,ids binary")


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts`` pieces of each length.

    A run (length, rank, count, per_sequence, sequence, offset) puts ``count`` pieces of one
    length, from ``rank`` on, into sequences from ``sequence`` on, ``per_sequence`` in each,
    the first of them at ``offset``.
    """
    left, placed, runs = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids: [(first sequence, sequences)]
    opened = 0

    def place(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], count, each, sequence, offset))
        placed[length] += count
        left[length] -= count

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if left[n] > (n == length) and n <= min(length, capacity - length)), None)
            if partner is None:
                number = left[length]
            else:
                number = left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, number, 1, opened, 0)
            if partner is not None:
                place(partner, number, 1, opened, length)
            gaps[capacity - length - (partner or 0)].append((opened, number))
            opened += number

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, sequences in gaps.items() if g >= length and sequences), default=None)
            if gap is None:
                gap, number = capacity, -(-left[length] // (capacity // length))
                gaps[gap].append((opened, number))
                opened += number
            first, number = gaps[gap].pop()
            each = min(gap // length, left[length])
            used = min(number, left[length] // each)
            place(length, used * each, each, first, capacity - gap)
            gaps[gap - each * length].append((first, used))
            if used < number:
                gaps[gap].append((first + used, number - used))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, which put them side by side in sequences.

    Needs a column ``length`` of 1 to ``capacity``; all other columns stay, and columns
    named as the two new ones are replaced. Repeated rows get places of their own. The
    input is read three times, so pass a stored table.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().toLocalIterator()}
    slices = 1 + max(counts.values(), default=0) // RANKED_TOGETHER
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("size"),
                         F.pmod(F.xxhash64(*pieces.columns), F.lit(slices)).alias("slice"))
    in_slice = Window.partitionBy("size", "slice").orderBy("row")
    ranked = rows.withColumn("rank", F.row_number().over(in_slice) - 1)
    if slices > 1:
        before = Window.partitionBy("size").orderBy("slice")
        offsets = rows.groupBy("size", "slice").count().select(
            "size", "slice", (F.sum("count").over(before) - F.col("count")).alias("earlier"))
        ranked = ranked.join(offsets, ["size", "slice"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    # at most a few runs for each possible length
    runs = spark.createDataFrame(plan_packing(counts, capacity), "size long, first long, n long, each long, "
                                                                 "sequence long, at long")
    place = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(runs), "size")
            .where((place >= 0) & (place < F.col("n")))
            .select("row.*", (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + place % F.col("each") * F.col("size")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize, cut and pack documents: a row per piece with a checksum of its ids."""
    pieces = encode_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length",
                                                   F.crc32("ids").alias("ids_crc32"))
    return pack(checkpoint(pieces))


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 2048 ids."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
