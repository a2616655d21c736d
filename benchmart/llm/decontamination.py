"""Find benchmark passages in training documents with suffix arrays, and drop tainted documents.

Each batch of documents is a shard with a suffix array of its own: the starts from which a
whole window of benchmark words could follow, sorted by those words. Every benchmark suffix
is binary-searched in it. Neighbouring hits join into the longest verbatim matches, each
with its place in the document and in the item. No document leaves its task.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_batches, read_table, texts_of

WINDOW = 13
# Benchmark words held by one search; a larger benchmark is searched in several blocks.
BLOCK_WORDS = 5_000_000

# A-Z in lower case; ASCII other than letters and digits separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words: runs of letters, digits and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class Suffixes:
    """The benchmark suffixes of one block, grouped by how many of their words must match."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.ids = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        starts = defaultdict(list)
        for number, (_, words) in enumerate(items):
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            length = min(window, len(codes))
            for at in range(len(codes) - length + 1) if codes else ():
                starts[length].append((codes[at:at + length], number, at))
        self.by_length = []
        for length, found in starts.items():
            keys = as_keys(np.array([codes for codes, _, _ in found], ">u4"))
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            places = np.array([(number, at) for _, number, at in found])[order]
            self.by_length.append((length, distinct, np.append(first, len(order)), places))

    def search(self, texts: list[list[bytes]]) -> dict[int, list[tuple[str, int, int, int]]]:
        """Longest matches by document: (item, document word, item word, words)."""
        lengths = np.array([len(words) + 1 for words in texts])
        ends = np.cumsum(lengths)
        codes = np.zeros(ends[-1] if len(ends) else 0, ">u4")
        for words, end in zip(texts, ends):
            codes[end - 1 - len(words):end - 1] = np.fromiter(
                map(self.vocabulary.get, words, repeat(0)), np.uint32, len(words))
        unknown = np.flatnonzero(codes == 0)  # the end of each document among them
        run = np.repeat(unknown, np.diff(unknown, prepend=-1)) - np.arange(len(codes))  # known words from here on
        matches = defaultdict(list)
        for length, suffixes, first, places in self.by_length:
            starts = np.flatnonzero(run >= length)
            if not len(starts):
                continue
            keys = as_keys(codes[starts[:, None] + np.arange(length)])
            array = np.argsort(keys, kind="stable")
            keys = keys[array]
            low, high = np.searchsorted(keys, suffixes, "left"), np.searchsorted(keys, suffixes, "right")
            hits = []
            for k in np.flatnonzero(high > low):
                at = starts[array[low[k]:high[k]]]
                for number, word in places[first[k]:first[k + 1]]:
                    hits.append(np.stack([np.full(len(at), number), at - word, at], 1))
            if hits:
                self.join(np.concatenate(hits), length, ends, lengths, matches)
        return matches

    def join(self, hits, length, ends, lengths, matches) -> None:
        """Join hits that continue one another into the longest matches."""
        hits = hits[np.lexsort((hits[:, 2], hits[:, 1], hits[:, 0]))]
        new = np.ones(len(hits), bool)
        new[1:] = (np.diff(hits[:, 0]) != 0) | (np.diff(hits[:, 1]) != 0) | (np.diff(hits[:, 2]) != 1)
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(hits)) - 1
        document = np.searchsorted(ends, hits[begin, 2], "right")
        for doc, (number, shift, at), stop in zip(document, hits[begin], hits[last, 2]):
            base = ends[doc] - lengths[doc]
            matches[int(doc)].append((self.ids[number], int(at - base), int(at - shift), int(stop - at + length)))


def as_keys(codes: np.ndarray) -> np.ndarray:
    """Rows of big-endian codes as byte strings, which sort as the rows do."""
    return np.ascontiguousarray(codes).view(f"S{4 * codes.shape[1]}").ravel()


def covered(matches: list[tuple[int, int]]) -> int:
    """Words inside any of the (start, length) spans."""
    total, reach = 0, 0
    for start, length in sorted(matches):
        total += max(0, start + length - max(reach, start))
        reach = max(reach, start + length)
    return total


def benchmark_blocks(benchmark: DataFrame, window: int, block_words: int):
    """The items' suffixes in blocks of bounded size, streamed partition by partition."""
    items, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    for row in rows.toLocalIterator():
        words = words_of(row["text"] or "")
        items.append((row["item_id"], words))
        size += len(words)
        if size >= block_words:
            yield Suffixes(items, window)
            items, size = [], 0
    if items:
        yield Suffixes(items, window)


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                           block_words: int = BLOCK_WORDS) -> DataFrame:
    """Verbatim benchmark passages of at least ``window`` words in every document.

    Returns a row per input row: doc_id, n_words, n_hit (words inside a match) and three
    aligned arrays: items, starts and lengths of the longest matches, in words. An item of
    fewer words must occur whole. Null or wordless texts have no matches; items without
    words match nothing; repeated items count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"),
                        F.lit(0).cast("bigint").alias("n_hit"), F.expr("cast(array() as array<string>)").alias("items"),
                        F.expr("cast(array() as array<bigint>)").alias("starts"),
                        F.expr("cast(array() as array<bigint>)").alias("lengths"))
    blocks = list(benchmark_blocks(benchmark, window, block_words)) or [Suffixes([], window)]
    for number, block in enumerate(blocks):
        shared = spark.sparkContext.broadcast(block)
        last = number == len(blocks) - 1

        def search(batches, shared=shared, last=last):
            for whole in batches:
                for at in range(0, len(whole), 2000):
                    batch = whole.slice(at, 2000)
                    words = [words_of(text) for text in texts_of(batch)]
                    matches = shared.value.search(words)
                    columns = (batch.drop_columns(["text"]) if last else batch).to_pydict()
                    columns["n_words"] = [len(w) for w in words]
                    for doc, new in matches.items():
                        new = sorted(set(new) | set(zip(columns["items"][doc], columns["starts"][doc], repeat(0),
                                                        columns["lengths"][doc])))
                        columns["items"][doc] = [m[0] for m in new]
                        columns["starts"][doc] = [m[1] for m in new]
                        columns["lengths"][doc] = [m[3] for m in new]
                        columns["n_hit"][doc] = covered([(m[1], m[3]) for m in new])
                    yield columns

        found = map_batches(found, search, "doc_id bigint," + ("" if last else "text string,")
                            + "n_words bigint,n_hit bigint,items array<string>,starts array<bigint>,"
                              "lengths array<bigint>")
    return found


def is_contaminated():
    """Whether matches cover at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`is_contaminated` marks; all columns stay.

    The verdict depends on the text alone, so documents are matched by a hash of it: null and
    repeated ids neither keep a contaminated text nor drop a clean one.
    """
    key = F.xxhash64("text")
    bad = (find_benchmark_matches(docs.select(key.alias("doc_id"), "text"), benchmark)
           .where(is_contaminated()).select("doc_id").distinct())
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["doc_id"], "left_anti")


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items, and the verdict."""
    found = find_benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "items", "starts", "lengths")
