"""Score texts with a Katz back-off model of word pairs, learned from the corpus itself.

A pair that the training texts hold has its Good-Turing discounted relative frequency. What
the discount frees for a word goes to the words never seen after it, in proportion to their
own discounted frequency; the back-off weight makes the two parts add up to one. Words
unknown to the training texts are one event, which has what the discount frees among single
words.

The corpus is first stored in chunks: distinct words, and each text as numbers of these
words. Chunks send one row per table partition with all they ask about there, and get one
row with the answers back. So a frequent word is counted once per chunk, and no text moves.
Pairs are partitioned by their first word; the few words that begin very many pairs are
dealt out by their second word too.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint, materialize, new_run_dir, release
from .batches import map_batches, read_table, texts_of
from .word_hashes import combine, hash_words, words_of

CHUNK_WORDS = 1_500_000
# Questions that one table partition answers, about.
PARTITION_ENTRIES = 1_000_000
CHUNK_BUCKETS = 64
END = np.uint64(1)
# Counts up to this one are discounted.
DISCOUNTED = 5
U32, U64 = np.dtype("<u4"), np.dtype("<u8")


def discounts(counts: list[int]) -> np.ndarray:
    """Factors for counts 0 to ``DISCOUNTED``, from how many entries have count 1, 2, and so on.

    Katz's Good-Turing factors; absolute discounting where too few counts make them unusable.
    """
    n = [0.0, *map(float, counts)]
    out = np.ones(DISCOUNTED + 1)
    if all(n[1:]):
        last = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        if last < 1:
            out[1:] = [((r + 1) * n[r + 1] / n[r] / r - last) / (1 - last) for r in range(1, DISCOUNTED + 1)]
    if not all(n[1:]) or (out[1:] <= 0).any() or (out[1:] >= 1).any():
        taken = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        out[1:] = [(r - taken) / r for r in range(1, DISCOUNTED + 1)]
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts > DISCOUNTED, 1.0, factors[np.minimum(counts, DISCOUNTED)])


class Words:
    """Discounted frequencies of single words."""

    def __init__(self, total: int, distinct: int, counts: list[int], kept: list[int]):
        self.total, self.distinct, self.factors = total, distinct, discounts(counts)
        free = sum(r * n * (1 - self.factors[r]) for r, n in enumerate(kept, 1))
        self.unknown = free / total if total else 1.0

    def probability(self, counts: np.ndarray) -> np.ndarray:
        known = discounted(counts, self.factors) / max(1, self.total)
        return np.where(counts > 0, known, self.unknown or 1 / (self.total + 1))


def slices_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The table partition of each hash; sorted hashes have sorted partitions."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def store_chunks(docs: DataFrame, path: str, name: str) -> DataFrame:
    """Store the corpus as chunks, bucketed so that answers reach them without moving them.

    Takes (doc_id, text, held_out).
    """

    def chunk(batches):
        part, number = TaskContext.get().partitionId(), 0
        held: list = []

        def row():
            nonlocal number
            number += 1
            tokens = np.concatenate([t for _, _, t in held])
            words, tokens = np.unique(tokens, return_inverse=True)
            return {"chunk": [part << 24 | number], "doc_ids": [[d for d, _, _ in held]],
                    "held_out": [[int(h) for _, h, _ in held]], "lengths": [[len(t) for _, _, t in held]],
                    "n_words": [len(words)], "words": [words.astype(U64).tobytes()],
                    "tokens": [tokens.astype(U32).tobytes()]}

        size = 0
        for batch in batches:
            for doc_id, out, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
                                         texts_of(batch)):
                held.append((doc_id, out, np.append(hash_words(words_of(text)), END)))
                size += len(held[-1][2])
                if size >= CHUNK_WORDS:
                    yield row()
                    held, size = [], 0
        if held:
            yield row()

    chunks = map_batches(docs, chunk, "chunk bigint,doc_ids array<bigint>,held_out array<bigint>,"
                                      "lengths array<bigint>,n_words bigint,words binary,tokens binary")
    (chunks.write.format("parquet").option("compression", "zstd").option("path", path)
     .bucketBy(CHUNK_BUCKETS, "chunk").saveAsTable(name))
    return docs.sparkSession.table(name)


def array_of(value, kind=U32) -> np.ndarray:
    return np.frombuffer(value if isinstance(value, bytes) else value.as_buffer(), kind)


def planes(values: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes in front, then all second ones: small numbers compress well so."""
    return values.astype(U32).view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(value: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(4, -1).T).view(U32).ravel()


def rows_of(batches):
    """One row at a time, as rows hold whole chunks."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def pairs_of(row: dict, counts: np.ndarray, parts: int, heavy: int):
    """Distinct neighbouring words of a chunk, in the order in which they are sent.

    Returns (tokens, contexts per token, index of each token's pair or -1, first words, second
    words, training counts, partitions). Pairs with a word that training texts lack have no
    entry in the table and aren't sent.
    """
    tokens, lengths = array_of(row["tokens"]).astype(np.int64), np.array(row["lengths"])
    words = array_of(row["words"], U64)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(lengths) - lengths] = np.searchsorted(words, END)  # a text begins after an end
    codes = before * len(words) + tokens
    sent = (counts[before] > 0) & (counts[tokens] > 0)
    training = np.repeat(np.array(row["held_out"]) == 0, lengths)
    distinct, index = np.unique(codes[sent], return_inverse=True)
    times = np.bincount(index, weights=training[sent], minlength=len(distinct)).astype(np.int64)
    first, second = np.divmod(distinct, max(1, len(words)))
    route = np.where(counts[first] > heavy, combine(words[first], words[second]), words[first] * np.uint64(0xD6E8FEB86659FD93))
    part = slices_of(route, parts)
    order = np.argsort(part, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pair = np.full(len(tokens), -1)
    pair[sent] = place[index]
    return tokens, before, pair, first[order], second[order], times[order], part[order]


def ask_words(chunks: DataFrame, parts: int) -> DataFrame:
    """Training counts of every chunk's words, and how many words have each count."""

    def ask(batches):
        for row in rows_of(batches):
            words, tokens = array_of(row["words"], U64), array_of(row["tokens"])
            training = np.repeat(np.array(row["held_out"]) == 0, row["lengths"])
            counts = np.bincount(tokens[training], minlength=len(words)).astype(U32)
            cuts = np.searchsorted(slices_of(words, parts), np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            yield {"part": used, "chunk": [row["chunk"]] * len(used),
                   "words": [words[cuts[p]:cuts[p + 1]].tobytes() for p in used],
                   "counts": [counts[cuts[p]:cuts[p + 1]].tobytes() for p in used]}

    def answer(table: pa.Table) -> pa.Table:
        words = np.concatenate([array_of(x, U64) for x in table.column("words")])
        counts = np.concatenate([array_of(x) for x in table.column("counts")])
        distinct, index = np.unique(words, return_inverse=True)
        total = np.bincount(index, weights=counts, minlength=len(distinct)).astype(np.int64)
        sizes = np.cumsum([len(array_of(x)) for x in table.column("counts")])[:-1]
        known = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        return pa.table({"chunk": pa.concat_arrays([*table.column("chunk").chunks, pa.array([None], pa.int64())]),
                         "part": pa.concat_arrays([*table.column("part").chunks, pa.array([None], pa.int64())]),
                         "counts": pa.array([*(x.astype(U32).tobytes() for x in np.split(total[index], sizes)), None], pa.binary()),
                         "numbers": pa.array([*[None] * len(table), [int(total.sum()), int((total > 0).sum()), *known[1:DISCOUNTED + 2].tolist()]],
                                             pa.list_(pa.int64()))})

    asked = map_batches(chunks.select("chunk", "held_out", "lengths", "words", "tokens"), ask,
                        "part bigint,chunk bigint,words binary,counts binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk bigint,part bigint,counts binary,numbers array<bigint>")


# Per first word: seen seconds with count 1, 2, ..., occurrences of those with higher counts,
# and the summed frequency of all seen seconds.
CONTEXT = DISCOUNTED + 2


def backoff_of(figures: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The weight of unseen seconds for each row of context figures: what the discount frees,
    over the frequency of all words that were not seen there; 1 for words that begin no pair."""
    figures = figures.astype(np.float64)
    times = np.append(np.arange(1, DISCOUNTED + 1), 1)
    total = figures[:, :-1] @ times
    kept = figures[:, :-1] @ (times * np.append(factors[1:], 1.0)) / np.maximum(1, total)
    return np.where(total > 0, np.maximum(1 - kept, 1e-9) / np.maximum(1 - figures[:, -1], 1e-9), 1.0)


def ask_pairs(known: DataFrame, words: Words, parts: int, heavy: int) -> DataFrame:
    """Training counts of every chunk's pairs and figures of their first words.

    Figures of heavy first words are partial; they come in rows without a chunk.
    """

    def ask(batches):
        for row in rows_of(batches):
            counts, names = array_of(row["counts"]), array_of(row["words"], U64)
            _, _, _, first, second, times, part = pairs_of(row, counts, parts, heavy)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            out = {"part": used, "chunk": [row["chunk"]] * len(used), "first": [], "runs": [], "second": [],
                   "times": [], "own": [], "heavy": []}
            for p in used:
                a, b = cuts[p], cuts[p + 1]
                begin = np.flatnonzero(np.append(True, np.diff(first[a:b]) != 0))
                head = first[a:b][begin]
                out["first"].append(names[head].tobytes())
                out["heavy"].append((counts[head] > heavy).tobytes())
                out["runs"].append(planes(np.diff(np.append(begin, b - a))))
                # 40 bits tell the words after one word apart
                out["second"].append((names[second[a:b]] >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes())
                out["times"].append(planes(times[a:b]))
                out["own"].append(planes(counts[second[a:b]]))
            yield out

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        runs = [from_planes(r["runs"]) for r in rows]
        names = np.concatenate([array_of(r["first"], U64) for r in rows])
        firsts, head = np.unique(names, return_inverse=True)
        context = np.repeat(head, np.concatenate(runs))
        second = np.zeros((len(context), 8), np.uint8)
        second[:, :5] = np.frombuffer(b"".join(r["second"] for r in rows), np.uint8).reshape(-1, 5)
        codes = combine(firsts[context], second.view(U64).ravel())
        _, at, index = np.unique(codes, return_index=True, return_inverse=True)
        total = np.bincount(index, weights=np.concatenate([from_planes(r["times"]) for r in rows])).astype(np.int64)
        own = words.probability(np.concatenate([from_planes(r["own"]) for r in rows])[at].astype(np.int64))
        figures = np.zeros((len(firsts), CONTEXT))
        owner, seen = context[at], total > 0
        for r in range(1, DISCOUNTED + 1):
            figures[:, r - 1] = np.bincount(owner[total == r], minlength=len(firsts))
        many = total > DISCOUNTED
        figures[:, DISCOUNTED] = np.bincount(owner[many], weights=total[many], minlength=len(firsts))
        figures[:, DISCOUNTED + 1] = np.bincount(owner[seen], weights=own[seen], minlength=len(firsts))
        ends = np.cumsum([r.sum() for r in runs])[:-1]
        heads = np.cumsum([len(r) for r in runs])[:-1]
        large = np.unique(head[np.frombuffer(b"".join(r["heavy"] for r in rows), bool)])
        n = [int((total == r).sum()) for r in range(1, DISCOUNTED + 2)]
        return pa.table({"chunk": pa.array([*(r["chunk"] for r in rows), None], pa.int64()),
                         "part": pa.array([*(r["part"] for r in rows), None], pa.int64()),
                         "counts": pa.array([*(planes(x) for x in np.split(total[index], ends)),
                                             firsts[large].tobytes()], pa.binary()),
                         "figures": pa.array([*(x.astype("<f4").tobytes() for x in np.split(figures[head], heads)),
                                              figures[large].tobytes()], pa.binary()),
                         "numbers": pa.array([*[None] * len(rows), n], pa.list_(pa.int64()))})

    asked = map_batches(known, ask, "part bigint,chunk bigint,first binary,runs binary,second binary,times binary,"
                                    "own binary,heavy binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk bigint,part bigint,counts binary,figures binary,numbers array<bigint>")


def gathered(answers: DataFrame, *columns: str) -> DataFrame:
    """A row per chunk with its answers in the order of the questions."""
    own = answers.where("chunk is not null").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("part", *columns))).alias("found"))
    # joined through text of hex digits would double the size, so the parts stay an array
    return own.select("chunk", *(F.col(f"found.{c}").alias(c) for c in columns))


def total_of(answers: DataFrame) -> list[int]:
    """The element-wise sum of the partitions' numbers."""
    rows = answers.where("chunk is null").select(F.posexplode("numbers").alias("k", "n")).groupBy("k").agg(F.sum("n").alias("n"))
    return [row["n"] for row in rows.orderBy("k").collect()] or [0] * (DISCOUNTED + 3)


def katz_scores(docs: DataFrame) -> DataFrame:
    """Score all texts by a model of those that are not held out.

    Takes (doc_id, text, held_out) and returns a row per input row: doc_id, held_out,
    n_tokens (words and one end), n_known (those that training texts hold), train_tokens,
    base_score (log10 probability by add-one word frequencies) and score (by the model).
    Null texts count as empty. Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "chunks")
    name = "katz_" + path.rsplit("-", 1)[-1]
    chunks = store_chunks(docs.select("doc_id", "text", "held_out"), path, name)
    words_sent, tokens_sent = chunks.agg(F.sum("n_words"), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))).first()
    answers = materialize(ask_words(chunks, 1 + (words_sent or 0) // PARTITION_ENTRIES), "words")
    total, distinct, *n = total_of(answers)
    words = Words(total, distinct, n, n[:DISCOUNTED])
    parts = 1 + (tokens_sent or 0) // PARTITION_ENTRIES
    heavy = total // (8 * parts)

    def join_counts(batches):
        for batch in batches:
            out = batch.to_pydict()
            out["counts"] = [b"".join(parts) for parts in out["counts"]]
            yield out

    counts = map_batches(gathered(answers, "counts").select("chunk", F.col("counts")), join_counts, "chunk bigint,counts binary")
    known = chunks.select("chunk", "held_out", "lengths", "words", "tokens", "doc_ids").join(counts, "chunk")
    pairs = materialize(ask_pairs(known, words, parts, heavy), "pairs")
    factors = discounts(total_of(pairs)[:DISCOUNTED + 1])
    shared: dict[int, np.ndarray] = {}
    for row in pairs.where("chunk is null").select("counts", "figures").toLocalIterator():  # 8 * parts words at most
        for word, figures in zip(array_of(bytes(row["counts"]), U64).tolist(), np.frombuffer(bytes(row["figures"])).reshape(-1, CONTEXT)):
            shared[word] = shared.get(word, 0) + figures
    shared = {word: float(backoff_of(figures[None], factors)[0]) for word, figures in shared.items()}
    model = spark.sparkContext.broadcast((words, factors, shared))

    def weigh(batches):
        for row in rows_of(batches):
            figures = np.frombuffer(row["figures"], "<f4").reshape(-1, CONTEXT)
            yield {"chunk": [row["chunk"]], "part": [row["part"]], "times": [row["counts"]],
                   "backoff": [backoff_of(figures, factors).astype("<f4").tobytes()]}

    weighed = map_batches(pairs.where("chunk is not null").select("chunk", "part", "counts", "figures"), weigh,
                          "chunk bigint,part bigint,times binary,backoff binary")

    def score(batches):
        words, factors, shared = model.value
        for row in rows_of(batches):
            counts, names = array_of(row["counts"]).astype(np.int64), array_of(row["words"], U64)
            tokens, before, pair, first, _, _, part = pairs_of(row, counts, parts, heavy)
            times = np.concatenate([from_planes(x) for x in row["times"] or []] or [np.empty(0, U32)]).astype(np.int64)
            backoff = np.ones(len(names))
            if len(first):
                begin = np.flatnonzero(np.append(True, (np.diff(first) != 0) | (np.diff(part) != 0)))
                backoff[first[begin]] = np.concatenate([np.frombuffer(x, "<f4") for x in row["backoff"]])
            for word in np.flatnonzero(counts > heavy):
                backoff[word] = shared.get(int(names[word]), 1.0)
            own = words.probability(counts)
            seen = np.where(pair >= 0, np.append(times, 0)[pair], 0)
            chance = np.where(seen > 0, discounted(seen, factors) / np.maximum(1, counts[before]), backoff[before] * own[tokens])
            starts = np.cumsum(row["lengths"]) - row["lengths"]
            add = lambda values: np.add.reduceat(values, starts)
            floor = math.log10(words.total + words.distinct + 1)
            yield {"doc_id": row["doc_ids"], "held_out": [bool(h) for h in row["held_out"]], "n_tokens": row["lengths"],
                   "n_known": add((counts > 0)[tokens].astype(np.int64)), "train_tokens": [words.total] * len(starts),
                   "base_score": add(np.log10(counts + 1.0)[tokens] - floor), "score": add(np.log10(chance))}

    answered = gathered(weighed, "times", "backoff")
    scores = checkpoint(map_batches(known.join(answered, "chunk", "left"), score,
                                    "doc_id bigint,held_out boolean,n_tokens bigint,n_known bigint,train_tokens bigint,"
                                    "base_score double,score double"))
    spark.sql(f"DROP TABLE {name}")
    release(answers)
    release(pairs)
    return scores


def katz_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; about a seventh of them is held out from the model."""
    docs = read_table(spark, root, "documents")
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return katz_scores(docs.withColumn("held_out", number % 7 == 2))
