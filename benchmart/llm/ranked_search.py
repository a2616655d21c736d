"""Rank documents for queries by the words they share, skipping documents that can't win.

The index holds the corpus in shards: the postings of every term with its frequency in each
document. A shard turns the frequencies of the terms asked for into impacts, what each adds to a
document's score, and keeps the largest impact per term. For terms that many of its documents hold,
pair lists tell the largest joint impact among documents that hold both.

For a query, the terms of least impact are set aside as long as their joint bound stays below the
tenth best score found so far: a document that holds no other term can't be among the best. Terms
that rarely meet, or never at their best, have a joint bound far below the sum of their own, so
more of them can be set aside. The tenth best score starts from the documents at which the
query's pairs are at their best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint, materialize, release
from .batches import map_batches, read_table, texts_of
from .decontamination import words_of

# Words of the documents of one shard, about.
SHARD_WORDS = 2_000_000
# Words of the queries that are searched together, about.
BLOCK_WORDS = 200_000
# Pair lists cover terms that at least this share of a shard's documents holds.
FREQUENT = 1 / 32
BEST = 10


def build_index(docs: DataFrame) -> DataFrame:
    """Index shards of (doc_id, text), one row each.

    ``terms`` are the shard's distinct terms and ``holders`` the documents that hold each; ``places``
    and ``times`` list these documents and the term's occurrences there, term by term. ``lengths``
    counts the terms of each document. Null texts have none; repeated rows are documents of their own.
    """

    def index(batches):
        vocabulary, ids, codes = Vocabulary(), [], []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                words = words_of(text)
                ids.append(doc_id)
                codes.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield shard_row(vocabulary, ids, codes)
                    vocabulary, ids, codes, size = Vocabulary(), [], [], 0
        if ids:
            yield shard_row(vocabulary, ids, codes)

    return map_batches(docs.select("doc_id", "text"), index,
                       "doc_ids array<bigint>,n_docs bigint,n_words bigint,lengths binary,terms array<binary>,"
                       "holders binary,places binary,times binary")


class Vocabulary(dict):
    """Numbers terms in the order of their first use."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def shard_row(vocabulary: Vocabulary, ids: list[int], codes: list[np.ndarray]) -> dict:
    lengths = np.array([len(c) for c in codes])
    keys = np.concatenate(codes) << 32 | np.repeat(np.arange(len(codes)), lengths)
    keys, times = np.unique(keys, return_counts=True)
    packed = {"lengths": lengths, "holders": np.bincount(keys >> 32, minlength=len(vocabulary)),
              "places": keys & 0xFFFFFFFF, "times": times}
    return {"doc_ids": [ids], "n_docs": [int((lengths > 0).sum())], "n_words": [int(lengths.sum())],
            "terms": [list(vocabulary)], **{name: [values.astype("<u4").tobytes()] for name, values in packed.items()}}


@dataclass
class Queries:
    """A block of queries: their distinct terms, and the terms of each by number."""

    ids: list[int | None]
    terms: pa.Array
    asked: list[np.ndarray]
    weights: np.ndarray | None = None


def query_blocks(queries: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Queries]:
    """(query_id, text) in blocks of bounded size. Rows that share an id are one query."""
    texts = queries.groupBy("query_id").agg(F.collect_set("text").alias("texts")).orderBy("query_id")
    vocabulary, ids, asked, size = Vocabulary(), [], [], 0
    for row in texts.toLocalIterator():
        terms = {vocabulary[word] for text in row["texts"] for word in words_of(text)}
        ids.append(row["query_id"])
        asked.append(np.array(sorted(terms), np.int64))
        size += len(terms)
        if size >= block_words:
            yield Queries(ids, pa.array(list(vocabulary), pa.binary()), asked)
            vocabulary, ids, asked, size = Vocabulary(), [], [], 0
    if vocabulary:
        yield Queries(ids, pa.array(list(vocabulary), pa.binary()), asked)


def numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), "<u4").astype(np.int64)


def document_counts(index: DataFrame, queries: Queries) -> np.ndarray:
    """How many documents hold each term of the queries."""
    shared = index.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches):
        for batch in batches:
            for terms, holders in zip(batch.column("terms"), batch.column("holders")):
                number = pc.index_in(terms.values, value_set=shared.value)
                known = pc.is_valid(number).to_numpy(zero_copy_only=False)
                yield {"term": pc.drop_null(number).cast(pa.int64()), "n": numbers(holders)[known]}

    counted = map_batches(index.select("terms", "holders"), count, "term bigint,n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(len(queries.terms), np.int64)
    for row in counted.toLocalIterator():  # a row per term of the block at most
        found[row["term"]] = row["n"]
    return found


def term_weight(n_docs: int, holders: int) -> int:
    """The rarer a term, the more it counts."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


class Shard:
    """The impacts of one shard for the terms of a block of queries, and its pair lists."""

    def __init__(self, row: dict[str, pa.Scalar], queries: Queries, n_docs: int, n_words: int):
        self.ids = row["doc_ids"].values
        self.order = pc.fill_null(self.ids, -(1 << 63)).to_numpy()  # equal scores go by id
        lengths, holders = numbers(row["lengths"]), numbers(row["holders"])
        norm = 8 * (10 + 90 * lengths * n_docs // max(1, n_words))
        places, times, ends = numbers(row["places"]), numbers(row["times"]), np.cumsum(holders)
        self.postings: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.dense: dict[int, np.ndarray] = {}
        self.most: dict[int, int] = {}
        number = pc.index_in(row["terms"].values, value_set=queries.terms)
        for own in np.flatnonzero(pc.is_valid(number).to_numpy(zero_copy_only=False)):
            term = number[int(own)].as_py()
            if not queries.weights[term]:
                continue
            part = slice(ends[own] - holders[own], ends[own])
            where = places[part]
            impact = queries.weights[term] * (1_000_000_000 * times[part] // (1000 * times[part] + norm[where]))
            self.postings[term], self.most[term] = (where, impact), int(impact.max())
            if len(where) >= FREQUENT * len(lengths):
                self.dense[term] = np.zeros(len(lengths), np.int64)
                self.dense[term][where] = impact
        self.pairs = self.pair_lists(queries)

    def pair_lists(self, queries: Queries) -> dict[tuple[int, int], tuple[int, int]]:
        """For frequent terms that share a query: their largest joint impact, and the document that has it.

        Pairs that no document holds have impact 0.
        """
        partners: dict[int, set[int]] = {}
        for terms in queries.asked:
            frequent = [t for t in terms.tolist() if t in self.dense]
            for k, term in enumerate(frequent):
                partners.setdefault(term, set()).update(frequent[k + 1:])
        found = {}
        for term, others in partners.items():
            where, impact = self.postings[term]
            for other in others:
                beside = self.dense[other][where]
                joint = np.where(beside > 0, impact + beside, 0)
                at = int(joint.argmax())
                found[term, other] = int(joint[at]), int(where[at])
        return found

    def bounds(self, terms: list[int]) -> list[int]:
        """The most that a document can get from the first n of the terms, for every n.

        Each new term is paired with the free one before it that lowers the bound most.
        """
        total, free, out = 0, [], [0]
        for term in terms:
            saved, mate = 0, None
            for other in free if term in self.dense else ():
                joint, _ = self.pairs[min(term, other), max(term, other)]
                less = self.most[term] + self.most[other] - max(joint, self.most[term], self.most[other])
                if less > saved:
                    saved, mate = less, other
            if mate is not None:
                free.remove(mate)
            elif term in self.dense:
                free.append(term)
            total += self.most[term] - saved
            out.append(total)
        return out

    def impacts(self, term: int, docs: np.ndarray) -> np.ndarray:
        """What a term adds to the scores of some documents."""
        if term in self.dense:
            return self.dense[term][docs]
        where, impact = self.postings[term]
        at = np.minimum(np.searchsorted(where, docs), len(where) - 1)
        return np.where(where[at] == docs, impact[at], 0)

    def best(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of highest score for a query, and their scores."""
        terms = sorted((t for t in asked.tolist() if t in self.most), key=self.most.__getitem__)
        bounds = self.bounds(terms)
        frequent = sorted(t for t in terms if t in self.dense)
        seeds = np.unique([self.pairs[a, b][1] for k, a in enumerate(frequent) for b in frequent[k + 1:]]).astype(np.int64)
        least = 1
        if len(seeds) >= BEST:
            known = sum(self.impacts(term, seeds) for term in terms)
            least = max(1, int(np.partition(known, -BEST)[-BEST]))
        aside = sum(bound < least for bound in bounds) - 1
        scores = np.zeros(len(self.ids), np.int64)
        for term in terms[aside:]:
            where, impact = self.postings[term]
            scores[where] += impact
        docs = np.flatnonzero(scores)
        scores = scores[docs]
        for n in range(aside, 0, -1):
            hopeful = scores + bounds[n] >= least
            docs, scores = docs[hopeful], scores[hopeful]
            scores = scores + self.impacts(terms[n - 1], docs)
        top = np.lexsort((self.order[docs], -scores))[:BEST]
        return docs[top], scores[top]


def search_block(index: DataFrame, queries: Queries, n_docs: int, n_words: int) -> DataFrame:
    """The best documents of every shard for a block of queries: (query_id, doc_id, score)."""
    queries.weights = np.array([term_weight(n_docs, n) for n in document_counts(index, queries).tolist()], np.int64)
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches):
        for batch in batches:
            for at in range(len(batch)):
                shard = Shard({name: batch.column(name)[at] for name in batch.schema.names}, shared.value, n_docs, n_words)
                for query_id, asked in zip(shared.value.ids, shared.value.asked):
                    docs, scores = shard.best(asked)
                    yield {"query_id": [query_id] * len(docs), "doc_id": shard.ids.take(pa.array(docs)), "score": scores}

    return map_batches(index.select("doc_ids", "lengths", "terms", "holders", "places", "times"), search,
                       "query_id bigint,doc_id bigint,score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ten best documents for each query: query_id, rank (from 1), doc_id and score.

    Takes (doc_id, text) and (query_id, text). A document's score sums the impacts of the terms it shares
    with the query; documents that share none are left out, so a query may have fewer rows or none.
    Equal scores go by ascending id. Other columns are ignored.
    """
    index = materialize(build_index(docs), "index")
    size = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = size[0] or 0, size[1] or 0
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    found = []
    for block in query_blocks(queries, block_words):
        ranked = search_block(index, block, n_docs, n_words).withColumn("rank", F.row_number().over(order))
        found.append(checkpoint(ranked.where(F.col("rank") <= BEST).select("query_id", "rank", "doc_id", "score")))
    release(index)
    if not found:
        return docs.sparkSession.createDataFrame([], "query_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, found)


def search_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents nearest to every benchmark item."""
    items = read_table(spark, root, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return rank_documents(read_table(spark, root, "documents"), items).withColumnRenamed("query_id", "item_id")
