"""Ranked search against scores computed document by document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from benchmart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, score string, terms string, rank string"  # the last three clash with results


def best_by_hand(docs: list[tuple], queries: list[tuple]) -> set[tuple]:
    counts = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text, *_ in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, n_words = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(term for _, c in counts for term in c)
    terms: dict = {}
    for query, text, *_ in queries:
        terms.setdefault(query, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = set()
    for query, asked in terms.items():
        scores = []
        for (doc, found), n in zip(counts, lengths):
            norm = 10 + 90 * n * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * found[t] // (1000 * found[t] + 8 * norm)) for t in asked if t in found)
            scores.append((-score, doc))
        out |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:10], 1)}
    return out


@pytest.fixture(scope="module")
def docs():
    pick = random.Random(4)
    words = [f"w{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    rows = [(n, " ".join(pick.choices(words, weights, k=pick.randrange(1, 200)))) for n in range(400)]
    rows += [(500, None), (501, ""), (502, "W1, w1; É é ¿w2?"), (503, rows[7][1]), (504, rows[7][1]), (505, "w3 " * 60_000)]
    return [(*row, "x", "x", "x") for row in rows]


@pytest.fixture(scope="module")
def queries():
    pick = random.Random(5)
    rows = [(n, " ".join(f"w{int(300 * pick.random() ** 3)}" for _ in range(pick.randrange(1, 40)))) for n in range(60)]
    return [*rows, (100, None), (101, "unheard of"), (102, "É"), (103, "w1"), (103, "w2"), (104, "w4 W4 w4")]


@pytest.mark.parametrize("shard_words, block_words", [(2_000_000, 200_000), (3_000, 100)])
def test_ranks_equal_a_full_scan(spark, docs, queries, monkeypatch, shard_words, block_words):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    found = ranked_search.rank_documents(spark.createDataFrame(docs, SCHEMA),
                                         spark.createDataFrame(queries, "query_id long, text string"), block_words)
    assert {tuple(r) for r in found.collect()} == best_by_hand(docs, queries)


def test_empty_tables(spark, docs, queries):
    some = spark.createDataFrame(docs, SCHEMA)
    asked = spark.createDataFrame(queries, "query_id long, text string")
    assert ranked_search.rank_documents(some.limit(0), asked).collect() == []
    assert ranked_search.rank_documents(some, asked.limit(0)).collect() == []


def test_pairs_that_never_meet_lower_the_bound():
    vocabulary = ranked_search.Vocabulary()
    texts = [["cold"] if n % 2 else ["warm"] for n in range(40)]
    row = ranked_search.shard_row(vocabulary, list(range(40)), [np.array([vocabulary[w] for w in t]) for t in texts])
    shard_values = {name: pa.array(value)[0] for name, value in row.items()}
    query = ranked_search.Queries([1], pa.array([b"0", b"1"], pa.binary()), [np.array([0, 1])],
                                  np.array([5, 5]))
    shard_values["terms"] = pa.array([[b"0", b"1"]], pa.list_(pa.binary()))[0]
    shard = ranked_search.Shard(shard_values, query, 40, 40)
    assert shard.bounds([0, 1]) == [0, shard.most[0], max(shard.most.values())]


def test_documents_for_benchmark_items(spark, small_root):
    rows = ranked_search.search_documents_job(spark, small_root).collect()
    texts = {name: [tuple(r) for r in ranked_search.read_table(spark, small_root, name).select(key, "text").collect()]
             for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))}
    assert {tuple(r) for r in rows} == best_by_hand(texts["documents"], texts["benchmark"])
