"""The quality classifier: accuracy on held-out texts and odd input. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from benchmart.llm import quality

SYLLABLES = "ba de ki lo mu na pe ri so tu".split()
SCHEMA = "doc_id long, text string, score string, label string"  # the last two clash with results


def text(pick: random.Random, good: bool) -> str:
    words = ["".join(pick.choices(SYLLABLES, k=pick.randrange(1, 5))) for _ in range(pick.randrange(20, 200))]
    return " ".join(words if good else [word + pick.choice(["##", "$$", "%%"]) for word in words])


@pytest.fixture(scope="module")
def votes(spark):
    pick = random.Random(6)
    rows = [(n, text(pick, n % 4 > 0), int(n % 4 > 0)) for n in range(300)] + [(300, None, 1), (301, "", 1), (None, "x", 1)]
    docs = spark.createDataFrame([(n, t, "x", "x") for n, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(n, label) for n, _, label in rows] + [(5, None), (5, 1), (999, 0)], "doc_id long, label int")
    return quality.train(quality.labelled_texts(docs, labels))


def test_new_texts_are_told_apart(spark, votes):
    pick = random.Random(7)
    docs = spark.createDataFrame([(n, text(pick, n % 2 > 0), "x", "x") for n in range(200)], SCHEMA)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 > 0) for r in quality.score_quality(docs, votes).collect())


def test_every_row_has_a_score(spark, votes):
    long = "badeki " * 200_000
    rows = [(1, None, "x", "x"), (2, "", "x", "x"), (3, " \n", "x", "x"), (4, "ba", "x", "x"), (4, "ba", "x", "x"),
            (5, long, "x", "x"), (6, "x" * 300_000, "x", "x"), (None, "ba", "x", "x")]
    found = quality.score_quality(spark.createDataFrame(rows, SCHEMA), votes).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] == scores[3] and scores[4] == scores[None]
    assert quality.score_quality(spark.createDataFrame([], SCHEMA), votes).collect() == []


def test_a_score_is_the_average_vote(spark, votes):
    sample = "bade kilo kilo mu"
    words = quality.Words()
    numbers = words.read(sample)
    words.take_in()
    buckets, share = words.features(numbers)
    (row,) = quality.score_quality(spark.createDataFrame([(1, sample)], "doc_id long, text string"), votes).collect()
    assert row["score"] == pytest.approx(1 / (1 + np.exp(-share @ votes[buckets])), abs=1e-6)


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "ba", "x", "x")], SCHEMA)
    nothing = quality.train(quality.labelled_texts(docs, spark.createDataFrame([], "doc_id long, label int")))
    assert [r["score"] for r in quality.score_quality(docs, nothing).collect()] == [0.5]


def test_held_out_documents(spark, root):
    labels = quality.read_table(spark, root, "labels").select("doc_id", "quality")
    rows = quality.quality_job(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
