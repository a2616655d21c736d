"""Hash trees and proofs against a plain recursive computation."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from benchmart.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, root string, tree long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][at:at + 16]) for at in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for level in tree[:-1]:
        run = at - at % 16
        out.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        at //= 16
    return out


@pytest.fixture(scope="module")
def rows():
    # sources of 1, 16, 17 and 600 rows, and one without a name; the last columns clash with results
    sizes = {"one": 1, "ünit": 16, "Zed": 17, "large": 600, None: 3}
    ids = random.Random(1).sample(range(-5000, 5000), sum(sizes.values()))
    names = [name for name, size in sizes.items() for _ in range(size)]
    texts = [None, "", "Ünï code", "A longer text\n" * 50]
    return [(i, name, None if i % 3 else "en", i % 7 or None, texts[i % 4], "x", "x", 1) for i, name in zip(ids, names)]


def test_proofs_equal_a_plain_tree(spark, rows):
    got = {r["doc_id"]: r for r in manifest.dataset_proofs(spark.createDataFrame(rows, SCHEMA),
                                                            manifest.row_hash(manifest.FIELDS)).collect()}
    assert len(got) == len(rows)
    names = sorted({r[1] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    groups = {name: sorted(r for r in rows if r[1] == name) for name in names}
    trees = {name: levels([leaf(r) for r in group]) for name, group in groups.items()}
    top = levels([trees[name][-1][0] for name in names])
    for number, name in enumerate(names):
        for at, row in enumerate(groups[name]):
            found = got[row[0]]
            assert (found["leaf"], found["subroot"], found["root"]) == (leaf(row), trees[name][-1][0], top[-1][0])
            assert [tuple(side) for side in found["path"]] == siblings(trees[name], at) + siblings(top, number)


def test_a_changed_row_misses_the_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = manifest.row_hash(["doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") % 2 == 0, F.lit("changed"))
                                 .otherwise(F.col("text"))])
    proofs = manifest.dataset_proofs(docs, manifest.row_hash(manifest.FIELDS), keep={"copy": changed})
    for r in proofs.select("doc_id", (manifest.fold("copy", "path") == F.col("root")).alias("intact")).collect():
        assert r["intact"] == (r["doc_id"] % 2 != 0)


def test_repeated_rows_and_empty_tables(spark, rows):
    twice = spark.createDataFrame(rows[:20] * 2 + [(None, *rows[0][1:])] * 2, SCHEMA)
    found = manifest.dataset_proofs(twice, manifest.row_hash(manifest.FIELDS))
    assert found.count() == 42
    assert found.where(manifest.fold("leaf", "path") == F.col("root")).count() == 42
    assert manifest.dataset_proofs(twice.limit(0), manifest.row_hash(manifest.FIELDS)).collect() == []


def test_audit_of_documents(spark, small_root):
    rows = manifest.verify_documents_job(spark, small_root).collect()
    assert len(rows) == manifest.read_table(spark, small_root, "documents").count()
    assert len({r["root"] for r in rows}) == 1
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in rows)
    assert 0 < sum(not r["verified"] for r in rows) < len(rows) / 2
