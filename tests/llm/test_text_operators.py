"""The text operators against plain computations on small rows, odd ones among them.

All texts, credentials and insults here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from benchmart.llm import (decontamination, html_text, katz, near_duplicates, packing, secret_scan, sharding,
                           token_files, toxicity, vectors)
from benchmart.llm.tokens import tokenizer_path, word_ids

WORDS = [f"w{n}" for n in range(400)]
SCHEMA = "doc_id long, text string, shard string, length string, score string"  # the last three clash with results


def sentence(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 120).split()
    near = base[:60] + ["other"] + base[61:]
    return {1: " ".join(base), 2: " ".join(near), 3: " ".join(base).upper(), 4: None, 5: "", 6: " \n ", 7: "one",
            8: "one", 9: sentence(2, 9000), **{n: sentence(n, 80) for n in range(10, 30)}}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", "x", "x") for k, t in texts.items()], SCHEMA)


def test_near_duplicates(docs, texts):
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    linked = {k: r["component_id"] for k, r in rows.items()}
    assert linked == {k: {2: 1, 3: 1, 8: 7}.get(k, k) for k in texts}
    assert [rows[k]["n_shingles"] for k in (1, 4, 5, 6, 7)] == [117, 0, 0, 0, 1]


def test_large_groups_of_near_copies_stay_linked(spark):
    base = sentence(3, 200).split()
    rows = [(n, " ".join(base[:n % 190] + [f"new{n}"] + base[n % 190 + 1:])) for n in range(300)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_edits_that_resemble_only_their_original_are_linked(spark):
    base, pick = [f"b{n}" for n in range(300)], random.Random(9)
    rows = [(500, " ".join(base))]
    for n in (n for n in range(1001) if n != 500):
        places = {50 * k + pick.randrange(5, 45) for k in range(6)}
        rows.append((n, " ".join(f"new{n}" if at in places else word for at, word in enumerate(base))))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_shards_keep_equal_texts_and_sizes(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(texts)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    place = {r["doc_id"]: r["shard"] for r in rows}
    assert place[7] == place[8] and place[4] == place[5]
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 for r in rows)


def test_least_capacity(spark):
    sizes = [7, 2, 5, 10, 8]
    cells = spark.createDataFrame(list(enumerate(sizes)), "cell long, bytes long")
    cuts = [-1, *sharding.shard_cuts(cells, 2), len(sizes) - 1]
    assert max(sum(sizes[a + 1:b + 1]) for a, b in zip(cuts, cuts[1:])) == 18


def test_packing(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 2048 for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
            assert zlib.crc32(part) == r["ids_crc32"]
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path, vocabulary = str(tmp_path / "tokens"), tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, vocabulary, path)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for r in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["doc_id"]):
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_any_range_of_compressed_ids():
    ids = np.array(random.Random(5).choices(range(9), k=5000), "<u4")
    rules, symbols = token_files.compress(ids)
    row = {"rules": rules.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(),
           "expansions": token_files.expansion_lengths(rules).astype("<u4").tobytes()}
    assert len(rules) and len(symbols) < len(ids)
    for start, stop in ((0, 5000), (17, 18), (1234, 2345), (4999, 5000)):
        assert (token_files.read_range(row, start, stop) == ids[start:stop]).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_lookup_gives_the_ids_of_whole_texts(name):
    table, pick = word_ids(tokenizer_path(name)), random.Random(4)
    parts = [" ", "  ", "\n", "a", "B", "é", "É", "12", ".", ",", "'s", "'", "ß", "́", " the", "　"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert table.encode(text) == table.ids(text)


@pytest.mark.parametrize("block_words", [10, 1000])
def test_benchmark_matches(spark, docs, texts, block_words):
    words = texts[9].split()
    items = [("a", " ".join(words[100:140])), ("b", " ".join(words[3000:3013])), ("c", " ".join(words[50:62]) + " no"),
             ("d", "one"), ("e", None), ("a", " ".join(words[100:140]))]
    found = decontamination.find_benchmark_matches(docs, spark.createDataFrame(items, "item_id string, text string"),
                                                   block_words=block_words)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    assert rows[9]["n_hit"] == 53 and set(rows[9]["items"]) == {"a", "b"}
    assert rows[7]["n_hit"] == 1 and rows[7]["items"] == ["d"]
    assert rows[4]["n_words"] == 0 and rows[10]["n_hit"] == 0


def test_secrets_in_layers():
    hidden = "password=abc123xyz"
    packed = base64.b64encode(gzip.compress(hidden.encode())).decode()
    plain = base64.b64encode(hidden.encode()).decode()
    wrapped = base64.encodebytes((hidden + " and more words " * 12).encode()).decode()
    for text in (f"https://x.example/cb/{plain}", f"id-{plain}", f"mail:\n{wrapped}", "see " + base64.b64encode(
            f"new\u00a0{hidden}".encode()).decode(), "see " + base64.b64encode(hidden.encode()).decode(), f"see {packed} end", "x password%3Dabc123xyz",
                 "x password\\u003dabc123xyz"):
        base, extra, unread = secret_scan.find_secrets(text)
        assert not base and {kind for kind, _, _ in extra} == {"assign"} and not unread
    assert secret_scan.find_secrets("secret: short token=abcdef")[0] == [("assign", 14, 26)]
    assert secret_scan.hide("a token=abcdef b", "*") == "a * b"


def test_layers_too_large_to_read_are_masked_whole():
    packed = base64.b64encode(gzip.compress(b"x" * 5000 + b" password=abc123xyz")).decode()  # made up for the test
    base, extra, unread = secret_scan.find_secrets(f"a {packed} b", limit=1000)
    assert not base and not extra and unread == [("unread", 2, 2 + len(packed))]


def test_random_bytes_in_base64_are_read_quickly():
    run = base64.b64encode(random.Random(3).randbytes(1_000_000)).decode()
    started = time.perf_counter()
    assert secret_scan.find_secrets(run)[1] == [] and time.perf_counter() - started < 10


def test_every_copy_of_an_encoded_secret_is_found():
    run = base64.b64encode(b"password=abc123xyz").decode()  # made up for the test
    assert secret_scan.hide(f"one {run} two {run} end", "*").count("*") == 2
    assert len(secret_scan.find_secrets(f"one {run} two {run} end")[1]) == 2


def test_toxicity_learns_insults(spark):
    pick = random.Random(6)
    rows = []
    for n in range(400):
        words = pick.choices(WORDS, k=40)
        if n % 4 == 0:
            for insult in ("zorkhead", "blimpface"):
                words.insert(pick.randrange(40), insult)
        rows.append((" ".join(words), int(n % 4 == 0)))
    insults = toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))
    grammar = toxicity.Grammar(insults)
    assert {"zorkhead", "blimpface"} <= set(insults)
    assert all((grammar.score(text) >= 0.5) == bool(toxic) for text, toxic in rows)
    assert grammar.score("not a zorkhead") < grammar.score("a zorkhead") < grammar.score("you zorkhead")
    assert grammar.score("") == 0.0


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav>menu</nav><div class='ad'>buy</div>"
            "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</article><footer>f</footer></body>")
    plain = "<body><div>Site name</div><p>text {}</p></body>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "", "")]
    rows += [(n, f"http://b.example/{n}", plain.format(n)) for n in range(3, 9)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "A & B\n\none two three\n\nfour", 1: "", 2: "", **{n: f"text {n}" for n in range(3, 9)}}


@pytest.mark.parametrize("page, blocks", [
    ("<body><script>for(i=0;i<n;i++){}</script><article><p>one</p></article>", ["one"]),
    ("<body class='has-sidebar'><div class='wrap sidebar'><article class='post comments-open'><p>one</p></article></div>", ["one"]),
    ("<main><p>one</p><article class='comment'>two</article></main>", ["one"]),
    ("<p>one <a " + "x='1' " * 200_000, ["one"]),
    ("<p>a < b & c</p>" + "<a " * 100_000, ["a < b & c"]),
])
def test_unusual_pages(page, blocks):
    assert [text for _, aside, _, text in html_text.blocks_of(page) if not aside] == blocks


def test_katz_weights_add_up():
    counts = np.array([1] * 50 + [2] * 20 + [3] * 9 + [4] * 6 + [5] * 4 + [6] * 3 + [40])
    n = np.bincount(counts, minlength=7)[1:7].tolist()
    words = katz.Words(int(counts.sum()), len(counts), n, n[:5])
    own = words.probability(counts)
    assert own.sum() + words.unknown == pytest.approx(1)
    factors = katz.discounts(n)
    after = np.array([1, 1, 2, 7])  # how often the first four words follow some word
    figures = np.array([[2, 1, 0, 0, 0, 7, own[:4].sum()]])
    seen = katz.discounted(after, factors) / after.sum()
    unseen = katz.backoff_of(figures, factors)[0] * np.append(own[4:], words.unknown)
    assert seen.sum() + unseen.sum() == pytest.approx(1)


def test_katz_scores(spark):
    texts = ["a b a c", "a b", "b a b", "c c a", None] * 3
    held = [(n, t, False) for n, t in enumerate(texts)]
    asked = [(100, "a", True), (101, "a b", True), (102, "b c", True), (104, "a new", True)]
    rows = {r["doc_id"]: r for r in katz.katz_scores(
        spark.createDataFrame(held + asked, "doc_id long, text string, held_out boolean")).collect()}
    assert len(rows) == len(held) + len(asked)
    assert rows[104]["n_known"] == 2 and rows[4]["n_tokens"] == 1
    total = rows[0]["train_tokens"]
    assert total == sum(len((t or "").split()) + 1 for t in texts)
    times = sum((t or "").split().count("a") for t in texts)
    expected = math.log10((times + 1) / (total + 5)) + math.log10((len(texts) + 1) / (total + 5))
    assert rows[100]["base_score"] == pytest.approx(expected)
    assert all(r["score"] < 0 for r in rows.values())
    assert rows[101]["score"] > rows[102]["score"]  # "b c" never occurs


def test_nearest_vectors(spark):
    draw = np.random.default_rng(8).normal(size=(600, 16)).astype(np.float32)
    draw[1:20] = draw[0]
    rows = [(n, v.tolist()) for n, v in enumerate(draw)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in vectors.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = draw.astype(float) / np.linalg.norm(draw.astype(float), axis=1, keepdims=True)
    assert found[0] == [1, 2, 3, 4, 5]
    right = 0
    for query in range(50, 600, 50):
        near = np.argsort(-(unit @ unit[query]), kind="stable")
        right += len(set(near[near != query][:5]) & set(found[query]))
    assert len(found) == 12 and right >= 0.9 * 55


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert packing.pack_documents(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert decontamination.find_benchmark_matches(none, items).count() == 0
    assert secret_scan.scan_secrets(none).count() == 0
    assert toxicity.score_toxicity(none, {}).count() == 0
    assert katz.katz_scores(none.selectExpr("doc_id", "text", "false held_out")).count() == 0
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.nearest(table, table).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pipeline_keeps_clean_documents(spark, small_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    packed = corpus_pipeline.run(spark, small_root)
    assert 0.7 * docs.count() < packed.select("doc_id").distinct().count() <= docs.count()


def test_decontamination_judges_each_text_for_itself(spark):
    passage, clean = sentence(40, 20), sentence(41, 60)
    docs = spark.createDataFrame([(1, passage), (1, clean), (None, passage), (None, clean), (2, None)],
                                 "doc_id long, text string")
    kept = decontamination.decontaminate(docs, spark.createDataFrame([("q", passage)], "item_id string, text string"))
    assert sorted(map(repr, kept.collect())) == sorted(
        [f"Row(doc_id={n}, text={t!r})" for n, t in ((1, clean), (None, clean), (2, None))])


def made_up_page(number: int, main: str, prose: int = 3) -> str:
    """An invented page without class names; everything around its prose is template or links."""
    prose_blocks = "".join(f"<p>Story {number} goes on with sentence {i} and <a href='/s'>one link</a>.</p>" for i in range(prose))
    notice = "<dl><dd>We changed our terms</dd></dl>" if number % 2 else ""
    return (f"<html><body><div><span>Daily Paper</span></div>{notice}<table><tr><td><a href='/{number}'>Other story {number * 7}</a></td>"
            f"</tr></table><{main}><h1>Story {number}</h1><p>Same opening line.</p>{prose_blocks}<div>Tell a friend</div></{main}>"
            "<div><span>All rights reserved</span></div></body></html>")


@pytest.mark.parametrize("main, opening", [("section", []), ("article", ["Same opening line."])])
def test_templates_leave_the_slots(spark, main, opening):
    """Repeated text, notices on some pages and link lists go, with and without a marked main part."""
    rows = [(i, f"http://paper.example/{i}", made_up_page(i, main, 1 + i % 4)) for i in range(12)]
    found = {r.page_id: r.text.split("\n\n") for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: [f"Story {i}", *opening, *(f"Story {i} goes on with sentence {k} and one link." for k in range(1 + i % 4))]
                     for i in range(12)}


def test_copies_of_a_page_make_no_template(spark):
    page = made_up_page(1, "section")
    rows = [(i, "http://copy.example/", page) for i in range(9)]
    texts = {r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(texts) == 1 and "Story 1 goes on" in texts.pop()
