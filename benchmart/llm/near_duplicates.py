"""Find near-duplicate documents with trees of minwise tokens.

A document is its set of word shingles; equal sets are one document from the start. In each
of several independent trees a document follows a path of minwise tokens, so documents that
share much of their sets share the beginning of their paths. Sorted by path, each node of a
tree is a run of rows. Small nodes are compared exhaustively; large ones are branched by
further tokens. What the tokens suggest is confirmed on the full sets.

Nodes that stay large are then searched once more on the full sets: first everything is
compared with the documents in the middle of the node, then every document that is still
apart from the largest group with all others. So a group of any size is joined without
comparing all of its pairs, and none is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small, checkpoint, materialize, release
from .batches import map_batches, read_table, texts_of
from .components import connected_components
from .word_hashes import hash_words, shingles, words_of

TOKENS, TREES = 24, 8
# Nodes of at most this many documents are compared exhaustively.
SMALL_NODE = 16
# Equal tokens that make a pair a candidate; pairs at a similarity of 0.8 have 19 on average.
LEAST_EQUAL = 11
SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, TOKENS), np.uint64) | np.uint64(1)
# Documents of a large node share so many tokens. Each token is used in one node only, so that but 5 of
# a million pairs at a similarity of 0.8 share no node.
NODE_TOKENS = 2
# Documents in the middle of a large node that all others are compared with first.
CENTRES = 3


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a key that equal shingle sets share (null for an empty set) and minwise tokens."""

    def sign(batches):
        for batch in batches:
            counts, keys, tokens = [], [], []
            for text in texts_of(batch):
                own = shingles(hash_words(words_of(text)), words)
                counts.append(len(own))
                keys.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                tokens.append(((own[:, None] ^ SEEDS[0]) * SEEDS[1] >> np.uint64(32)).min(0).astype(">u4").tobytes()
                              if len(own) else None)
            yield {"doc_id": batch.column("doc_id"), "n_shingles": counts, "key": keys, "tokens": tokens}

    return map_batches(docs.select("doc_id", "text"), sign,
                       "doc_id bigint,n_shingles bigint,key binary,tokens binary")


def candidates(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b, equal) that share a node of some tree and at least ``LEAST_EQUAL`` tokens.

    A node can lie across two tasks. Each task therefore also returns the rows at its ends,
    and the rows that meet at a seam between two tasks are compared in a second pass.
    """
    # tree n takes the tokens in steps of its own, starting with token n
    steps = (1, 5, 7, 11, 13, 17, 19, 23)
    paths = [F.concat(F.lit(bytes([tree])), *(F.expr(f"substring(tokens, {(tree + k * step) % TOKENS * 4 + 1}, 4)")
                                              for k in range(TOKENS))) for tree, step in zip(range(TREES), steps)]
    rows = distinct.select(F.lit(0).cast("bigint").alias("seam"), "doc_id", F.explode(F.array(*paths)).alias("path"))
    ordered = rows.repartitionByRange("path", "doc_id").sortWithinPartitions("path", "doc_id")
    schema = "a bigint,b bigint,equal bigint,seam bigint,path binary"
    within = materialize(map_batches(ordered, compare_nodes, schema), "node-pairs")
    ends = within.where("path is not null").select("seam", F.col("a").alias("doc_id"), "path")
    across = map_batches(ends.repartition("seam").sortWithinPartitions("seam", "path", "doc_id"), compare_nodes, schema)
    pairs = checkpoint(within.unionByName(across).where("b is not null").groupBy("a", "b").agg(
        F.max("equal").alias("equal")))
    release(within)
    return pairs


def compare_nodes(batches):
    """Candidate pairs of sorted rows (seam, doc_id, path), then the rows at both ends with the seams they touch."""
    first = last = None
    for batch in batches:
        if not len(batch):
            continue
        rows = (batch.column("doc_id").to_numpy(), batch.column("seam").to_numpy(),
                np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint8).reshape(len(batch), -1))
        if last:  # the end of the last batch, so that no node is cut between batches
            rows = tuple(np.concatenate(x) for x in zip(last, rows))
        ids, seam, path = rows
        tokens = np.ascontiguousarray(path[:, 1:]).view("<u4")
        pairs = node_pairs(seam * 256 + path[:, 0], tokens)
        equal = (tokens[pairs[:, 0]] == tokens[pairs[:, 1]]).sum(1)
        keep = equal >= LEAST_EQUAL
        a, b = ids[pairs[keep, 0]], ids[pairs[keep, 1]]
        yield {"a": np.minimum(a, b), "b": np.maximum(a, b), "equal": equal[keep],
               "seam": pa.nulls(len(a), pa.int64()), "path": pa.nulls(len(a), pa.binary())}
        first = first or tuple(x[:SMALL_NODE] for x in rows)
        last = tuple(x[-SMALL_NODE:] for x in rows)
    task = TaskContext.get().partitionId()
    for seam, end in ((task, first), (task + 1, last)) if last else ():
        count = len(end[0])
        yield {"a": end[0], "b": pa.nulls(count, pa.int64()), "equal": pa.nulls(count, pa.int64()),
               "seam": np.full(count, seam), "path": [path.tobytes() for path in end[2]]}


def node_pairs(tree: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Rows to compare, from rows sorted by (tree, path)."""
    n = len(path)
    differ = path[1:] != path[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), path.shape[1])
    shared = np.append(0, np.where(tree[1:] == tree[:-1], shared, 0))  # tokens shared with the row before
    found, rows = [], np.arange(n)
    begins = {}
    for depth in (1, 2, 4, 8, path.shape[1]):
        new = np.flatnonzero(shared < depth)
        first = np.repeat(new, np.diff(np.append(new, n)))
        size = np.repeat(np.diff(np.append(new, n)), np.diff(np.append(new, n)))
        begins[depth] = size
        large = (size > SMALL_NODE) & (rows != first)
        found += [np.stack([first[large], rows[large]], 1)]
    depths = np.array(list(begins))
    common = shared.copy()
    for distance in range(1, SMALL_NODE):
        if distance >= n:
            break
        common = np.minimum(common[:-1], shared[distance:]) if distance > 1 else shared[1:]
        at = np.flatnonzero(common > 0)
        if distance > 1:  # all pairs of small nodes; rows of large ones meet their neighbour only
            level = depths[np.searchsorted(depths, common[at], "right") - 1]
            size = np.choose(np.searchsorted(depths, level), [begins[d][at] for d in depths]) if len(at) else at
            at = at[size <= SMALL_NODE]
        found.append(np.stack([at, at + distance], 1))
    return np.unique(np.concatenate(found), axis=0)


def shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, own): the sorted shingle hashes of the documents whose doc_id is in ``wanted``."""
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id", "left_semi")

    def sets(batches):
        for batch in batches:
            yield {"id": batch.column("doc_id"),
                   "own": [shingles(hash_words(words_of(text)), words).tobytes() for text in texts_of(batch)]}

    return map_batches(texts, sets, "id bigint,own binary")


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least ``percent`` of their union in common."""
    own = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    both = (pairs.select("a", "b").join(own.select(F.col("id").alias("a"), F.col("own").alias("x")), "a")
            .join(own.select(F.col("id").alias("b"), F.col("own").alias("y")), "b"))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            keep = np.array(keep, bool)
            yield {"a": batch.column("a").to_numpy()[keep], "b": batch.column("b").to_numpy()[keep]}

    return map_batches(both, compare, "a bigint,b bigint")


def link_node(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join the components of a node's documents (id, component, own) wherever two are similar."""
    ids, component = table["id"].to_numpy(), table["component"].to_numpy().copy()
    own = table["own"].to_pylist()
    sizes = np.array([len(x) // 8 for x in own])
    starts = np.cumsum(sizes) - sizes
    names, members = np.unique(np.frombuffer(b"".join(own), np.uint64), return_inverse=True)
    marked = np.zeros(len(names), bool)
    found = [np.empty((2, 0), np.int64)]

    def link(row: int) -> None:
        shingles_of_row = members[starts[row]:starts[row] + sizes[row]]
        marked[shingles_of_row] = True
        common = np.add.reduceat(marked[members], starts, dtype=np.int64)
        marked[shingles_of_row] = False
        near = np.flatnonzero((100 * common >= percent * (sizes + sizes[row] - common)) & (component != component[row]))
        others, first = np.unique(component[near], return_index=True)
        found.append(np.stack([np.full(len(first), ids[row]), ids[near[first]]]))
        component[np.isin(component, others)] = component[row]

    common_to = np.add.reduceat(np.bincount(members)[members], starts) / sizes
    for row in np.argsort(-common_to, kind="stable")[:CENTRES]:
        link(row)
    groups, counts = np.unique(component, return_counts=True)
    for row in np.flatnonzero(component != groups[counts.argmax()]):
        link(row)
    a, b = np.concatenate(found, 1)
    return pa.table({"a": a, "b": b})


def join_large_nodes(distinct: DataFrame, docs: DataFrame, joined: DataFrame, words: int, percent: int) -> DataFrame:
    """The components ``joined`` (id, component) after all links within large nodes are added."""
    nodes = [F.concat(F.lit(bytes([k])), F.expr(f"substring(tokens, {k * 4 + 1}, {NODE_TOKENS * 4})"))
             for k in range(0, TOKENS, NODE_TOKENS)]
    rows = distinct.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode(F.array(*nodes)).alias("node"))
    apart = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("component").alias("least"),
                                     F.max("component").alias("most")).where((F.col("size") > SMALL_NODE) & (F.col("least") < F.col("most")))
    rows = checkpoint(rows.join(broadcast_if_small(apart.select("node")), "node"))
    own = shingle_sets(docs, rows.select("doc_id").distinct(), words).where("length(own) > 0")
    links = checkpoint(rows.join(own, rows["doc_id"] == own["id"]).select("node", "id", "component", "own").groupBy("node")
                       .applyInArrow(lambda table: link_node(table, percent), "a bigint, b bigint").distinct())
    if links.isEmpty():
        return joined
    return connected_components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns a row per input row: doc_id, n_shingles, component_id (the smallest doc_id it is
    linked with, directly or through others) and kept (whether that is its own). Texts
    without words are linked with nothing. Rows without an id are kept, without a component.
    Documents are linked first with their likeliest partner; other candidates are confirmed
    only where they could still join two groups.
    """
    signed = checkpoint(signatures(docs, words))
    groups = signed.where("key is not null and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens"))
    groups = checkpoint(groups)
    distinct = groups.select(F.col("first_id").alias("doc_id"), "tokens")
    pairs = candidates(distinct)
    best = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other"), "equal"),
                                          F.struct(F.col("b").alias("id"), F.col("a").alias("other"), "equal")))
                        .alias("p")).groupBy("p.id").agg(F.max_by("p.other", F.struct("p.equal", -F.col("p.other"))).alias("other"))
    likely = best.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    links = checkpoint(confirm(checkpoint(likely), docs, words, percent))
    joined = connected_components(links)
    rest = (pairs.join(likely, ["a", "b"], "left_anti")
            .join(joined.select(F.col("id").alias("a"), F.col("component").alias("ca")), "a", "left")
            .join(joined.select(F.col("id").alias("b"), F.col("component").alias("cb")), "b", "left")
            .where("coalesce(ca, a) != coalesce(cb, b)").select("a", "b"))
    more = confirm(checkpoint(rest), docs, words, percent)
    final = join_large_nodes(distinct, docs, connected_components(links.unionByName(more)), words, percent)
    of_key = groups.join(final, groups["first_id"] == final["id"], "left").select(
        "key", F.coalesce("component", "first_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "key").join(of_key, "key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns stay.

    Rows that share a doc_id count as one document: they are kept or dropped together.
    """
    dropped = near_duplicates(docs, words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates(read_table(spark, root, "documents"), words=4)
