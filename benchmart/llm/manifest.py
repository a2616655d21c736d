"""Prove with hash trees that no row of a dataset has changed.

Every row is a leaf. The leaves of a source, in order of their id, are hashed in runs of 16
up to one subroot, and the subroots likewise up to the root. A block of 256 neighbouring nodes
keeps a whole level of its tree as one string of hex digests: a parent is the hash of a
substring of fixed width, and the digests beside it in that substring are a node's siblings.
The digests of the blocks are the nodes of the next round, until one is left.

A row's proof is its siblings on every level. Whoever knows the root can tell from the row and
its proof alone whether the row is as it was, see :func:`fold`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..session import checkpoint, materialize, release
from .batches import read_table

# Nodes hashed together, as a power of two, and the characters of their digests.
RUN_BITS = 4
RUN = 1 << RUN_BITS
DIGEST = 64
# Nodes of a block: two levels of runs.
BLOCK_BITS = 2 * RUN_BITS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def row_hash(values: Sequence[str | Column]) -> Column:
    """Hash of a row: each value with its length in front, so that values can't run together."""
    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def parents(level: Column) -> Column:
    """The level above a string of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda n: F.sha2(
        F.substring(level, n * (RUN * DIGEST) + 1, F.lit(RUN * DIGEST)), 256)), "")


def siblings(level: Column, at: Column) -> Column:
    """The digests beside number ``at`` in its run."""
    before = at.bitwiseAND(F.lit(RUN - 1))
    return F.struct(F.substring(level, (at - before) * DIGEST + 1, before * DIGEST).alias("left"),
                    F.substring(level, (at + 1) * DIGEST + 1, (RUN - 1 - before) * DIGEST).alias("right"))


def hash_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of (tree, size, at, digest, item), with the digest of each.

    ``size`` counts the nodes of a tree and ``at`` numbers them. A tree of one node stays as it is.
    """
    sorted_nodes = F.array_sort(F.collect_list(F.struct("at", "digest", "item")))
    blocks = nodes.groupBy("tree", "size", F.shiftright("at", BLOCK_BITS).alias("block")).agg(sorted_nodes.alias("nodes"))
    blocks = blocks.select("tree", "size", "block", F.col("nodes.item").alias("items"),
                           F.array_join("nodes.digest", "").alias("level_0"))
    blocks = blocks.withColumn("level_1", F.when(F.col("size") > 1, parents(F.col("level_0"))))
    return checkpoint(blocks.withColumn(
        "digest", F.when(F.col("size") > RUN, parents(F.col("level_1"))).otherwise(F.coalesce("level_1", "level_0"))))


def next_round(blocks: DataFrame) -> DataFrame:
    """The digests of the blocks as the nodes of the next round."""
    size = F.shiftright(F.col("size") + ((1 << BLOCK_BITS) - 1), BLOCK_BITS)
    return blocks.select("tree", size.alias("size"), F.col("block").alias("at"), "digest", F.lit(None).cast("void").alias("item"))


def hash_trees(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all rounds until every tree has a single digest."""
    rounds = [hash_blocks(nodes)]
    while rounds[-1].where(F.col("size") > 1 << BLOCK_BITS).limit(1).count():
        rounds.append(hash_blocks(next_round(rounds[-1])))
    return rounds


def hand_down(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The items of the first round, each with its path.

    ``tops`` holds for every tree (tree, path) the siblings above it, and more columns to hand on.
    """
    more = [c for c in tops.columns if c not in ("tree", "path")]
    known = tops.withColumn("block", F.lit(0).cast("bigint"))
    for number, blocks in reversed(list(enumerate(rounds))):
        def node(item, n):
            own = [F.when(F.col("size") > 1, siblings(F.col("level_0"), n)),
                   F.when(F.col("size") > RUN, siblings(F.col("level_1"), F.shiftright(n, RUN_BITS)))]
            path = F.concat(F.array_compact(F.array(*own)), "path")
            return F.struct(item.alias("item"), n.cast("bigint").alias("at"), path.alias("path"),
                            F.substring("level_0", n * DIGEST + 1, F.lit(DIGEST)).alias("digest"))

        nodes = blocks.join(known, ["tree", "block"]).select(
            "tree", "block", *more, F.explode(F.transform("items", node)).alias("node"))
        known = nodes.select("tree", *more, "node.path", (F.col("block") * (1 << BLOCK_BITS) + F.col("node.at")).alias("block"),
                             *([] if number else ["node.item", F.col("node.digest").alias("leaf")]))
    return known.drop("block")


def dataset_proofs(rows: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id",
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """Hash trees over ``rows``, one per ``group``, and the proof of every row.

    Returns a row per input row: ``order``, leaf, the columns of ``keep``, subroot (of its group),
    root (of all) and path, the siblings (left, right) level by level from the leaf to the root.
    Null groups and ids come first; rows with equal ids are ordered by leaf. An empty table gives
    no rows. ``rows`` is read once; only digests and ``keep`` are sorted and stored.
    """
    keep = keep or {}
    item = F.struct(F.col(order).alias("_order"), *[value.alias(name) for name, value in keep.items()])
    hashed = materialize(rows.select(F.col(group).alias("group"), item.alias("item"), leaf.alias("digest")), "leaves")
    leaves = number_rows(hashed, ["group", "item._order", "digest"], "row")
    trees = number_rows(leaves.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("size")), ["first"], "tree")
    placed = leaves.join(trees, leaves["group"].eqNullSafe(trees["group"]))
    sources = hash_trees(placed.select("tree", "size", (F.col("row") - F.col("first")).alias("at"), "digest", "item"))
    release(hashed)
    subroots = sources[-1].select("tree", F.col("digest").alias("subroot"))
    whole = hash_trees(subroots.select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(subroots.count()).cast("bigint").alias("size"), F.col("tree").alias("at"),
        F.col("subroot").alias("digest"), F.col("tree").alias("item")))
    root = whole[-1].select("tree", F.expr(f"cast(array() as {PATH})").alias("path"), F.col("digest").alias("root"))
    tops = hand_down(whole, root).select(F.col("item").alias("tree"), F.col("leaf").alias("subroot"), "root", "path")
    return hand_down(sources, tops).select(F.col("item._order").alias(order), "leaf", *[f"item.{name}" for name in keep],
                                           "subroot", "root", "path")


def lower_ascii(text: str | Column) -> Column:
    """``text`` with only A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def verify_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the manifest of the documents, then audit it against a copy with changed texts.

    In the copy, a fifth of the documents have their text in lower case. Their proofs, folded from the
    changed rows, miss the root; all others reach it.
    """
    docs = read_table(spark, root, "documents")
    tampered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    copy = F.when(tampered, row_hash([*FIELDS[:-1], lower_ascii("text")]))
    proofs = dataset_proofs(docs, row_hash(FIELDS), keep={"copy": copy})
    found = proofs.withColumn("folded_root", fold(F.coalesce("copy", "leaf"), "path"))
    beside = F.array_join(F.transform("path", lambda side: F.concat(side["left"], side["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
