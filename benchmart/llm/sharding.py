"""Cut a corpus into shards of near-equal bytes without separating equal texts.

Texts are ordered by hash and grouped into cells; a cell holds every copy of its texts, so
it is an atomic group. The number of cells is fixed per shard, so the list of cell sizes
stays small whatever the corpus holds. The smallest shard capacity for which a greedy pass
over that list needs no more than the wanted shards is found by binary search, and the
list is cut there. All steps are Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .batches import read_table

CELLS_PER_SHARD = 1024
SLICES = 1024

# Greedy pass over ``sizes``: how many shards of ``capacity`` bytes it fills.
SHARDS_NEEDED = """
aggregate(sizes, named_struct('load', 0L, 'used', 1L),
          (a, s) -> if(a.load + s <= ({capacity}),
                       named_struct('load', a.load + s, 'used', a.used),
                       named_struct('load', s, 'used', a.used + 1)),
          a -> a.used)
"""

# The least feasible capacity lies between the larger of an even share and the largest group,
# and an even share plus the largest group; each of the 62 steps halves that interval.
CAPACITY = """
aggregate(sequence(1, 62),
          named_struct('lo', greatest(array_max(sizes), total div {shards}),
                       'hi', total div {shards} + 1 + array_max(sizes)),
          (b, i) -> if(b.lo >= b.hi, b,
                       if({needed} <= {shards},
                          named_struct('lo', b.lo, 'hi', (b.lo + b.hi) div 2),
                          named_struct('lo', (b.lo + b.hi) div 2 + 1, 'hi', b.hi))),
          b -> b.hi)
"""

# latest[m]: the first mark from which the rest still fits into m shards.
LATEST = """
aggregate(sequence(1, {shards}), array(total),
          (e, i) -> array_append(e, array_min(filter(transform(marks, m -> m.end),
                                                     x -> x >= element_at(e, -1) - capacity))))
"""

# Each cut is the mark nearest to an even share of what is left, among those that keep this
# shard within the capacity and leave a rest that fits.
CUTS = """
aggregate(sequence(1, {shards} - 1), array(named_struct('gap', 0D, 'end', 0L, 'cell', -1L)),
          (c, i) -> array_append(c, array_min(transform(
              filter(marks, m -> m.end >= greatest(element_at(c, -1).end, latest[{shards} - i])
                                 and m.end <= element_at(c, -1).end + capacity),
              m -> named_struct('gap', abs(m.end - element_at(c, -1).end
                                           - (total - element_at(c, -1).end) / ({shards} - i + 1)),
                                'end', m.end, 'cell', m.cell)))))
"""


def with_value(row: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that later expressions read as a value, instead of evaluating it anew each time."""
    return row.select("*", F.explode(F.array(F.expr(expression))).alias(name))


def shard_cuts(cells: DataFrame, shards: int) -> list[int]:
    """The last cell of every shard but the final one, from a table of (cell, bytes).

    An empty table gives no cuts.
    """
    if shards < 2:
        return []
    running = cells.withColumn("end", F.sum("bytes").over(Window.orderBy("cell")))
    row = running.agg(
        F.expr("transform(array_sort(collect_list(struct(cell, bytes))), x -> x.bytes)").alias("sizes"),
        F.expr("array_sort(collect_list(struct(end, cell)))").alias("ends"),
        F.sum("bytes").alias("total"))
    plan = with_value(row.where("total > 0"), "marks", "array_prepend(ends, named_struct('end', 0L, 'cell', -1L))")
    plan = with_value(plan, "capacity", CAPACITY.format(
        shards=shards, needed=SHARDS_NEEDED.format(capacity="(b.lo + b.hi) div 2")))
    plan = with_value(plan, "latest", LATEST.format(shards=shards))
    plan = with_value(plan, "cuts", CUTS.format(shards=shards))
    found = plan.select(F.expr("transform(cuts, c -> c.cell)").alias("cells")).first()
    return list(found["cells"])[1:] if found else []


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard and a gapless position in it.

    Returns doc_id, size (UTF-8 bytes and one separator), text_crc32, shard and slot. A null
    text counts as empty. Equal texts share a shard, so a text that fills more than an even
    share makes its shard larger than the others. Repeated rows and null ids get slots of
    their own. An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = checkpoint(docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(shards * CELLS_PER_SHARD)).cast("long").alias("cell")))
    cuts = shard_cuts(narrow.groupBy("cell").agg(F.sum("size").alias("bytes")), shards)
    shard = sum((F.when(F.col("cell") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = narrow.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                           F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLICES)).alias("slice"))
    in_shard = Window.partitionBy("shard").orderBy("slice")
    offsets = (placed.groupBy("shard", "slice").count()
               .select("shard", "slice", (F.sum("count").over(in_shard) - F.col("count")).alias("before")))
    in_slice = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(in_slice))
            .join(F.broadcast(offsets), ["shard", "slice"])  # shards * SLICES rows at most
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot")))


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sixteen shards of near-equal bytes."""
    return shard_documents(read_table(spark, root, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
