"""Arrow plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()),
         "array<bigint>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}


# What the tasks of the current stage share within this Python process, and that stage.
_shared: dict = {}
_stage: list[int | None] = [None]


def shared_table(key, make: Callable):
    """A lookup table that tasks of one stage share within a Python process.

    Processes outlive stages. So that tables of different operators don't add up in an
    executor's memory, the next stage starts without them.
    """
    if key not in _shared:
        _shared[key] = make()
    return _shared[key]


def start_task() -> None:
    """Drop the tables of earlier stages."""
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _stage[0]:
        _shared.clear()
        _stage[0] = stage


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
                schema: str) -> DataFrame:
    """Run ``function`` over the Arrow batches of each partition.

    It yields column dictionaries that match ``schema``, a comma-separated list of
    ``name type`` with the types above.
    """
    fields = [field.split() for field in schema.split(",")]
    arrow = pa.schema([(name, TYPES[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task()
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The strings of a column; null counts as empty."""
    return [value or "" for value in batch.column(column).to_pylist()]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet dataset per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
