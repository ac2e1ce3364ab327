"""Helpers shared by the corpus operators: reading, folds and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.session import run_dir


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Number of a document's fold, from the crc32 of its id written as text (null: as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def whole_text(text: Column) -> Column:
    """The text of a document; a missing text is an empty one."""
    return F.coalesce(text.cast("string"), F.lit(""))


_SHARED: dict[str, object] = {}


def shared_by_tasks(job: str, make: Callable[[], object]) -> object:
    """What the tasks of one job share in a Python worker, such as words seen before.

    The next job's takes its place, so a worker never holds the memory of several jobs.
    """
    if job not in _SHARED:
        _SHARED.clear()
        _SHARED[job] = make()
    return _SHARED[job]


def map_texts(
    docs: DataFrame,
    keep: list[str],
    results: str,
    func: Callable[[list[str]], dict[str, list]],
    text_col: str = "text",
) -> DataFrame:
    """Columns ``keep`` of each document beside the columns that ``func`` computes from its text.

    ``func`` gets a batch of whole texts, never null, and returns one list for each column of the
    DDL list ``results``.
    """
    source = docs.select(*[F.col(c) for c in keep], whole_text(F.col(text_col)).alias("_text"))
    made_schema = StructType.fromDDL(results)
    schema = StructType([*source.schema.fields[:-1], *made_schema.fields])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(made_schema)
        for batch in rows:
            made = func(batch.column(len(keep)).to_pylist())
            arrays = [*batch.columns[: len(keep)], *[pa.array(made[f.name], type=f.type) for f in types]]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(batches, schema)


class RunTables:
    """Tables of one run of a job: written, then read with their size known and no lineage behind them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, run_dir(spark, job), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
