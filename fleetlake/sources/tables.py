"""Readers for the landed tables: explicit schema, type check against the file, copy removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.schemas import SCHEMAS
from fleetlake.functions.common import copies_once


class SchemaMismatch(ValueError):
    """A landed file's column types differ from the table's declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_file_schema(spark: SparkSession, path: str, expected) -> None:
    """Compare the file's own column types with ``expected``; raise on any difference.

    Only the Parquet footer is read, so the check costs one metadata read on the driver.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (found[f.name].simpleString() if f.name in found else "nothing")
        for f in expected.fields
        if f.name not in found or found[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{path}: " + "; ".join(wrong))


def read_table(spark: SparkSession, base: str, name: str, *, check: bool = False) -> DataFrame:
    """Read a landed table with its declared schema; ``check`` also verifies the file's types."""
    schema = SCHEMAS[name]
    path = table_path(base, name)
    if check:
        check_file_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_distinct(
    spark: SparkSession, base: str, name: str, columns: list[str] | None = None, *, check: bool = False
) -> DataFrame:
    """Read a landed table and keep one row per row key (copies of a landed row count once).

    ``columns`` names the ones needed, the row key among them, so that no others are shuffled.
    """
    table = read_table(spark, base, name, check=check)
    return copies_once(table.select(*columns) if columns else table)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a folder of landed files of table ``name`` as a file stream with its declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )
