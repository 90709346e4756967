"""Named tables read with their declared schema, and table writers.

A *table* is a folder or file in any format Spark reads: Parquet by default,
CSV with a header, or a connector format such as a key-value store's, given
with its options.  The schema is always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motionlens.schema import TABLE_SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder of tables (``<root>/<name>.<fmt>``)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Reads table ``name`` from a folder of tables with its declared schema."""
    return read_path(spark, table_path(root, name, fmt), fmt, schema or TABLE_SCHEMAS[name], **options)


def read_path(spark: SparkSession, path: str | None, fmt: str, schema: StructType, **options: str) -> DataFrame:
    """Reads one table at ``path`` (or, for connector formats, from options)."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    reader = reader.options(**options)
    df = reader.load(path) if path else reader.load()
    return df.select(*[f.name for f in schema.fields])


def write_table(df: DataFrame, path: str | None, fmt: str = "parquet", mode: str = "errorifexists", **options: str) -> None:
    """Writes ``df`` as a table; ``mode`` is Spark's save mode."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if path:
        writer.save(path)
    else:
        writer.save()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once as a Parquet table at ``path`` (a new folder in
    shared storage) and returns the table read back.

    Later passes read the stored columns instead of recomputing the plan, a
    lost executor costs a re-read instead of a replay of the lineage, and
    nothing stays pinned in executor memory.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
