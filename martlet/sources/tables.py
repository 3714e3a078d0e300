"""Reading source tables and storing warehouse tables.

A folder of source tables holds one Parquet dataset per table, named
``<table>.parquet``. Every read applies the declared schema, so jobs see the
declared names, order and types whatever the physical file carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.model import SOURCE_TABLES, TABLE_SCHEMAS, conform


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of ``folder`` conformed to its declared schema."""
    return conform(spark.read.parquet(table_path(folder, table)), TABLE_SCHEMAS[table])


def read_sources(
    spark: SparkSession, folder: str, tables: list[str] | None = None
) -> dict[str, DataFrame]:
    """Read the source tables of the model (all ten unless ``tables`` is given)."""
    return {name: read_table(spark, folder, name) for name in (tables or SOURCE_TABLES)}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet at ``path``, replacing whatever was there.

    The caller must not be reading ``path`` in the same plan: the old files
    are removed before the new ones are complete.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
