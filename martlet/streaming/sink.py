"""An exactly-once table sink for streaming aggregates.

Each micro-batch's updated rows are written into their own ``batch_id=<n>``
folder, replacing that folder only. A restart replays an uncommitted batch
under the same id, so the replay overwrites its own earlier attempt and rows
are never doubled; committed batches are never replayed, so none are lost.
Readers take, per key, the row of the highest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows under ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def latest_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch; the batch column is dropped."""
    with_batch = StructType(schema.fields + [StructField(BATCH, LongType(), True)])
    newest_first = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return (
        spark.read.schema(with_batch)
        .parquet(path)
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .select(*[f.name for f in schema.fields])
    )
