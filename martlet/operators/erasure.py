"""Erasing customers' personal data from stored warehouses.

The id and the place stay, so every sale is still credited and reports don't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import fresh_dir

ERASED_NAME = "Erased"
PERSONAL = {"customer_name": ERASED_NAME, "email": None, "phone": None, "registration_date": None}


def erase_customers(spark: SparkSession, table: str, requests: DataFrame) -> DataFrame:
    """Replace the details of the customers in ``requests`` (customer_id) within the stored table, and return it.

    The table's own files are overwritten, so none keeps the old details. The new
    rows are written beside them first: a load that fails halfway is repaired by
    running it again from that copy. Unknown ids do nothing, nor does a second run.
    """
    rows = spark.table(table)
    asked = requests.select("customer_id").distinct().withColumn("asked", F.lit(True))
    marked = rows.join(asked, "customer_id", "left")
    values = {
        c: F.when(F.col("asked"), F.lit(v).cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c, v in PERSONAL.items() if c in rows.columns
    }
    path = fresh_dir(spark, "erased")
    marked.withColumns(values).select(rows.columns).write.parquet(path)
    spark.read.parquet(path).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)
