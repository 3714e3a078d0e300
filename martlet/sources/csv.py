r"""Headed CSV files: the interchange format of the source tables.

The options make the round trip exact: quotes are doubled inside quoted
fields, leading and trailing spaces are kept, a null is written as ``\N``
(the marker Hive and PostgreSQL use) while an empty string is a quoted empty
field, and timestamps keep their microseconds. Text that begins with a
backslash gets another one in front, so that the text ``\N`` isn't read as null. Fields may contain line
breaks, so files are read record-aware. One task then reads a whole file, so files
hold a limited number of rows each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


#: Rows of one file at most.
FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV folder at ``path``, replacing earlier output."""
    escaped = lambda c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(c)
    _map_text(df, escaped).write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).options(**CSV_OPTIONS).csv(path)


def _map_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: change(F.col(name)) for name in text})


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with an explicit schema; an unparsable row fails the read."""
    plain = lambda c: F.when(F.startswith(c, F.lit("\\\\")), F.substring(c, 2, 1 << 30)).otherwise(c)
    rows = (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )
    return _map_text(rows, plain)
