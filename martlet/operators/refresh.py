"""Carrying changes of the snowflake's hierarchies into the stored star.

The star's dimensions are stored in partitions by their direct parent: products by
subcategory, customers by city, salespeople by region. All names that a member takes
from above come through that parent. So a renamed or moved parent, at any level,
concerns whole partitions: these are built anew, and the others keep their files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.warehouse import flatten_customer, flatten_product, flatten_salesperson, region_country
from martlet.session import fresh_dir
from martlet.sources.named import replace_partitions, replace_table

#: Each star dimension's own key, its parent's key and the names it takes from above.
PARENTS = {
    "dim_product": ("product_id", "subcategory_id", ["subcategory_name", "category_name"]),
    "dim_customer": ("customer_id", "city_id", ["city_name", "region_name", "country_name"]),
    "dim_salesperson": ("salesperson_id", "region_id", ["region_name", "country_name"]),
}


@dataclass(frozen=True)
class Change:
    """A new value for one column of the member ``member_id`` of a snowflake table."""

    table: str
    member_id: int
    column: str
    value: str | int


def parent_names(snowflake: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each star dimension its parents that have all levels above them, with the names."""
    regions = region_country(snowflake["dim_region"], snowflake["dim_country"])
    return {
        "dim_product": snowflake["dim_subcategory"].join(snowflake["dim_category"], "category_id").select("subcategory_id", "subcategory_name", "category_name"),
        "dim_customer": snowflake["dim_city"].join(regions, "region_id").select("city_id", "city_name", "region_name", "country_name"),
        "dim_salesperson": regions.select("region_id", "region_name", "country_name"),
    }


def star_dimensions(snowflake: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The flat dimensions with their parent's key, by which they are stored in partitions."""
    s = snowflake
    flat = {
        "dim_product": flatten_product(s["dim_product"], s["dim_subcategory"], s["dim_category"]),
        "dim_customer": flatten_customer(s["dim_customer"], s["dim_city"], s["dim_region"], s["dim_country"]),
        "dim_salesperson": flatten_salesperson(s["dim_salesperson"], s["dim_region"], s["dim_country"]),
    }
    names = parent_names(snowflake)
    return {d: s[d].join(names[d], parent).select(*flat[d].columns, parent) for d, (_, parent, _) in PARENTS.items()}


def store_star_dimensions(snowflake: dict[str, DataFrame], prefix: str) -> None:
    """Replace the tables ``<prefix>_<dimension>``."""
    for dimension, rows in star_dimensions(snowflake).items():
        parent = PARENTS[dimension][1]
        replace_table(rows.repartition(parent), f"{prefix}_{dimension}", partition_by=[parent])


def changed(table: DataFrame, changes: list[Change]) -> DataFrame:
    """``table``, keyed by its first column, with the changes made; one to a missing member does nothing."""
    for c in changes:
        new = F.when(F.col(table.columns[0]) == c.member_id, F.lit(c.value)).otherwise(F.col(c.column))
        table = table.withColumn(c.column, new.cast(table.schema[c.column].dataType))
    return table


def _differs(names: list[str]) -> Column:
    same = F.lit(True)
    for n in names:
        same = same & F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
    return ~same


def refresh_star(spark: SparkSession, snowflake_prefix: str, star_prefix: str, changes: list[Change]) -> DataFrame:
    """Apply ``changes`` to the stored snowflake and star; return each changed star value.

    The result has table_name, member_id, column_name, old_value and new_value. A
    member that the star lacks before or after has nulls on that side. The star is
    brought up to date first and the snowflake last, so a run that was cut short can
    be repeated. Only keys of changed parents, which are members of a hierarchy
    level, pass through the driver.
    """
    levels = ["dim_country", "dim_region", "dim_city", "dim_category", "dim_subcategory"]
    before = {t: spark.table(f"{snowflake_prefix}_{t}") for t in [*levels, *PARENTS]}
    by_table = {t: [c for c in changes if c.table == t] for t in levels}
    after = before | {t: changed(before[t], by_table[t]) for t in levels if by_table[t]}
    root = fresh_dir(spark, "star_changes")
    old_names, new_names = parent_names(before), parent_names(after)
    rebuilt = star_dimensions(after)

    for dimension, (key, parent, names) in PARENTS.items():
        old = old_names[dimension].withColumnsRenamed({n: f"old_{n}" for n in names})
        new = new_names[dimension].withColumnsRenamed({n: f"new_{n}" for n in names})
        affected = old.join(new, parent, "full").where(_differs(names))
        parents = [r[0] for r in affected.select(parent).distinct().collect()]
        values = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"old_{n}").alias("old_value"), F.col(f"new_{n}").alias("new_value")) for n in names])
        members = before[dimension].where(F.col(parent).isin(parents)).select(key, parent).distinct()
        report = members.join(affected, parent).select(F.lit(dimension).alias("table_name"), F.col(key).alias("member_id"), F.inline(values))
        report.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).write.mode("append").parquet(root)
        replace_partitions(rebuilt[dimension].where(F.col(parent).isin(parents)), f"{star_prefix}_{dimension}", parent, parents)
    for table, own in by_table.items():
        if own:
            replace_table(after[table], f"{snowflake_prefix}_{table}")
    return spark.read.parquet(root)
