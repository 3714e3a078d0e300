"""A warehouse layout: the tables of one schema design behind one interface.

Reports are written once against :class:`Layout`. The layout resolves each
dimension to the flat attributes a report needs: the star reads them from its
denormalized dimension tables, the snowflake joins its hierarchy. Only the
levels a report uses are joined; the snowflake never joins the country level.

Reports attach attributes with the ``with_*`` methods, which join outward from
the report's rows one table at a time. Each join then meets a single stored
table whose size Spark reads from its files, so Spark's own size check
broadcasts the small levels and the report's rows are not shuffled for them.
A hierarchy joined on its own first would be estimated (without table
statistics) at the product of its tables' sizes and planned as a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.warehouse import (
    SNOWFLAKE_TABLES,
    STAR_TABLES,
    snowflake_tables,
    star_tables,
)

STAR = "star"
SNOWFLAKE = "snowflake"
VARIANTS = (STAR, SNOWFLAKE)


def _join_level(df: DataFrame, level: DataFrame, key: str, repeats: str | None) -> DataFrame:
    """``df`` joined to ``level`` on ``key``; column ``repeats`` of ``df`` turns true where the key repeats in ``level``."""
    if repeats is None:
        return df.join(level, key)
    marked = level.withColumn("key_repeats", F.count(F.lit(1)).over(Window.partitionBy(key)) > 1)
    return df.join(marked, key).withColumn(repeats, F.col(repeats) | F.col("key_repeats")).drop("key_repeats")


@dataclass(frozen=True)
class Layout:
    kind: str
    tables: dict[str, DataFrame]
    #: The hierarchy below a star that isn't stored. Reports join outward through
    #: it, down to the countries that the star's dimensions need.
    levels: dict[str, DataFrame] | None = None

    @classmethod
    def from_sources(cls, kind: str, sources: dict[str, DataFrame]) -> Layout:
        """A layout defined over the source tables without storing it."""
        if kind == STAR:
            return cls(STAR, star_tables(sources), snowflake_tables(sources))
        if kind == SNOWFLAKE:
            return cls(SNOWFLAKE, snowflake_tables(sources))
        raise ValueError(f"unknown layout {kind!r}")

    @classmethod
    def stored(cls, spark: SparkSession, root: str, kind: str) -> Layout:
        """A layout whose tables were written under ``root/<table>``."""
        names = STAR_TABLES if kind == STAR else SNOWFLAKE_TABLES
        return cls(kind, {name: spark.read.parquet(f"{root}/{name}") for name in names})

    def facts(self) -> DataFrame:
        return self.tables["sales_facts"]

    def calendar(self) -> DataFrame:
        return self.tables["dim_time"]

    def _region_names(self, df: DataFrame, repeats: str | None = None) -> DataFrame:
        """``df`` (with region_id) plus region_name."""
        if self.levels is None:
            regions = self.tables["dim_region"].select("region_id", "region_name")
            return _join_level(df, regions, "region_id", repeats)
        regions = self.levels["dim_region"].select("region_id", "region_name", "country_id")
        countries = self.levels["dim_country"].select("country_id")
        located = _join_level(df, regions, "region_id", repeats)
        return _join_level(located, countries, "country_id", repeats).drop("country_id")

    def with_customer_region(self, df: DataFrame, repeats: str | None = None) -> DataFrame:
        """``df`` (with customer_id) plus region_name, the customer's region.

        ``repeats`` names a new column that tells whether a row may have been
        multiplied, because an id on the way to the region repeats in its table.
        """
        if repeats is not None:
            df = df.withColumn(repeats, F.lit(False))
        if self.kind == STAR and self.levels is None:
            customers = self.tables["dim_customer"].select("customer_id", "region_name")
            return _join_level(df, customers, "customer_id", repeats)
        tables = self.levels or self.tables
        customers = tables["dim_customer"].select("customer_id", "city_id")
        cities = tables["dim_city"].select("city_id", "region_id")
        placed = _join_level(_join_level(df, customers, "customer_id", repeats), cities, "city_id", repeats)
        return self._region_names(placed, repeats).drop("city_id", "region_id")

    def with_product_category(self, df: DataFrame) -> DataFrame:
        """``df`` (with product_id) plus product_name and category_name."""
        if self.kind == STAR and self.levels is None:
            return df.join(
                self.tables["dim_product"].select("product_id", "product_name", "category_name"), "product_id"
            )
        tables = self.levels or self.tables
        return (
            df.join(tables["dim_product"].select("product_id", "product_name", "subcategory_id"), "product_id")
            .join(tables["dim_subcategory"].select("subcategory_id", "category_id"), "subcategory_id")
            .join(tables["dim_category"].select("category_id", "category_name"), "category_id")
            .drop("subcategory_id", "category_id")
        )

    def with_salesperson_region(self, df: DataFrame) -> DataFrame:
        """``df`` (with salesperson_id) plus salesperson_name and the salesperson's own region_name."""
        if self.kind == STAR and self.levels is None:
            return df.join(
                self.tables["dim_salesperson"].select("salesperson_id", "salesperson_name", "region_name"),
                "salesperson_id",
            )
        tables = self.levels or self.tables
        people = tables["dim_salesperson"].select("salesperson_id", "salesperson_name", "region_id")
        return self._region_names(df.join(people, "salesperson_id")).drop("region_id")

    def customer_regions(self) -> DataFrame:
        """(customer_id, region_name): the customer's region."""
        if self.kind == STAR:
            return self.tables["dim_customer"].select("customer_id", "region_name")
        cities = self.tables["dim_city"].select("city_id", "region_id")
        regions = self.tables["dim_region"].select("region_id", "region_name")
        return (
            self.tables["dim_customer"]
            .select("customer_id", "city_id")
            .join(cities.join(regions, "region_id"), "city_id")
            .select("customer_id", "region_name")
        )
