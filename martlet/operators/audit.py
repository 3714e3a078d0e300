"""Integrity audits of the source tables and the layouts.

Parquet enforces no key, null or reference constraint, so each declared
constraint is checked as data. Every audit returns one row per checked column,
with a row even when the count is 0. Each check is a distributed aggregate:
keys are counted with a grouped aggregate, references with an anti-join of the
child's distinct keys, so a key shared by many child rows is reduced map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.model import FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_COLUMNS, mandatory_columns
from martlet.operators import reports
from martlet.plans.layout import SNOWFLAKE, STAR, Layout


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One-row frame: rows with a null key plus, per non-null key, its rows minus one."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(F.col("n") - 1)), F.lit(0)
        )
        .cast("bigint")
        .alias("violations")
    )


def primary_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations) for the first column of each source table."""
    return _union(
        [
            key_violations(sources[table], key).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "violations"
            )
            for table, key in PRIMARY_KEYS.items()
        ]
    )


def not_null(sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations): null count of every mandatory column that a table has.

    Generated facts have no arrival time, for example.
    """
    frames = []
    for table, df in sources.items():
        columns = [c for c in mandatory_columns(table) if c in df.columns]
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns]
        )
        frames.append(
            counts.unpivot([], columns, "column_name", "violations").select(
                F.lit(table).alias("table_name"), "column_name", "violations"
            )
        )
    return _union(frames)


def unique(sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations): surplus non-null values of declared-unique names."""
    return _union(
        [
            sources[table]
            .agg((F.count(column) - F.count_distinct(column)).cast("bigint").alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")
            for table, column in UNIQUE_COLUMNS
        ]
    )


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(key_value, fact_rows): non-null child keys with no parent row and how many rows carry each."""
    per_key = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("key_value"))
    return per_key.join(parents, "key_value", "left_anti")


def foreign_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations) for each of the ten declared references."""
    return _union(
        [
            orphan_counts(sources[child], column, sources[parent], parent_column)
            .agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "violations")
            for child, column, parent, parent_column in FOREIGN_KEYS
        ]
    )


# Fact key -> the dimension it references, by table name in the sources.
FACT_KEYS = [
    ("time_id", "time_dimension"),
    ("product_id", "products"),
    ("customer_id", "customers"),
    ("salesperson_id", "sales_people"),
]


def orphan_fact_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """(column_name, key_value, fact_rows): each fact key value no dimension row matches."""
    facts = sources["sales_facts"]
    return _union(
        [
            orphan_counts(facts, column, sources[dim], column).select(
                F.lit(column).alias("column_name"),
                F.col("key_value").cast("bigint").alias("key_value"),
                F.col("fact_rows").cast("bigint").alias("fact_rows"),
            )
            for column, dim in FACT_KEYS
        ]
    )


STAR_KEYS = [
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("dim_salesperson", "salesperson_id"),
    ("dim_time", "time_id"),
    ("sales_facts", "sale_id"),
]
STAR_REFERENCES = [
    ("product_id", "dim_product"),
    ("customer_id", "dim_customer"),
    ("salesperson_id", "dim_salesperson"),
    ("time_id", "dim_time"),
]


def star_keys(layout: Layout) -> DataFrame:
    """(table_name, column_name, check_name, violations) over the star's five tables.

    Facts whose customer, product or salesperson was lost in flattening count
    as foreign-key violations here.
    """
    tables = layout.tables
    primary = [
        key_violations(tables[table], key).select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.lit("primary_key").alias("check_name"),
            "violations",
        )
        for table, key in STAR_KEYS
    ]
    foreign = [
        orphan_counts(tables["sales_facts"], column, tables[dim], column)
        .agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("violations"))
        .select(
            F.lit("sales_facts").alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("check_name"),
            "violations",
        )
        for column, dim in STAR_REFERENCES
    ]
    return _union(primary + foreign)


def mismatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One-row frame: (left_rows, right_rows, mismatched_rows), comparing as multisets.

    A row present twice on one side needs two equal rows on the other.
    """
    sides = left.select("*", F.lit(1).alias("in_left"), F.lit(0).alias("in_right")).union(
        right.select("*", F.lit(0), F.lit(1))
    )
    rows = sides.groupBy(*left.columns).agg(F.sum("in_left").alias("in_left"), F.sum("in_right").alias("in_right"))

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return rows.agg(
        total(F.col("in_left")).alias("left_rows"),
        total(F.col("in_right")).alias("right_rows"),
        total(F.abs(F.col("in_left") - F.col("in_right"))).alias("mismatched_rows"),
    )


def reconcile_layouts(star: Layout, snowflake: Layout) -> DataFrame:
    """(query_name, star_rows, snowflake_rows, mismatched_rows) for the five reports."""
    assert star.kind == STAR and snowflake.kind == SNOWFLAKE
    return reconcile_results({name: (report(star), report(snowflake)) for name, report in reports.REPORTS.items()})


def reconcile_results(results: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(query_name, star_rows, snowflake_rows, mismatched_rows) for each report's results on the star and the snowflake."""
    return _union(
        [
            mismatched_rows(star, snowflake).select(
                F.lit(name).alias("query_name"),
                F.col("left_rows").alias("star_rows"),
                F.col("right_rows").alias("snowflake_rows"),
                "mismatched_rows",
            )
            for name, (star, snowflake) in results.items()
        ]
    )


# Reference SQL over the source tables.

AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, COUNT(*) - COUNT(DISTINCT {k}) AS violations FROM {t}"
    for t, k in PRIMARY_KEYS.items()
)

AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) - COUNT({c}) AS violations FROM {t}"
    for t in PRIMARY_KEYS
    for c in mandatory_columns(t)
)

AUDIT_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT({c}) - COUNT(DISTINCT {c}) AS violations FROM {t}"
    for t, c in UNIQUE_COLUMNS
)

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, COUNT(*) AS violations FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in FOREIGN_KEYS
)

ORPHAN_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, f.{col} AS key_value, COUNT(*) AS fact_rows FROM sales_facts f "
    f"WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{col} = f.{col}) "
    f"GROUP BY f.{col}"
    for col, dim in FACT_KEYS
)

_STAR_DIMS_SQL = """
WITH dim_product AS (
  SELECT p.product_id FROM products p
  JOIN subcategories s ON p.subcategory_id = s.subcategory_id
  JOIN categories c ON s.category_id = c.category_id
), dim_customer AS (
  SELECT cu.customer_id FROM customers cu
  JOIN cities ci ON cu.city_id = ci.city_id
  JOIN regions r ON ci.region_id = r.region_id
  JOIN countries co ON r.country_id = co.country_id
), dim_salesperson AS (
  SELECT sp.salesperson_id FROM sales_people sp
  JOIN regions r ON sp.region_id = r.region_id
  JOIN countries co ON r.country_id = co.country_id
), dim_time AS (SELECT time_id FROM time_dimension)
"""

AUDIT_STAR_KEYS_SQL = _STAR_DIMS_SQL + "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'primary_key' AS check_name, "
        f"COUNT(*) - COUNT(DISTINCT {k}) AS violations FROM {t}"
        for t, k in STAR_KEYS
    ]
    + [
        f"SELECT 'sales_facts' AS table_name, '{c}' AS column_name, 'foreign_key' AS check_name, "
        f"COUNT(*) AS violations FROM sales_facts f WHERE f.{c} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{c} = f.{c})"
        for c, d in STAR_REFERENCES
    ]
)

_REPORT_SQL_PAIRS = {
    "sales_by_region": (reports.SALES_BY_REGION_STAR_SQL, reports.SALES_BY_REGION_SNOWFLAKE_SQL),
    "top_products": (reports.TOP_PRODUCTS_SQL, reports.TOP_PRODUCTS_SQL),
    "monthly_trend": (reports.MONTHLY_TREND_2023_SQL, reports.MONTHLY_TREND_2023_SQL),
    "top_salespeople": (reports.TOP_SALESPEOPLE_STAR_SQL, reports.TOP_SALESPEOPLE_SNOWFLAKE_SQL),
    "category_region_quarter": (
        reports.CATEGORY_REGION_QUARTER_STAR_SQL,
        reports.CATEGORY_REGION_QUARTER_SNOWFLAKE_SQL,
    ),
}

LAYOUT_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS query_name,
  (SELECT COUNT(*) FROM ({star})) AS star_rows,
  (SELECT COUNT(*) FROM ({snow})) AS snowflake_rows,
  (SELECT COUNT(*) FROM (SELECT * FROM ({star}) EXCEPT ALL SELECT * FROM ({snow})))
  + (SELECT COUNT(*) FROM (SELECT * FROM ({snow}) EXCEPT ALL SELECT * FROM ({star}))) AS mismatched_rows"""
    for name, (star, snow) in _REPORT_SQL_PAIRS.items()
)
