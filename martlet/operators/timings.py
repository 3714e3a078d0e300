"""Paired timing measurements of the two layouts.

The log holds one row per (run, report, layout) measurement. Failed
measurements have no time, and some log lines are repeated; a measurement is
identified by measurement_id. Means are computed from an exact decimal sum of
the times, so they do not depend on how the log is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.plans.layout import SNOWFLAKE, STAR

# Times are summed as decimals with this many fractional digits (nanoseconds).
TIME_SUM = "decimal(38,9)"


def clean_measurements(timings: DataFrame) -> DataFrame:
    """One row per measurement_id with a time of 0 or more; all columns unchanged."""
    return timings.where(F.col("elapsed_ms") >= 0).dropDuplicates(["measurement_id"])


def failed_measurements(timings: DataFrame) -> DataFrame:
    """Log lines with a null or negative time, set aside from the comparison."""
    return timings.where(F.col("elapsed_ms").isNull() | (F.col("elapsed_ms") < 0))


def timed_measurements(timings: DataFrame) -> DataFrame:
    """One row per measurement_id that has a time."""
    return timings.where(F.col("elapsed_ms").isNotNull()).dropDuplicates(["measurement_id"])


def _mean_ms(variant: str) -> Column:
    picked = F.when(F.col("variant") == variant, F.col("elapsed_ms").cast(TIME_SUM))
    return F.try_divide(F.sum(picked).cast("double"), F.count(picked).cast("double"))


def winner_and_speedup(ratio: Column) -> tuple[Column, Column]:
    """Star wins only when ratio > 1, so an exact tie goes to the snowflake."""
    winner = F.when(ratio > 1, F.lit(STAR)).when(ratio <= 1, F.lit(SNOWFLAKE))
    speedup = F.when(ratio > 1, ratio).when(ratio != 0, F.try_divide(F.lit(1.0), ratio))
    return winner, speedup


def compare_variants(timings: DataFrame) -> DataFrame:
    """Per report: mean star and snowflake time, their ratio, the winner and the speedup."""
    means = timings.dropDuplicates(["measurement_id"]).groupBy("query_name").agg(
        _mean_ms(STAR).alias("star_ms"), _mean_ms(SNOWFLAKE).alias("snowflake_ms")
    )
    ratio = F.try_divide(F.col("snowflake_ms"), F.col("star_ms"))
    with_ratio = means.withColumn("ratio", ratio)
    winner, speedup = winner_and_speedup(F.col("ratio"))
    return with_ratio.select(
        "query_name", "star_ms", "snowflake_ms", "ratio", winner.alias("winner"), speedup.alias("speedup")
    )


def speed_confidence(timings: DataFrame) -> DataFrame:
    """Per report, whether one layout is faster beyond noise, from the runs that timed both.

    The bounds are those of a 95% interval around the mean difference, snowflake
    minus star. A layout wins only if the interval leaves out zero.
    """
    runs = clean_measurements(timings).where(F.col("run_id").isNotNull()).groupBy("query_name", "run_id").agg(
        (_mean_ms(SNOWFLAKE) - _mean_ms(STAR)).alias("difference")
    )
    difference = F.col("difference")
    stats = runs.where(difference.isNotNull()).groupBy("query_name").agg(
        F.count("*").alias("pairs"),
        (F.sum(difference.cast(TIME_SUM)).cast("double") / F.count("*")).alias("mean_difference_ms"),
        (1.96 * F.stddev_samp(difference) / F.sqrt(F.count("*"))).alias("margin"),
    )
    low, high = F.col("mean_difference_ms") - F.col("margin"), F.col("mean_difference_ms") + F.col("margin")
    winner = F.when(low > 0, STAR).when(high < 0, SNOWFLAKE).otherwise("undecided")
    return stats.select("query_name", "pairs", "mean_difference_ms", low.alias("low_ms"), high.alias("high_ms"), winner.alias("winner"))


def summarize_variants(comparison: DataFrame) -> DataFrame:
    """One row over the per-report comparison rows that have a ratio.

    The comparison has one row per report name, so its medians are exact.
    """
    rows = comparison.where(F.col("ratio").isNotNull())

    def mean(column: str) -> Column:
        return F.try_divide(
            F.sum(F.col(column).cast(TIME_SUM)).cast("double"), F.count(column).cast("double")
        )

    return rows.agg(
        F.count(F.lit(1)).alias("queries"),
        mean("star_ms").alias("star_mean_ms"),
        mean("snowflake_ms").alias("snowflake_mean_ms"),
        F.median("star_ms").alias("star_median_ms"),
        F.median("snowflake_ms").alias("snowflake_median_ms"),
        F.count_if(F.col("ratio") > 1).alias("star_wins"),
        F.count_if(F.col("ratio") <= 1).alias("snowflake_wins"),
        mean("ratio").alias("mean_ratio"),
    ).withColumn("improvement_pct", (F.col("mean_ratio") - 1) * 100)


def timing_percentiles(timings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per (query_name, variant).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a huge
    group is summarized map-side; its rank error is at most n / ``accuracy``.
    """
    return (
        timed_measurements(timings)
        .groupBy("query_name", "variant")
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("p"),
        )
        .select(
            "query_name",
            "variant",
            "measurements",
            F.col("p")[0].alias("p50_ms"),
            F.col("p")[1].alias("p95_ms"),
        )
    )


def latency_trend(timings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (query_name, variant, week): how report times move over the life of the log.

    Weeks start on Monday. Each row has the week's clean measurements, their
    exact mean, an approximate median (a mergeable sketch per group, so one
    report that dominates the log is still summarized map-side; rank error at
    most n / ``accuracy``) and the ratio of the mean to the mean of the
    report's previous week with measurements, which is above 1 when the
    report got slower. The window for that ratio sees one row per week of one
    report and layout, so it stays small however large the log grows.
    """
    weekly = (
        clean_measurements(timings)
        .withColumn("week_start", F.date_trunc("week", "measured_at").cast("date"))
        .groupBy("query_name", "variant", "week_start")
        .agg(
            F.count(F.lit(1)).alias("measurements"),
            F.sum(F.col("elapsed_ms").cast(TIME_SUM)).alias("_sum"),
            F.percentile_approx("elapsed_ms", 0.5, accuracy).alias("median_ms_approx"),
        )
        .withColumn("mean_ms", F.col("_sum").cast("double") / F.col("measurements").cast("double"))
    )
    by_week = Window.partitionBy("query_name", "variant").orderBy("week_start")
    previous = F.lag("mean_ms").over(by_week)
    return weekly.select(
        "query_name",
        "variant",
        "week_start",
        "measurements",
        "mean_ms",
        "median_ms_approx",
        F.try_divide(F.col("mean_ms"), previous).alias("vs_previous_week"),
    )


VARIANT_COMPARISON_SQL = """
WITH m AS (
  SELECT DISTINCT measurement_id, query_name, variant, elapsed_ms
  FROM query_timings
), means AS (
  SELECT query_name,
         CAST(SUM(CAST(elapsed_ms AS DECIMAL(38,9))) FILTER (WHERE variant = 'star') AS DOUBLE)
           / NULLIF(COUNT(elapsed_ms) FILTER (WHERE variant = 'star'), 0) AS star_ms,
         CAST(SUM(CAST(elapsed_ms AS DECIMAL(38,9))) FILTER (WHERE variant = 'snowflake') AS DOUBLE)
           / NULLIF(COUNT(elapsed_ms) FILTER (WHERE variant = 'snowflake'), 0) AS snowflake_ms
  FROM m GROUP BY query_name
), r AS (
  SELECT *, CASE WHEN star_ms <> 0 THEN snowflake_ms / star_ms END AS ratio FROM means
)
SELECT query_name, star_ms, snowflake_ms, ratio,
       CASE WHEN ratio > 1 THEN 'star' WHEN ratio <= 1 THEN 'snowflake' END AS winner,
       CASE WHEN ratio > 1 THEN ratio WHEN ratio <> 0 THEN 1 / ratio END AS speedup
FROM r
"""

VARIANT_SUMMARY_SQL = (
    "WITH c AS ("
    + VARIANT_COMPARISON_SQL
    + """), k AS (SELECT * FROM c WHERE ratio IS NOT NULL)
SELECT COUNT(*) AS queries,
       CAST(SUM(CAST(star_ms AS DECIMAL(38,9))) AS DOUBLE) / NULLIF(COUNT(*), 0) AS star_mean_ms,
       CAST(SUM(CAST(snowflake_ms AS DECIMAL(38,9))) AS DOUBLE) / NULLIF(COUNT(*), 0) AS snowflake_mean_ms,
       MEDIAN(star_ms) AS star_median_ms,
       MEDIAN(snowflake_ms) AS snowflake_median_ms,
       COUNT(*) FILTER (WHERE ratio > 1) AS star_wins,
       COUNT(*) FILTER (WHERE ratio <= 1) AS snowflake_wins,
       CAST(SUM(CAST(ratio AS DECIMAL(38,9))) AS DOUBLE) / NULLIF(COUNT(*), 0) AS mean_ratio,
       (CAST(SUM(CAST(ratio AS DECIMAL(38,9))) AS DOUBLE) / NULLIF(COUNT(*), 0) - 1) * 100
         AS improvement_pct
FROM k
"""
)

LOAD_QUERY_TIMINGS_SQL = """
SELECT DISTINCT * FROM query_timings WHERE elapsed_ms IS NOT NULL AND elapsed_ms >= 0
"""

# The exact columns of the weekly trend; the approximate median is left out.
LATENCY_TREND_EXACT_SQL = """
WITH m AS (
  SELECT DISTINCT measurement_id, query_name, variant, elapsed_ms, measured_at
  FROM query_timings WHERE elapsed_ms >= 0
), w AS (
  SELECT query_name, variant, CAST(date_trunc('week', measured_at) AS DATE) AS week_start,
         COUNT(*) AS measurements,
         CAST(SUM(CAST(elapsed_ms AS DECIMAL(38,9))) AS DOUBLE) / COUNT(*) AS mean_ms
  FROM m GROUP BY ALL
)
SELECT query_name, variant, week_start, measurements, mean_ms,
       CASE WHEN lag(mean_ms) OVER (PARTITION BY query_name, variant ORDER BY week_start) <> 0
            THEN mean_ms / lag(mean_ms) OVER (PARTITION BY query_name, variant ORDER BY week_start)
       END AS vs_previous_week
FROM w
"""

SPEED_CONFIDENCE_SQL = """
WITH m AS (
  SELECT DISTINCT measurement_id, run_id, query_name, variant, elapsed_ms FROM query_timings WHERE elapsed_ms >= 0
), sides AS (
  SELECT query_name, run_id, variant, avg(elapsed_ms) AS ms FROM m GROUP BY ALL
), d AS (
  SELECT a.query_name, b.ms - a.ms AS difference
  FROM sides a JOIN sides b ON a.query_name = b.query_name AND a.run_id = b.run_id
  WHERE a.variant = 'star' AND b.variant = 'snowflake'
), s AS (
  SELECT query_name, count(*) AS pairs, avg(difference) AS mean_difference_ms,
         1.96 * stddev_samp(difference) / sqrt(count(*)) AS margin
  FROM d GROUP BY query_name
)
SELECT query_name, pairs, mean_difference_ms, mean_difference_ms - margin AS low_ms, mean_difference_ms + margin AS high_ms,
       CASE WHEN mean_difference_ms - margin > 0 THEN 'star' WHEN mean_difference_ms + margin < 0 THEN 'snowflake'
            ELSE 'undecided' END AS winner
FROM s
"""
