"""By how many percent the star layout beats the snowflake, with margins of chance.

The runs of the log are drawn again, with replacement, many times over. A run's
number of appearances in a repetition is a Poisson number that depends only on the
run and the repetition, so each task weighs its own rows, whatever runs others hold,
and a rerun gives the same figures. Repetition 0 is the log itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.draw import draw, poisson
from martlet.operators.timings import TIME_SUM
from martlet.plans.layout import SNOWFLAKE, STAR

#: The limits then stray by less than a tenth of their distance, by six standard deviations.
REPETITIONS = 2000
#: With fewer runs, drawing them again says little about chance.
MIN_RUNS = 100


def run_totals(timings: DataFrame) -> DataFrame:
    """Per report and run: the sum and number of its times on either layout, for reports timed on both.

    Each measurement_id counts once, if its time is finite and not negative.
    """
    sound = (F.col("elapsed_ms") >= 0) & (F.col("elapsed_ms") < float("inf"))
    times = timings.where(sound & F.col("variant").isin(STAR, SNOWFLAKE)).dropDuplicates(["measurement_id"])
    totals = times.groupBy("query_name", "run_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("variant") == v, F.col("elapsed_ms").cast(TIME_SUM))), F.lit(0)).alias(f"{v}_sum") for v in (STAR, SNOWFLAKE)],
        *[F.count_if(F.col("variant") == v).alias(f"{v}_n") for v in (STAR, SNOWFLAKE)],
    )
    both = totals.groupBy("query_name").agg(F.sum(f"{STAR}_n").alias("a"), F.sum(f"{SNOWFLAKE}_n").alias("b")).where("a > 0 and b > 0")
    return totals.join(both.select("query_name"), "query_name", "left_semi")


def advantage_interval(timings: DataFrame, repetitions: int = REPETITIONS, seed: int = 0) -> DataFrame:
    """One row each for mean and median report time: the runs, the improvement and its 95% limits."""
    totals = run_totals(timings)
    # The log's totals are small, but their repetitions are not: deal them to all tasks.
    tasks = int(timings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = totals.repartition(tasks, "run_id", "query_name").withColumn("repetition", F.explode(F.sequence(F.lit(0), F.lit(repetitions))))
    times = F.when(F.col("repetition") == 0, 1).otherwise(poisson(draw(seed, "run", F.struct("run_id", "repetition"))))
    drawn = repeated.withColumn("times", times).where("times > 0")

    def time(variant: str) -> Column:
        total = F.sum(F.col(f"{variant}_sum") * F.col("times")).cast("double")
        return F.try_divide(total, F.sum(F.col(f"{variant}_n") * F.col("times")))

    reports = drawn.groupBy("repetition", "query_name").agg(time(STAR).alias(STAR), time(SNOWFLAKE).alias(SNOWFLAKE))

    def improvement(statistic) -> Column:
        return (F.try_divide(statistic(SNOWFLAKE), statistic(STAR)) - 1) * 100

    # A report that a repetition times on one layout only is left out of it.
    figures = reports.where(F.col(STAR).isNotNull() & F.col(SNOWFLAKE).isNotNull()).groupBy("repetition")
    figures = figures.agg(improvement(F.avg).alias("mean"), improvement(F.median).alias("median"))

    def row(statistic: str) -> Column:
        limits = F.percentile(F.when(F.col("repetition") > 0, F.col(statistic)), [0.025, 0.975])
        own = F.max(F.when(F.col("repetition") == 0, F.col(statistic)))
        return F.struct(F.lit(statistic).alias("statistic"), own.alias("improvement_pct"), limits.alias("limits"))

    rows = figures.agg(F.array(row("mean"), row("median")).alias("rows")).select(F.inline("rows"))
    rows = rows.withColumn("runs", totals.agg(F.count_distinct("run_id")).scalar())
    low, high = (F.when(F.col("runs") >= MIN_RUNS, F.col("limits")[i]) for i in (0, 1))
    return rows.select("statistic", "runs", "improvement_pct", low.alias("low_pct"), high.alias("high_pct"))


# All columns but the limits, which are random.
ADVANTAGE_SQL = """
WITH m AS (
  SELECT DISTINCT measurement_id, run_id, query_name, variant, elapsed_ms FROM query_timings
  WHERE elapsed_ms >= 0 AND isfinite(elapsed_ms) AND variant IN ('star', 'snowflake')
), both_layouts AS (
  SELECT query_name FROM m GROUP BY query_name HAVING COUNT(DISTINCT variant) = 2
), r AS (
  SELECT query_name, AVG(elapsed_ms) FILTER (WHERE variant = 'star') AS star, AVG(elapsed_ms) FILTER (WHERE variant = 'snowflake') AS snowflake
  FROM m SEMI JOIN both_layouts USING (query_name) GROUP BY query_name
), n AS (SELECT COUNT(DISTINCT run_id) AS runs FROM m SEMI JOIN both_layouts USING (query_name))
SELECT 'mean' AS statistic, (SELECT runs FROM n) AS runs, (AVG(snowflake) / NULLIF(AVG(star), 0) - 1) * 100 AS improvement_pct FROM r
UNION ALL
SELECT 'median', (SELECT runs FROM n), (MEDIAN(snowflake) / NULLIF(MEDIAN(star), 0) - 1) * 100 FROM r
"""
