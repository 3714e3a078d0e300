"""Quality rules: fixed limits, then outliers among documents of the same language and source.

Each document gets counts of its words, symbols and repetitions. Transformed to
a short vector, they are compared with a robust mean and covariance of the
document's group, from the half of the group that lies closest together
(minimum covariance determinant). A document whose Mahalanobis distance is over
a limit is rejected.

Null and empty texts have no words, so they fail the fixed limits. Null
languages and sources form groups like any others. A group's estimates are drawn
towards those of all documents, the more so the smaller it is.
"""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.rows import packed, unpacked
from martlet.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Documents that the estimates of all count for beside a group's own closest half.
PRIOR = 200
#: Steps that move the estimates to the closest half; they settle after two or three.
STEPS = 3
#: Squared distances over this are outliers: ten standard deviations, as text statistics have heavy tails.
MAX_DISTANCE2 = 100.0
#: Variance of a normal vector in four dimensions over the variance within its closest half.
HALF_SCALE = 2.14
#: Added to each variance: differences below 0.05 in any feature are never an anomaly.
NOISE = 0.05**2

FEATURES = ("length", "word_length", "symbols", "repeats")


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all long.

    n_dup_lines counts lines with a word that equal an earlier one. n_repeat_words
    counts words in any three words that the text has twice or more.
    """
    rows = packed(documents, text=F.coalesce(F.col(text), F.lit("")))
    rows = rows.withColumn("words", words_of(F.col("text")))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    triple = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    n_triples = F.greatest(F.size("words") - 2, F.lit(0))
    rows = rows.withColumn("triples", F.slice(F.transform("words", triple), F.lit(1), n_triples))
    # Only texts with a repeated triple need them in order.
    placed = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("triples")) < F.size("triples"), placed))
    same = lambda x, i: F.coalesce(F.get("placed", i)["hash"] == x["hash"], F.lit(False))
    again = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return unpacked(
        rows,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=(F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"),
    )


def failed_limits() -> Column:
    few = F.col("n_words") < MIN_WORDS
    return few | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _features() -> dict[str, Column]:
    """Transformed so that ordinary documents are spread about evenly around their mean."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {
        "length": F.log1p("n_words") / 4,
        "word_length": F.log1p(per_word("word_chars")),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))) * 2,
        "repeats": per_word("n_repeat_words") + F.log1p(per_word("n_dup_lines")),
    }


def _estimates(rows: DataFrame, *by: str) -> DataFrame:
    """The number of rows, the mean and the covariance, scaled to that of all rows if these are the closest half."""
    mean = {f"mean_{x}": F.avg(x) for x in FEATURES}
    cross = {f"c_{i}_{j}": F.covar_pop(FEATURES[i], FEATURES[j]) * HALF_SCALE for i in range(4) for j in range(i + 1)}
    return rows.groupBy(*by).agg(F.count("*").alias("n"), *[c.alias(k) for k, c in (mean | cross).items()])


def _factored(estimates: DataFrame) -> DataFrame:
    """Adds the lower triangle of the covariance's Cholesky factor."""
    for i in range(4):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - reduce(add, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.lit(0.0))
            factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + NOISE) if i == j else rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", factor)
    return estimates


def _distance2(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    for i, x in enumerate(FEATURES):
        known = reduce(add, [F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)], F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", (F.col(x) - F.col(f"mean_{x}") - known) / F.col(f"l_{i}_{i}"))
    return rows.withColumn("distance2", reduce(add, [F.col(f"z_{i}") ** 2 for i in range(4)]))


def _stored(rows: DataFrame) -> DataFrame:
    """Figures of the groups as a table. Spark knows its size and, while that is small, needn't shuffle the documents to join it."""
    path = fresh_dir(rows.sparkSession, "estimates")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """rows: a column group and the features. Per group the estimates from the half with the smaller determinant.

    The search for the closest half starts twice from the group's medians: with
    distances as they are, and with each feature divided by its own spread.
    """
    quartiles = _stored(rows.groupBy("group").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{x}") for x in FEATURES]))
    starts = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    spread = lambda x: F.when(F.col("start") == 0, 1.0).otherwise(F.col(f"q_{x}")[2] - F.col(f"q_{x}")[0] + NOISE**0.5)
    near = starts.join(quartiles, "group").withColumn("distance2", reduce(add, [((F.col(x) - F.col(f"q_{x}")[1]) / spread(x)) ** 2 for x in FEATURES]))
    for step in range(STEPS):
        half = _stored(near.groupBy("group", "start").agg(F.percentile_approx("distance2", 0.5, 1000).alias("limit")))
        close = near.select("group", "start", *FEATURES, "distance2").join(half, ["group", "start"]).where("distance2 <= limit")
        estimates = _stored(_factored(_estimates(close, "group", "start")))
        if step < STEPS - 1:
            near = _distance2(starts.join(estimates, ["group", "start"]))
    determinant = reduce(mul, [F.col(f"l_{i}_{i}") for i in range(4)])
    best = F.min_by(F.struct("n", *[c for c in estimates.columns if c.startswith(("mean_", "c_"))]), F.struct(determinant, "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def shrunk(own: DataFrame, everyone: DataFrame) -> DataFrame:
    """The groups' estimates, drawn towards those of all documents as if these were PRIOR documents more."""
    figures = [c for c in own.columns if c.startswith(("mean_", "c_"))]
    both = own.withColumn("all", F.lit("")).join(everyone.select(F.col("group").alias("all"), *[F.col(c).alias(f"all_{c}") for c in figures]), "all")
    return both.select("group", *[((F.col("n") * F.col(c) + PRIOR * F.col(f"all_{c}")) / (F.col("n") + PRIOR)).alias(c) for c in figures])


def judge(documents: DataFrame, text: str = "text", group: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The documents without their text, with the statistics, base_failed, distance2 and kept.

    All but the texts is stored in the session's shared folder, because the
    estimates pass over it several times. distance2 is null where base_failed.
    """
    spark = documents.sparkSession
    counted = with_statistics(documents, text)
    own = F.to_json(F.array(*[F.coalesce(F.col(g).cast("string"), F.lit("")) for g in group]))
    path = fresh_dir(spark, "statistics")
    packed(counted.drop(text), base_failed=failed_limits(), own=own, **_features()).write.parquet(path)
    rows = spark.read.parquet(path)

    sound = rows.where("not base_failed")
    estimates = _stored(robust_estimates(sound.select(F.col("own").alias("group"), *FEATURES).union(sound.select(F.lit(""), *FEATURES))))
    groups = _stored(_factored(shrunk(estimates.where("group <> ''"), estimates.where("group = ''"))))
    judged = _distance2(rows.join(groups.withColumnRenamed("group", "own"), "own", "left"))
    distance2 = F.when(~F.col("base_failed"), F.col("distance2"))
    kept = ~F.col("base_failed") & (F.col("distance2") <= MAX_DISTANCE2)
    return unpacked(judged, base_failed=F.col("base_failed"), distance2=distance2, kept=F.coalesce(kept, F.lit(False)))
