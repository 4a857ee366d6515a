"""Quality rules for texts: fixed limits, and outliers among the texts of a language and source.

Each text becomes a few transformed statistics.  For every language and source, the centre and
covariance of half of its texts are estimated by minimum covariance determinant, which junk
can't pull towards itself, and texts at a large Mahalanobis distance are rejected.  Texts with
equal statistics count once in the estimate, however many copies there are.  Each estimate is
blended with that of the whole language, which steadies small groups.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.text import read_table
from routewise.session import job_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = "#*$%&|<>"

# Share of a group's different rows that an estimate rests on, so that junk may make up nearly
# the other half, and refinements from each start.
CORE_SHARE = 0.5
REFINEMENTS = 3
# What the covariance of the closest half of normal rows in five dimensions has to be multiplied by.
CORE_SCALE = 1.91
# How many rows the estimate of its language counts for in each group's own.
LANGUAGE_ROWS = 50
# The chi-square value for five statistics that one normal row in ten million exceeds.
MAX_DISTANCE = 41.0
# Standard deviation that each statistic gets at least, so that one that is nearly constant in
# a group doesn't turn every small difference into an outlier.
SLACK = {"word_length": 0.08, "symbols": 0.3, "capitals": 0.3, "same_lines": 0.35, "repetition": 0.35}
STATISTICS = list(SLACK)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def text_counts(texts: DataFrame) -> DataFrame:
    """``texts`` with the columns of ``COUNTS`` and ``n_capitals`` in place of ``text``.

    Windows are compared by a 64-bit hash.  Each step is a projection of its own, as later
    steps use its arrays several times.
    """
    others = [c for c in texts.columns if c != "text"]
    text, words, lines, hashes, windows, places = map(F.col, ("text", "words", "lines", "hashes", "windows", "places"))
    split = texts.select(
        *others,
        F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    others += ["n_symbols", "n_capitals"]

    def window(first: Column, at: Column) -> Column:
        return F.xxhash64(first, F.get(words, at + 1), F.get(words, at + 2))

    counted = split.select(
        *others,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform(words, window), 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))).alias("hashes"),
    )
    others += ["n_words", "word_chars", "n_dup_lines"]
    # In order of their hashes, equal windows are neighbours.
    placed = F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at")))
    ordered = counted.select(
        *others, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(placed)).alias("windows")
    )

    def repeated(window: Column, k: Column) -> Column:
        before, after = F.get(windows, k - 1)["value"], F.get(windows, k + 1)["value"]
        return F.when(window["value"].eqNullSafe(before) | window["value"].eqNullSafe(after), window["at"])

    found = ordered.select(*others, F.sort_array(F.array_compact(F.transform(windows, repeated))).alias("places"))
    # Each repeated window adds the words up to the next one's start, its own three at most.
    added = F.transform(places, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW))))
    return found.select(*others, F.coalesce(_sum(added), F.lit(0)).cast("long").alias("n_repeat_words"))


def statistics() -> dict[str, Column]:
    """Transformed statistics of a text's counts, near normal for ordinary texts of any length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(100 * F.col("n_symbols") / words),
        "capitals": F.log1p(100 * F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))),
        "same_lines": F.log1p(F.col("n_dup_lines").cast("double")),
        "repetition": F.log1p(20 * F.col("n_repeat_words") / words),
    }


def _spread(i: int, j: int) -> str:
    return f"spread_{i}_{j}"


def _triangle(moments: DataFrame) -> DataFrame:
    """Adds the lower triangular root of the covariance (``root_i_j``), one row of it at a time."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.col(_spread(i, j))
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"root_{j}_{j}")
            moments = moments.withColumn(f"root_{i}_{j}", value)
    return moments


def _with_distance(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis ``distance`` from the estimate in the same row."""
    total = F.lit(0.0)
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"centre_{i}")
        for j in range(i):
            rest = rest - F.col(f"root_{i}_{j}") * F.col(f"step_{j}")
        rows = rows.withColumn(f"step_{i}", rest / F.col(f"root_{i}_{i}"))
        total = total + F.col(f"step_{i}") * F.col(f"step_{i}")
    return rows.withColumn("distance", total)


def _estimate(core: DataFrame) -> DataFrame:
    """Number of rows, centre, covariance and its root for the rows of each group and start."""
    found = [F.count("*").alias("rows")]
    for i, a in enumerate(STATISTICS):
        found.append(F.avg(a).alias(f"centre_{i}"))
        for j, b in enumerate(STATISTICS[: i + 1]):
            slack = SLACK[a] ** 2 if i == j else 0.0
            found.append((CORE_SCALE * F.covar_pop(a, b) + slack).alias(_spread(i, j)))
    return _triangle(core.groupBy("group", "start").agg(*found))


def robust_estimates(rows: DataFrame, work_dir: str) -> DataFrame:
    """Per ``group``: size, centre and covariance of the core with the smallest determinant found.

    Starts from the rows nearest to the medians and from those nearest to the means, and
    refines each: the core becomes the ``CORE_SHARE`` of rows nearest to the last estimate.
    ``rows`` is read several times, so it should be a written table.
    """
    spark = rows.sparkSession
    both = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    middles = rows.groupBy("group").agg(
        *[F.percentile_approx(s, 0.5, 1000).alias(f"median_{s}") for s in STATISTICS],
        *[F.avg(s).alias(f"mean_{s}") for s in STATISTICS],
    )
    middles.write.parquet(f"{work_dir}/middles")
    first = F.lit(0.0)
    for s in STATISTICS:
        middle = F.when(F.col("start") == 0, F.col(f"median_{s}")).otherwise(F.col(f"mean_{s}"))
        first = first + F.pow((F.col(s) - middle) / SLACK[s], 2)
    ranked = both.join(spark.read.parquet(f"{work_dir}/middles"), "group").withColumn("distance", first)
    for step in range(REFINEMENTS + 1):
        if step:
            ranked = _with_distance(both.join(estimates, ["group", "start"]))
        ranked = ranked.select("group", "start", "distance", *STATISTICS)
        limits = ranked.groupBy("group", "start").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        limits.write.parquet(f"{work_dir}/limit-{step}")
        core = ranked.join(spark.read.parquet(f"{work_dir}/limit-{step}"), ["group", "start"]).where("distance <= limit")
        _estimate(core).write.parquet(f"{work_dir}/estimate-{step}")
        estimates = spark.read.parquet(f"{work_dir}/estimate-{step}")
    size = F.lit(0.0)
    for i in range(len(STATISTICS)):
        size = size + F.log(F.col(f"root_{i}_{i}"))
    values = [c for c in estimates.columns if c not in ("group", "start") and not c.startswith("root")]
    best = estimates.groupBy("group").agg(F.min_by(F.struct(*values), F.struct(size, "start")).alias("best"))
    return best.select("group", "best.*")


def blended_estimates(estimates: DataFrame, languages: DataFrame) -> DataFrame:
    """Centre and covariance root per group, each blended with its language's estimate.

    ``languages`` names the ``language`` of every ``group``.  The language counts like
    ``LANGUAGE_ROWS`` more rows in the group's core, so it decides for a group of a few texts and
    hardly matters for one of thousands.
    """
    shared = estimates.select(F.col("group").alias("language"), F.struct(*[c for c in estimates.columns if c != "group"]).alias("shared"))
    joined = languages.join(estimates, "group").join(shared, "language")
    own = F.col("rows") / (F.col("rows") + LANGUAGE_ROWS)
    apart = [F.col(f"centre_{i}") - F.col(f"shared.centre_{i}") for i in range(len(STATISTICS))]
    values = {f"centre_{i}": F.col(f"shared.centre_{i}") + own * gap for i, gap in enumerate(apart)}
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            name = _spread(i, j)
            values[name] = own * F.col(name) + (1 - own) * F.col(f"shared.{name}") + own * (1 - own) * apart[i] * apart[j]
    return _triangle(joined.select("group", *[v.alias(k) for k, v in values.items()]))


def judge_quality(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source"
) -> DataFrame:
    """``key``, ``COUNTS``, ``base_failed``, ``kept`` and ``distance`` of every document.

    ``base_failed`` marks texts with few words or mostly repeated ones.  The others are kept
    unless they are outliers of their language and source.  A null text has no words and
    fails; a null language or source counts as a value of its own.  Equal rows get equal
    results, an empty table gives none, and other columns are not read.
    """
    spark = docs.sparkSession
    work_dir = job_dir(spark, "quality-rules")
    texts = docs.select(
        F.col(key).alias("key"),
        F.to_json(F.struct(F.col(language).alias("language"))).alias("language"),
        F.to_json(F.struct(F.col(language).alias("language"), F.col(source).alias("source"))).alias("group"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    counts = text_counts(texts)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts.withColumn("base_failed", failed).withColumns(statistics()).write.parquet(f"{work_dir}/counts")
    rows = spark.read.parquet(f"{work_dir}/counts")

    # Every text counts in its group and in its language; equal statistics count once in each.
    passed = rows.where(~F.col("base_failed")).select(F.explode(F.array("language", "group")).alias("group"), *STATISTICS)
    passed.distinct().write.parquet(f"{work_dir}/passed")
    estimates = robust_estimates(spark.read.parquet(f"{work_dir}/passed"), work_dir)
    languages = rows.select("language", "group").distinct()
    blended_estimates(estimates, languages).write.parquet(f"{work_dir}/estimates")
    judged = _with_distance(rows.join(spark.read.parquet(f"{work_dir}/estimates"), "group", "left"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return judged.select(F.col("key").alias(key), *COUNTS, "base_failed", kept.alias("kept"), "distance")


def quality_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, base_dir, "documents"))
