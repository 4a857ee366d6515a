"""Allow or block URLs: rules for hosts and paths, and boosted trees for URLs that no rule fits.

Everything runs as DataFrame expressions and MLlib stages.  The trees learn from URLs that
people labelled, or else from those that rules label, on lexical features only: lengths, depth,
digits, entropy, parameters, and how often URLs with the same host suffix or the same words are
blocked.  In the training, these shares leave out the URLs of the same fold of hosts, so that no
URL's own label is part of them.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.text import read_table
from routewise.plans.url_labels import label_urls
from routewise.session import job_dir

ALLOW, BLOCK = "allow", "block"
# Host and path prefix, and the verdict for the host with its subdomains below that path.
RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]
# Labelled URLs that the trees learn from, at most, chosen by a hash.
TRAINING_URLS = 20_000
FOLDS = 5
TREES = 12
DEPTH = 4
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = [
    "url_length",
    "host_length",
    "host_labels",
    "path_depth",
    "digit_share",
    "entropy",
    "parameters",
    "hyphens",
    "has_fragment",
    "suffix_blocked",
    "words_blocked",
    "best_word_blocked",
    "worst_word_blocked",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and what follows it up to a query or fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    options = []
    for rule, _ in longest_first:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        options.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*options) if options else F.lit(None).cast("string")


def tokens(url: Column, host: Column) -> Column:
    """The last two labels of a host after a dot, and the different words of the URL."""
    words = F.split(F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER), r"[\x00-\x60\x7B-\x7F]+")
    return F.array_union(F.array(F.concat(F.lit("."), F.substring_index(host, ".", -2))), F.array_remove(words, ""))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features of a URL's characters; zeros for a null URL."""
    text = F.coalesce(url, F.lit(""))
    size = F.length(text)
    counts = [size - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in "0123456789" + LOWER + "/.-_?=&%"]
    share = [c / F.greatest(size, F.lit(1)) for c in counts]
    entropy = sum((F.when(s > 0, -s * F.log2(s)).otherwise(0.0) for s in share), F.lit(0.0))

    def number_of(column: Column, characters: str) -> Column:
        return F.length(column) - F.length(F.translate(column, characters, ""))

    return {
        "url_length": size.cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": number_of(host, ".").cast("double"),
        "path_depth": number_of(path, "/").cast("double"),
        "digit_share": number_of(text, "0123456789") / F.greatest(size, F.lit(1)),
        "entropy": entropy,
        "parameters": number_of(text, "=").cast("double"),
        "hyphens": number_of(host, "-").cast("double"),
        "has_fragment": (F.instr(text, "#") > 0).cast("double"),
    }


def _parsed(urls: DataFrame, folder: str) -> DataFrame:
    """``urls`` with ``row``, ``host``, ``path`` and lexical features, written to ``folder``."""
    host, path = host_and_path(F.col("url"))
    parsed = urls.withColumns({"row": F.monotonically_increasing_id(), "host": host, "path": path})
    parsed.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path"))).write.parquet(folder)
    return urls.sparkSession.read.parquet(folder)


def _with_shares(parsed: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Adds how often URLs with the same host suffix and with the same words are blocked.

    ``counts`` has ``labelled`` and ``blocked`` URLs by ``keys``, a token among them.  Shares of
    rare tokens are moved towards one half, which is also what unknown ones get.
    """
    token = F.explode(tokens(F.col("url"), F.col("host"))).alias("token")
    others = [k for k in keys if k != "token"]
    joined = parsed.select("row", *others, token).join(counts, keys, "left")
    share = (F.coalesce("blocked", F.lit(0)) + 2) / (F.coalesce("labelled", F.lit(0)) + 4)
    suffix = F.col("token").startswith(".")
    shares = joined.groupBy("row").agg(
        F.max(F.when(suffix, share)).alias("suffix_blocked"),
        F.coalesce(F.avg(F.when(~suffix, share)), F.lit(0.5)).alias("words_blocked"),
        F.coalesce(F.min(F.when(~suffix, share)), F.lit(0.5)).alias("best_word_blocked"),
        F.coalesce(F.max(F.when(~suffix, share)), F.lit(0.5)).alias("worst_word_blocked"),
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(parsed.join(shares, "row"))


def block_scores(parsed: DataFrame, labels: DataFrame, folder: str, training_urls: int = TRAINING_URLS) -> DataFrame:
    """Adds ``block_score``, the trees' chance that people would block the URL.

    ``labels`` has ``url`` and ``label`` (1: block).  Without labels, or with all alike, the score is 0.
    """
    spark = parsed.sparkSession
    chosen = labels.where("url IS NOT NULL AND label IS NOT NULL").select("url", F.col("label").cast("int"))
    sample = _parsed(chosen.orderBy(F.xxhash64("url"), "url").limit(training_urls), f"{folder}/labelled")
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(FOLDS)))
    if sample.select("label").distinct().count() < 2:
        return parsed.withColumn("block_score", F.lit(0.0))
    counted = sample.select("fold", "label", F.explode(tokens(F.col("url"), F.col("host"))).alias("token"))
    by_fold = counted.groupBy("token", "fold").agg(F.count("*").alias("labelled"), F.sum("label").alias("blocked"))
    by_fold.write.parquet(f"{folder}/folds")
    by_fold = spark.read.parquet(f"{folder}/folds")
    totals = by_fold.groupBy("token").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    totals.write.parquet(f"{folder}/tokens")
    totals = spark.read.parquet(f"{folder}/tokens")
    own = by_fold.select("token", "fold", F.col("labelled").alias("own_labelled"), F.col("blocked").alias("own_blocked"))
    rest = own.join(totals, "token").select(
        "token", "fold", (F.col("labelled") - F.col("own_labelled")).alias("labelled"), (F.col("blocked") - F.col("own_blocked")).alias("blocked")
    )
    _with_shares(sample, rest, ["token", "fold"]).select("features", F.col("label").cast("double")).write.parquet(f"{folder}/training")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, cacheNodeIds=False).fit(spark.read.parquet(f"{folder}/training"))
    return trees.transform(_with_shares(parsed, totals, ["token"])).withColumn("block_score", vector_to_array("probability")[1])


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    key: str = "page_id",
    rules: list[tuple[str, str]] = RULES,
    training_urls: int = TRAINING_URLS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every page.

    The longest fitting rule decides; where none fits, the trees do.  They learn from ``labels``
    (``url`` and ``label``, 1 for block), or without them from the URLs that rules decide.  A null
    URL, or one without ``://``, has an empty host and path, and is judged by the trees like
    others.  If no URL is labelled, or all are alike, pages without a rule are allowed.
    Repeated rows give repeated results, and other columns are not read.
    """
    folder = job_dir(pages.sparkSession, "url-filter")
    parsed = _parsed(pages.select(F.col(key).alias("key"), F.col(url).alias("url")), f"{folder}/pages")
    verdicts = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules], F.lit(None).cast("string"))
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", verdicts)
    if labels is None:
        labels = parsed.select("url", (F.col("ruled") == BLOCK).alias("label"))
    scored = block_scores(parsed, labels, folder, training_urls)
    return scored.select(
        F.col("key").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "block_score",
    )


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for the URL of every page, learned from people's reviews."""
    return judge_urls(read_table(spark, base_dir, "pages"), labels=label_urls(read_table(spark, base_dir, "url_reviews")))
