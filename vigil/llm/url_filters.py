"""URL filter: allow and block rules, and boosted trees for the urls that no rule covers.

The trees see lexical features of a url only.  They learn from labelled urls, such as
those that the rules decide.  Everything runs as column expressions and MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.texts import read_table

ALLOW, BLOCK = "allow", "block"

# (verdict, host and start of the path); the longest rule that fits a url decides it.
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

# The trees are fitted on at most about this many labelled urls.
FITTED_URLS = 20_000
FITTING_TASKS = 6
TREES, DEPTH = 10, 4
FEATURES = ["url_length", "path_depth", "digit_ratio", "entropy", "parameters", "suffix_urls", "suffix_blocked"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    after = F.when(F.col(url_col).contains("://"), F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    raw_host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.coalesce(F.translate(raw_host, _UPPER, _LOWER), F.lit("")),
                             "path": F.coalesce(path, F.lit(""))})


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null where none fits.

    A rule fits its host and all subdomains if the path starts with the rule's path.  Of
    rules of the same length the one listed first wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(reversed(rules), key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def with_lexical_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add length, path depth, digit ratio, character entropy, parameter count and host suffix."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    length = F.length(url)

    def count(characters: Column, character: Column) -> Column:
        return F.length(characters) - F.length(F.replace(characters, character, F.lit("")))

    share = lambda character: count(F.col("_url"), character) / F.col("url_length")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({"_url": url, "url_length": length.cast("double")}).withColumns({
        "path_depth": count(F.col("path"), F.lit("/")).cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(length - F.length(F.translate(url, "0123456789", "")), length), F.lit(0.0)),
        "entropy": F.aggregate(F.array_distinct(F.split(F.col("_url"), "")), F.lit(0.0), lambda total, c: F.when(
            (c == "") | (share(c) <= 0), total).otherwise(total - share(c) * F.log2(share(c)))),
        "parameters": F.when(query == "", 0.0).otherwise(1.0 + count(query, F.lit("&"))),
        "suffix": F.substring_index("host", ".", -1),
    }).drop("_url")


def classify_urls(urls: DataFrame, labelled: DataFrame, url_col: str = "url") -> DataFrame:
    """All rows of ``urls`` with ``blocked``: whether the boosted trees would block the url.

    Both tables need ``host`` and ``path``; ``labelled`` also a boolean ``is_blocked``.
    Added columns replace those of the same name.  Labels of one kind only give that kind
    as the answer for every url; without labels nothing is blocked.
    """
    labelled = with_lexical_features(labelled.select(url_col, "host", "path", "is_blocked"), url_col)
    suffixes = labelled.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("urls"), F.sum(F.col("is_blocked").cast("long")).alias("blocked_urls"))
    counts = suffixes.agg(F.sum("urls").alias("urls"), F.sum("blocked_urls").alias("blocked")).first()
    if not counts["urls"] or counts["blocked"] in (0, counts["urls"]):
        return urls.withColumn("blocked", F.lit(bool(counts["blocked"])))
    overall = counts["blocked"] / counts["urls"]
    statistics = suffixes.select(
        "suffix", F.log1p("urls").alias("suffix_urls"),
        ((F.col("blocked_urls") + 10 * overall) / (F.col("urls") + 10)).alias("suffix_blocked"))

    def features(rows: DataFrame) -> DataFrame:
        known = rows.join(statistics, "suffix", "left").fillna({"suffix_urls": 0.0, "suffix_blocked": overall})
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(known)

    draw = F.pmod(F.xxhash64(url_col), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < FITTED_URLS / counts["urls"])
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=TREES, maxDepth=DEPTH, seed=7,
                          checkpointInterval=-1, predictionCol="_answer")
    examples = features(sample).select("_features", F.col("is_blocked").cast("double").alias("_label"))
    fitted = trees.fit(examples.repartition(FITTING_TASKS))
    # Whole rows travel as one column, so that no name among them clashes with a feature's.
    packed = urls.select(F.struct(*urls.columns).alias("_row"), url_col, "host", "path")
    answered = fitted.transform(features(with_lexical_features(packed, url_col)))
    return answered.select(*[F.col(f"_row.`{c}`") for c in urls.columns if c != "blocked"], (F.col("_answer") == 1).alias("blocked"))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """All rows of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides; urls without one get the verdict of trees that
    learned from the urls with one.  Null and malformed urls have an empty host and path
    and are judged by the trees.  Columns of these names, and ``blocked`` (what the trees say),
    are replaced.
    """
    rule, verdict = matching_rule(rules)
    parsed = with_host_and_path(urls, url_col).withColumns({"rule": rule, "verdict": verdict})
    labelled = parsed.where("rule is not null").withColumn("is_blocked", F.col("verdict") == BLOCK)
    judged = classify_urls(parsed, labelled, url_col)
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the url of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
