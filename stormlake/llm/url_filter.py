"""Judge URLs before anything is fetched or parsed: host rules first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.  Only Spark expressions and
Spark's own learning library are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

ALLOW, BLOCK = "allow", "block"
NGRAMS = (3, 4)
FEATURES = 1 << 16
#: Labelled URLs that the classifier is fitted on at most, chosen by hash.
SAMPLE_URLS = 20_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, from a path prefix on: ``net/`` or ``a.org/fr/``."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_address(url), r"^([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_address(url), r"^[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _ngrams(text: Column, n: int, mark: str) -> Column:
    """The text's n-grams, marked so that those of host and path differ."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))


def _features(urls: DataFrame) -> DataFrame:
    """Adds ``_features``; needs ``host`` and ``path``."""
    path = F.regexp_replace("path", "[0-9]+", "0")
    grams = F.concat(*(_ngrams(text, n, mark) for text, mark in ((F.col("host"), "h "), (path, "p ")) for n in NGRAMS))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_ngrams", outputCol="_features") \
        .transform(urls.withColumn("_ngrams", grams)).drop("_ngrams")


def train(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked",
          sample: int = SAMPLE_URLS) -> LogisticRegressionModel | None:
    """Fit the classifier to URLs with a boolean ``blocked``; None unless both labels occur.

    Rows with a null URL or label are ignored, and repeated rows count once.
    """
    rows = labelled.select(F.col(url_col).cast("string").alias("url"), F.col(blocked_col).cast("double").alias("label")) \
        .where("url is not null and label is not null").distinct().orderBy(F.xxhash64("url"), "url", "label").limit(sample)
    rows = _features(rows.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(featuresCol="_features", labelCol="label", regParam=1e-3, maxIter=30).fit(rows)
    finally:
        rows.unpersist()


def judge(pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel | None,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: the id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    Of the rules that fit, the longest decides, and ``rule`` names it.  Without
    one, the verdict is the classifier's: block from an estimated chance
    (``block_score``) of one half.  A URL that is null or has no ``://`` has an
    empty host and path and is allowed, as is every undecided URL without a model.
    """
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.pattern)):
        rule = F.when(r.fits(F.col("host"), F.col("path")), r.pattern).otherwise(rule)
        verdict = F.when(r.fits(F.col("host"), F.col("path")), r.verdict).otherwise(verdict)
    if model is None:
        scored = urls.withColumn("block_score", F.lit(0.0))
    else:
        output = model.setRawPredictionCol("_raw").setPredictionCol("_prediction").setProbabilityCol("_chances") \
            .transform(_features(urls))
        scored = output.withColumn("block_score", F.when(F.col("host") == "", 0.0)
                                   .otherwise(vector_to_array("_chances")[1]))
    guess = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, guess).alias("verdict"), "block_score")
