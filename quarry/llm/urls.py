"""URL filter: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of the
host and the path, fitted to a small table of labelled URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is a host, which stands for its subdomains too, and a path prefix."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(text: Column, mark: str, sizes: tuple[int, ...]) -> Column:
    padded = F.concat(F.lit(mark + "^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(2), F.greatest(F.length(padded) - n + 1, F.lit(2)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n))))

    return F.concat(*[of_size(n) for n in sizes])


def with_url_features(df: DataFrame, url_column: str = "url", sizes: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    """Add ``host``, ``path`` and their character n-grams, ``_grams``."""
    df = df.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    return df.withColumn("_grams", F.concat(_ngrams(F.col("host"), "h", sizes), _ngrams(F.col("path"), "p", sizes)))


def fit_url_classifier(labelled: DataFrame, n_features: int = 2**15, penalty: float = 0.01) -> PipelineModel:
    """Fit on ``labelled`` (url, unwanted 0 or 1). Rows without a label are ignored."""
    stages = [
        HashingTF(inputCol="_grams", outputCol="_counts", numFeatures=n_features, binary=True),
        LogisticRegression(featuresCol="_counts", labelCol="unwanted", probabilityCol="_probability", regParam=penalty, maxIter=50),
    ]
    known = labelled.where(F.col("unwanted").isNotNull()).select("url", F.col("unwanted").cast("double"))
    return Pipeline(stages=stages).fit(with_url_features(known))


def judge_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted_score`` and ``verdict``.

    The longest fitting rule decides; without one, ``rule`` is null and the
    classifier decides. URLs that are null or lack ``://`` have an empty host
    and path and get the classifier's verdict on those. Columns with the names
    above are replaced, all others are kept.
    """
    by_length = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    added = ("host", "path", "rule", "unwanted_score", "verdict")
    rated = model.transform(with_url_features(pages.drop(*added)))

    def first_fit(field: str) -> Column:
        return F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(getattr(r, field))) for r in by_length], F.lit(None).cast("string"))

    score = vector_to_array("_probability")[1]
    return (
        rated.withColumns({"rule": first_fit("pattern"), "unwanted_score": score})
        .withColumn("verdict", F.coalesce(first_fit("verdict"), F.when(score >= threshold, "block").otherwise("allow")))
        .drop("_grams", "_counts", "_probability", "rawPrediction", "prediction")
    )
