"""Network connection records: raw comma-separated lines -> labelled vectors.

A good line has 42 fields: a number, three text fields (protocol, service,
flag), 37 more numbers and a label. The numeric fields become a vector of 38
doubles. Lines that cannot become vectors are quarantined with a reason
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import all_numbers, doubles_at, once, split_fields

WIDTH = 42
N_FEATURES = 38
TEXT_FIELDS = (1, 2, 3)  # protocol, service, flag
REASON_WIDTH = "width"
REASON_NUMBER = "number"


def line_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("capture_file", "line_no")) -> DataFrame:
    """Each line split on commas, trailing empty fields dropped."""
    return lines.select(*keep, split_fields(line_col).alias("fields")).select(
        *keep, F.size("fields").cast("int").alias("n_fields"), "fields"
    )


def classify_lines(lines: DataFrame, line_col: str = "line", width: int = WIDTH) -> DataFrame:
    """All input columns plus ``reason`` (null for a good line), ``label`` and
    ``features`` (null unless good).

    The numeric fields are field 0 and fields 4 to ``width - 2``; fields 1 to
    3 are text and the last field is the label, kept exactly as written.
    The whole parse compiles into one generated stage.
    """
    positions = range(1), range(4, width - 1)
    f = F.col("_fields")
    numeric = F.concat(F.slice(f, 1, 1), F.slice(f, 5, width - 5))
    reason = (
        F.when(F.size(f) != width, F.lit(REASON_WIDTH))
        .when(~all_numbers(numeric, sum(map(len, positions))), F.lit(REASON_NUMBER))
    )
    good = F.col("reason").isNull()
    split = once(lines, _fields=split_fields(line_col))
    parsed = once(
        once(split, reason=reason),
        label=F.when(good, F.get(f, width - 1)),
        features=F.when(good, doubles_at(f, *positions)),
    )
    return parsed.drop("_fields")


def project_numeric_features(lines: DataFrame, keep: tuple[str, ...] = ("capture_file", "line_no")) -> DataFrame:
    """Good lines as (label, features): 38 doubles in field order."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*keep, "label", "features")


def encoded_features(classified: DataFrame, keep: tuple[str, ...] = ("capture_file", "line_no")) -> tuple[DataFrame, int]:
    """Good lines with the text fields added to ``features`` as indicators,
    and the width of these vectors.

    ``classified`` comes from ``classify_lines``. Each text that a field has in
    any good line gets one position, 1.0 in the rows that have it. The texts are
    gathered first; they are as many as the positions they add to every vector.
    """
    texts = {f"_text{i}": F.split_part("line", F.lit(","), F.lit(i + 1)) for i in TEXT_FIELDS}
    good = classified.where(F.col("reason").isNull()).select(*keep, "label", "features", *[c.alias(n) for n, c in texts.items()])
    found = good.agg(*[F.collect_set(name).alias(name) for name in texts]).first()
    indicators = [(F.col(name) == F.lit(value)).cast("double") for name in texts for value in sorted(found[name])]
    encoded = F.concat("features", F.array(*indicators).cast("array<double>"))
    return good.select(*keep, "label", encoded.alias("features")), N_FEATURES + len(indicators)


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("capture_file", "line_no")) -> DataFrame:
    """Lines that are not good, with reason 'width' or 'number' and the raw line."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(*keep, "reason", "line")


def label_counts(features: DataFrame) -> DataFrame:
    """Good records per label, labels compared as exact text."""
    return features.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_records(features: DataFrame) -> DataFrame:
    """(label, features) pairs occurring in two or more rows, with their count."""
    return (
        features.groupBy("label", "features")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def approx_distinct_records(features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact row count and a HyperLogLog++ estimate of distinct records."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("label", "features"), rsd).cast("bigint").alias("approx_distinct"),
    )


def approx_feature_quantiles(
    features: DataFrame, n_features: int = N_FEATURES, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of every feature in one pass.

    Each feature gets a Greenwald-Khanna summary (``percentile_approx``);
    rank error is at most 1 / ``accuracy`` of the row count.
    """
    probs = F.array(*[F.lit(q) for q in quantiles])
    aggs = [F.percentile_approx(F.col("features")[i], probs, accuracy).alias(f"q{i}") for i in range(n_features)]
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("feature_idx"), *[F.col(f"q{i}")[j].alias(n) for j, n in enumerate(names)])
            for i in range(n_features)
        ]
    )
    return features.agg(*aggs).select(F.inline(rows))


def file_quality(lines: DataFrame) -> DataFrame:
    """Per capture file: lines, good lines, rejections by reason, first landing time."""
    classified = classify_lines(lines)
    return classified.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason") == REASON_WIDTH).alias("width"),
        F.count_if(F.col("reason") == REASON_NUMBER).alias("number"),
        F.min("received_at").alias("first_received"),
    )
