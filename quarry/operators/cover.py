"""Forest cover survey records: raw comma-separated lines -> labelled points.

A good line has 55 numeric fields: 10 measurements, a 4-field wilderness
indicator block, a 40-field soil indicator block and the cover class 1-7.
Each indicator block collapses to the position of its first 1, giving two
categorical features with 4 and 40 values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import all_numbers, doubles_at, is_number, once, split_fields
from quarry.functions.hashing import cut_by_weights, keyed_uniform

WIDTH = 55
N_MEASUREMENTS = 10
WILDERNESS = (10, 14)  # zero-based, end exclusive
SOIL = (14, 54)
LABEL_FIELD = 54
N_CLASSES = 7
# Categorical feature positions in the 12-wide vector, with their arities.
CATEGORICAL = {10: 4, 11: 40}
SPLIT_NAMES = ["train", "validation", "test"]
SPLIT_WEIGHTS = [0.8, 0.1, 0.1]
SPLIT_SEED = 42


def line_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each line split on commas, trailing empty fields dropped."""
    return lines.select(*keep, split_fields(line_col).alias("fields")).select(
        *keep, F.size("fields").cast("int").alias("n_fields"), "fields"
    )


def _is_one(x: Column) -> Column:
    # The cheap cast comes first; the exact number test runs only on a 1.
    return F.coalesce(F.trim(x).try_cast("double") == F.lit(1.0), F.lit(False)) & is_number(x)


def collapse_one_hot(fields: Column, start: int, end: int) -> Column:
    """Zero-based position of the first field equal to 1 in [start, end), or -1.

    Written as one CASE over the block's positions, so it compiles into the
    generated code of its stage."""
    expr = F.when(_is_one(F.get(fields, start)), F.lit(0))
    for pos in range(start + 1, end):
        expr = expr.when(_is_one(F.get(fields, pos)), F.lit(pos - start))
    return expr.otherwise(F.lit(-1)).cast("int")


def collapsed_categories(lines: DataFrame) -> DataFrame:
    """(line_id, wilderness, soil) for every line with exactly 55 fields."""
    split = once(lines, _f=split_fields("line"))
    return split.where(F.size("_f") == WIDTH).select(
        "line_id",
        collapse_one_hot(F.col("_f"), *WILDERNESS).alias("wilderness"),
        collapse_one_hot(F.col("_f"), *SOIL).alias("soil"),
    )


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All input columns plus ``reason`` (null for a good line), ``label``
    (class minus 1) and ``features`` (10 measurements, wilderness, soil).

    Reasons, first that applies: 'width', 'number', 'category' (no 1 in a
    block), 'label' (class not an integer from 1 to 7).
    """
    f = F.col("_f")
    cls_value = F.trim(F.get(f, LABEL_FIELD)).try_cast("double")
    reason = (
        F.when(F.size(f) != WIDTH, F.lit("width"))
        .when(~all_numbers(f, WIDTH), F.lit("number"))
        .when((F.col("_wild") < 0) | (F.col("_soil") < 0), F.lit("category"))
        .when(~((cls_value == F.floor(cls_value)) & cls_value.between(1, N_CLASSES)), F.lit("label"))
    )
    features = F.concat(
        doubles_at(f, range(N_MEASUREMENTS)), F.array(F.col("_wild").cast("double"), F.col("_soil").cast("double"))
    )
    split = once(lines, _f=split_fields(line_col))
    blocks = once(
        split,
        _wild=F.when(F.size(f) == WIDTH, collapse_one_hot(f, *WILDERNESS)),
        _soil=F.when(F.size(f) == WIDTH, collapse_one_hot(f, *SOIL)),
    )
    good = F.col("reason").isNull()
    parsed = once(once(blocks, reason=reason), label=F.when(good, cls_value - 1), features=F.when(good, features))
    return parsed.drop("_f", "_wild", "_soil")


def labeled_features(lines: DataFrame) -> DataFrame:
    """(line_id, label, features) for every good line."""
    return classify_lines(lines).where(F.col("reason").isNull()).select("line_id", "label", "features")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(line_id, reason, line) for every line that is not good."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "reason", "line")


def keyed_split(key: Column, seed: int = SPLIT_SEED, weights: list[float] = SPLIT_WEIGHTS, names: list[str] = SPLIT_NAMES) -> Column:
    """Split part from a hash of the key: repeatable and independent of partitioning."""
    return cut_by_weights(keyed_uniform(key, seed), names, weights)


def random_split(
    points: DataFrame, seed: int | None = None, weights: list[float] = SPLIT_WEIGHTS, names: list[str] = SPLIT_NAMES
) -> DataFrame:
    """Adds ``split``, drawn independently per row with the given weights.

    The uniform number is drawn once into its own column before it is cut:
    a random expression repeated inside ``when`` branches would be drawn
    again, from a shifted sequence, for every branch a row reaches.
    """
    u = F.rand(seed) if seed is not None else F.rand()
    return points.withColumn("_u", u).withColumn("split", cut_by_weights(F.col("_u"), names, weights)).drop("_u")


def split_dataset(points: DataFrame, key: str = "line_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split`` ('train', 'validation', 'test') by key hash."""
    return points.withColumn("split", keyed_split(F.col(key), seed))


def class_balance(points: DataFrame) -> DataFrame:
    """Rows per (split, label)."""
    return points.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_lines(lines: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Line texts held by two or more rows, with the number of copies, the
    smallest line id and how many split parts the good copies fall in."""
    classified = classify_lines(lines).withColumn(
        "split", F.when(F.col("reason").isNull(), keyed_split(F.col("line_id"), seed))
    )
    return (
        classified.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("split").cast("int").alias("n_splits"),
        )
        .where(F.col("copies") >= 2)
    )


def soil_majority_accuracy(points: DataFrame, parts: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """Accuracy of predicting, per soil value, the most frequent train label.

    ``points`` carries ``split``. Soils unseen in train get the most frequent
    train label overall; ties go to the smaller label. The table of
    predictions has at most 40 rows (one per soil value) and is broadcast.
    """
    train = points.where(F.col("split") == "train").select("label", F.col("features")[11].alias("soil"))
    per_soil = train.groupBy("soil", "label").agg(F.count(F.lit(1)).alias("n"))
    best = per_soil.groupBy("soil").agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("predicted"))
    fallback = (
        train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("fallback"))
        .first()["fallback"]
    )
    scored = (
        points.where(F.col("split").isin(*parts))
        .select("split", "label", F.col("features")[11].alias("soil"))
        .join(F.broadcast(best), "soil", "left")
        .withColumn("prediction", F.coalesce(F.col("predicted"), F.lit(fallback).cast("double")))
    )
    counts = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    all_parts = points.sparkSession.createDataFrame([(p,) for p in parts], "split STRING")
    return all_parts.join(counts, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"),
    )
