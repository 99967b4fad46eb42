"""How far each group's values of a feature lie from those of all other groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import written


def feature_drift(rows: DataFrame, group: str, n_features: int) -> DataFrame:
    """One row (group, ``feature_idx``, ``rows``, ``drift``) for each group and
    feature of ``rows`` (group, ``features``, an array of doubles).

    Drift is the largest difference, over all values v, between the share of the
    group's rows that are at most v and the same share of all other groups' rows
    together; null without other groups. Between two of its own values a group's
    share stands still while the others' rises, so only each own value and the
    moment just before it need a look.

    Equal values are counted before they are shuffled. The distinct ones are then
    sorted into ranges, and running counts are taken within each range on top of
    the sums of the ranges before it; so no task holds a whole feature.
    """
    values = rows.select(F.col(group).alias("of"), F.posexplode(F.slice("features", 1, n_features)).alias("feature_idx", "value"))
    counts = values.groupBy("of", "feature_idx", "value").agg(F.count("*").alias("n"))
    ranged = written(counts.repartitionByRange("feature_idx", "value").withColumn("range", F.spark_partition_id()), "value-counts")

    sums = ranged.groupBy("feature_idx", "range", "of").agg(F.sum("n").alias("n"))
    feature, own = Window.partitionBy("feature_idx"), Window.partitionBy("feature_idx", "of")
    earlier = (Window.unboundedPreceding, -1)
    sums = written(
        sums.select(
            "feature_idx",
            "range",
            "of",
            F.sum("n").over(own).alias("rows"),
            F.sum("n").over(feature).alias("all_rows"),
            F.coalesce(F.sum("n").over(own.orderBy("range").rangeBetween(*earlier)), F.lit(0)).alias("own_before"),
            F.coalesce(F.sum("n").over(feature.orderBy("range").rangeBetween(*earlier)), F.lit(0)).alias("all_before"),
        ),
        "range-sums",
    )
    here = Window.partitionBy("feature_idx", "range")
    running = ranged.select(
        "*",
        F.sum("n").over(here.orderBy("value")).alias("all_to"),
        F.sum("n").over(Window.partitionBy("feature_idx", "range", "value")).alias("all_at"),
        F.sum("n").over(Window.partitionBy("feature_idx", "range", "of").orderBy("value")).alias("own_to"),
    )
    own_to, all_to = F.col("own_before") + F.col("own_to"), F.col("all_before") + F.col("all_to")
    others = F.col("all_rows") - F.col("rows")

    def apart(own_count, all_count):
        return F.abs(own_count / F.col("rows") - F.try_divide(all_count - own_count, others))

    apart_here = F.greatest(apart(own_to, all_to), apart(own_to - F.col("n"), all_to - F.col("all_at")))
    return (
        running.join(sums, ["feature_idx", "range", "of"])
        .groupBy(F.col("of").alias(group), F.col("feature_idx").cast("int").alias("feature_idx"))
        .agg(F.max("rows").alias("rows"), F.max(apart_here).alias("drift"))
    )
