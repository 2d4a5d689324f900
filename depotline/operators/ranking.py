"""Exact order statistics of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Per ``group`` (never NULL), for each name in ``shares`` the smallest ``value`` that this share of its values doesn't exceed.

    NULL values don't count, and a group without others has no row. Values are
    counted by their whole part first; only those that share it with a wanted one
    are sorted, so a group that holds a third of all rows is never sorted as a whole.
    """
    values = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_value"), F.floor(value).alias("_whole"))
    in_order = Window.partitionBy(*group).orderBy("_whole")
    counts = values.groupBy(*group, "_whole").count()
    upto = F.sum("count").over(in_order)
    total = F.sum("count").over(Window.partitionBy(*group))
    counts = counts.select(*group, "_whole", (upto - F.col("count")).alias("_before"), upto.alias("_upto"), total.alias("_total"))
    wanted = F.filter(
        F.array(*(F.struct(F.lit(name).alias("name"), F.ceil(F.lit(share) * F.col("_total")).alias("rank")) for name, share in shares.items())),
        lambda w: (w["rank"] > F.col("_before")) & (w["rank"] <= F.col("_upto")),
    )
    holding = counts.select(*group, "_whole", "_before", wanted.alias("_wanted")).where(F.size("_wanted") > 0)
    place = F.row_number().over(Window.partitionBy(*group, "_whole").orderBy("_value"))
    ranked = values.join(holding, [*group, "_whole"]).withColumn("_rank", F.col("_before") + place)
    hits = ranked.select(*group, "_value", "_rank", F.inline("_wanted")).where(F.col("rank") == F.col("_rank"))
    return hits.groupBy(*group).agg(*(F.max(F.when(F.col("name") == name, F.col("_value"))).alias(name) for name in shares))
