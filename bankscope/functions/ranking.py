"""Ranking within groups that may be very large.

A window partitioned by a low-cardinality key (a city, a branch) sends every
row of the key to one task. :func:`rank_desc` splits each group into value
buckets taken from approximate quantiles of the group, ranks within a bucket
and adds the number of rows in higher buckets. Equal values always share a
bucket, so ties still share a rank and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankscope.session import shared_dir


def rank_desc(df: DataFrame, group_cols: list[str], value: str, out: str,
              buckets: int = 64, nulls_first: bool = True) -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same group with a strictly greater ``value``.

    Null groups are one group. With ``nulls_first`` a null value ranks above
    every non-null value, as when sorting descending with nulls largest.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = (df.where(F.col(value).isNotNull())
              .groupBy(*[F.col(c).alias(f"_g_{c}") for c in group_cols])
              .agg(F.percentile_approx(value, probs, 1000).alias("_bounds")))
    # The bounds feed two branches (ranks within buckets and bucket counts).
    # A sketch's merge order can differ between evaluations, so the bounds are
    # checkpointed once; both branches then bucket every value identically.
    shared_dir(df.sparkSession)
    bounds = bounds.checkpoint()
    # eqNullSafe keeps the null group; the bounds table has one row per group.
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    with_b = df.join(bounds, cond, "left").drop(*[f"_g_{c}" for c in group_cols])
    v = F.col(value)
    bucket: Column = F.size(F.filter(F.coalesce(F.col("_bounds"), F.array()),
                                     lambda b: b < v))
    top = F.lit(buckets + 1)
    with_b = with_b.withColumn("_bucket", F.when(v.isNull(), top if nulls_first else F.lit(-1))
                               .otherwise(bucket)).drop("_bounds")
    order = F.col(value).desc_nulls_first() if nulls_first else F.col(value).desc_nulls_last()
    local = with_b.withColumn(
        "_local", F.rank().over(Window.partitionBy(*group_cols, "_bucket").orderBy(order)))
    counts = with_b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    above = counts.withColumn(
        "_above", F.coalesce(F.sum("_n").over(
            Window.partitionBy(*group_cols).orderBy(F.col("_bucket").desc())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    cond2 = [local[c].eqNullSafe(above[c]) for c in group_cols] + \
        [local["_bucket"] == above["_bucket"]]
    return (local.join(above, cond2, "inner")
            .select(local["*"], above["_above"])
            .withColumn(out, (F.col("_local") + F.col("_above")).cast("int"))
            .drop("_local", "_above", "_bucket"))
