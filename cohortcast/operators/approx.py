"""Bounded-memory estimates for dashboards over the full log.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are partial aggregates, so only sketches cross the shuffle,
never user-sized data. Hot items come from Spark's frequent-items summary
(Karp, Schenker and Papadimitriou), followed by an exact count of the few
candidates it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of distinct-count sketches: a 5 % error bound
# sits five standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of quantile summaries: 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, out_col: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group, an estimate of the distinct values of `value_col` (double)."""
    return df.groupBy(group_col).agg(
        F.approx_count_distinct(value_col, rsd).cast("double").alias(out_col))


def approx_quantiles(values: DataFrame, value_col: str, quantiles: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile: (quantile, value as double) from a rank-bounded summary."""
    est = values.agg(F.percentile_approx(value_col, quantiles, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("v").cast("array<double>").alias(value_col))
    return est.select(F.inline(pairs))


def hot_items(df: DataFrame, item_col: str, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Items holding at least `share` of all rows, with their row counts.

    The frequent-items summary keeps at most 1 / `support` candidates and
    misses no item above `support`; the candidates are then counted exactly
    in one more pass, in which every other item falls into a single group.
    Returns (item_col, count as double).
    """
    summary = df.stat.freqItems([item_col], support).collect()[0][0]
    candidates = [c for c in summary if c is not None]
    tagged = df.select(F.when(F.col(item_col).isin(candidates), F.col(item_col)).alias("item")) \
        if candidates else df.select(F.lit(None).cast("string").alias("item"))
    counts = tagged.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # At most 1 / support + 1 groups reach this window.
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total).where(F.col("item").isNotNull())
            .where(F.col("n") >= F.col("total") * F.lit(share))
            .select(F.col("item").alias(item_col), F.col("n").cast("double").alias("count")))
