"""Join helpers that keep hot keys and large sides from stalling a job.

A side is broadcast only after its row count is checked against a bound;
beyond the bound the join stays a shuffle join, where adaptive execution
splits skewed partitions (one hit song can hold a tenth or more of all
plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a pre-aggregated lookup side (a few narrow columns) that are safe
# to ship to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows.

    The check runs a bounded count (it stops after `max_rows + 1` rows), so
    it costs one small job on the lookup side only.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# Share of the big side's rows from which a key counts as hot.
HOT_KEY_SHARE = 0.001
# Salt buckets that split one hot key's rows when its lookup rows are too many to broadcast.
SALT_BUCKETS = 64


def skew_split_join(big: DataFrame, small: DataFrame, key: str | list[str], hot_share: float = HOT_KEY_SHARE,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner equi-join on `key` (a column or a list) that keeps hot keys of `big`
    out of single shuffle partitions.

    Hot values of the first key column (at least `hot_share` of `big`'s
    rows) come from one frequent-items pass over `big`; there are at most
    1 / `hot_share` of them. Their rows join the matching `small` rows by
    broadcast when those fit `max_broadcast_rows`, else by a salted join:
    each hot row goes to one of `salt_buckets` buckets and the matching
    `small` rows are copied to every bucket. All other keys join by an
    ordinary shuffle join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    support = max(hot_share, 1e-4)
    hot = [v for v in big.stat.freqItems([keys[0]], support).collect()[0][0] if v is not None]
    if not hot:
        return big.join(small, keys)
    is_hot = F.col(keys[0]).isin(hot)
    cold = big.where(~is_hot).join(small.where(~is_hot), keys)
    hot_small = small.where(is_hot)
    if fits_broadcast(hot_small, max_broadcast_rows):
        hot_rows = big.where(is_hot).join(F.broadcast(hot_small), keys)
    else:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets))
        buckets = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        hot_rows = (big.where(is_hot).withColumn("_salt", salt)
                    .join(hot_small.withColumn("_salt", buckets), keys + ["_salt"]).drop("_salt"))
    return cold.unionByName(hot_rows.select(*cold.columns))


def broadcast_when(df: DataFrame, bounded: bool) -> DataFrame:
    """Mark `df` for broadcast when the caller has proven its size bounded.

    Without a proof the join carries no hint; adaptive execution may still
    broadcast it after measuring it at runtime.
    """
    return F.broadcast(df) if bounded else df


def lookup_join(big: DataFrame, small: DataFrame, key: str | list[str], bounded: bool) -> DataFrame:
    """Join a large table to a lookup table keyed by few values (cohorts, notifications).

    With a proven bound the lookup side is broadcast; without one, hot key
    values of the large side are split off (`skew_split_join`), since one
    cohort may hold a third of all users.
    """
    if bounded:
        return big.join(F.broadcast(small), key)
    return skew_split_join(big, small, key)
