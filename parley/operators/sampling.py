"""Seeded, partitioning-independent sampling and ordered selection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Leading bits of the shuffle key by which rows are counted; a group has at most 2^SHARE_BITS counts.
SHARE_BITS = 12


def shuffle_key(key: str | Column, seed: int) -> Column:
    """A pseudo-random sort key that depends only on (seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(f"sample:{seed}"), k)


def sample_capped(df: DataFrame, caps: Mapping[str, int], seed: int = 42, key: str = "sample_id",
                  group: str = "split", out: str = "sample_no") -> DataFrame:
    """Per group, exactly min(cap, n) rows without replacement in a seeded shuffled order.

    A first pass over group and key counts rows by the leading bits of their shuffle key, which tells
    below which value each group holds its cap. One scan then takes the rows up to there, and an exact
    cut leaves the cap: the work after the scan is bounded by the caps, however many groups there are.
    Every group needs a cap, and rows of a group without one raise rather than vanish.
    """
    if any(cap is None or cap < 0 for cap in caps.values()):
        raise ValueError("sample_capped needs a non-negative cap for every group")
    h = shuffle_key(key, seed)
    capped = F.coalesce(F.col(group).isin(*caps), F.lit(False))
    counts = df.groupBy(F.when(capped, F.shiftright(h, 64 - SHARE_BITS)).alias("share"), F.when(capped, F.col(group)).alias("name")
                        ).agg(F.count(F.lit(1)).alias("n"), F.first(group).alias("seen")).orderBy("share").collect()
    last, held = {}, dict.fromkeys(caps, 0)
    for row in counts:
        if row.share is None:
            raise ValueError(f"no cap for {group} {row.seen!r}")
        if held[row.name] < caps[row.name]:
            held[row.name] += row.n
            last[row.name] = row.share
    wanted = F.lit(False)
    for name, share in last.items():
        wanted |= (F.col(group) == name) & (F.shiftright(h, 64 - SHARE_BITS) <= share)
    order = Window.partitionBy(group).orderBy("_h", key)
    picked = df.where(wanted).withColumn("_h", h).withColumn(out, F.row_number().over(order).cast("int"))
    within = F.lit(False)
    for name in last:
        within |= (F.col(group) == name) & (F.col(out) <= caps[name])
    return picked.where(within).drop("_h")


def first_per_group(df: DataFrame, caps: Mapping[str, int | None], order: list, group: str = "split") -> DataFrame:
    """Per group, the first ``cap`` rows in ``order`` (all rows when the cap is None)."""
    parts = []
    for name, cap in caps.items():
        g = df.where(F.col(group) == name)
        parts.append(g.orderBy(*order).limit(cap) if cap is not None else g)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def take_head(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first n rows in ``order`` (a top-n: each task keeps n rows, one bounded merge)."""
    return df.orderBy(*order).limit(n)
