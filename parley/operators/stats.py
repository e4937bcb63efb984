"""Distribution tables behind the corpus charts: equal-width histograms, percentiles, shares.

Per-group extremes are aggregated first (one row per group) and joined back, so a group never has
to sit in one task; Spark decides from the measured size whether that small table is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str | Column, bins: int | str, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from the group minimum to maximum; the last bin also holds the maximum.

    Returns (by..., bin, lo, hi, n) with empty bins included. When min equals max every row falls in
    bin 1 and all bins have lo = hi = min. NULL values are left out. ``bins`` may name a column that
    holds each group's bin count, so several histograms share one pass.

    The input is read once and folded to (group, value, count) with a partial aggregate; extremes
    and bin counts are then computed from that folded table, which the two uses share.
    """
    grouped = bool(by)
    by = list(by) if grouped else ["_all"]
    if not grouped:
        df = df.withColumn("_all", F.lit(0))
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    nb = F.col(bins) if isinstance(bins, str) else F.lit(bins)
    folded = (df.select(*by, v.alias("_v"), nb.alias("_nb")).where(F.col("_v").isNotNull())
              .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"), F.max("_nb").alias("_nb")))
    ext = folded.groupBy(*by).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.max("_nb").alias("_bins"))
    width = (F.col("_hi0") - F.col("_lo0")) / F.col("_bins")
    # The quotient can round across a border, so the value is compared with the borders as reported.
    near = F.floor((F.col("_v") - F.col("_lo0")) / width) + 1
    exact = (near + F.when(F.col("_v") >= F.col("_lo0") + near * width, 1)
             .when(F.col("_v") < F.col("_lo0") + (near - 1) * width, -1).otherwise(0))
    b = F.when(F.col("_hi0") == F.col("_lo0"), F.lit(1)).otherwise(F.least(exact, F.col("_bins"))).cast("int")
    counts = (folded.join(ext, on=by, how="inner").select(*by, b.alias("bin"), "_c")
              .groupBy(*by, "bin").agg(F.sum("_c").alias("n")))
    frame = ext.select(*by, "_lo0", "_hi0", "_bins", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    same = F.col("_hi0") == F.col("_lo0")
    lo = F.when(same, F.col("_lo0")).otherwise(F.col("_lo0") + (F.col("bin") - 1) * width)
    hi = F.when(same, F.col("_lo0")).otherwise(F.col("_lo0") + F.col("bin") * width)
    out = (frame.join(counts, on=[*by, "bin"], how="left")
           .select(*by, "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    return out if grouped else out.drop("_all")


def shares(counts: DataFrame, n: str = "n", out: str = "pct") -> DataFrame:
    """Add each row's percentage of the column total. Meant for small, already aggregated tables."""
    total = F.sum(n).over(Window.partitionBy())
    return counts.withColumn(out, F.coalesce(F.try_divide(100.0 * F.col(n), total), F.lit(0.0)))
