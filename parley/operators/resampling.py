"""Bootstrap intervals of means over tables of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import ship_package

#: Parts of the value range in which values are replaced by their mean before they are drawn.
BINS = 4096


def mean_interval(values: DataFrame, by: str, value: str, draws: int = 5000, level: float = 0.95,
                  seed: int = 42) -> DataFrame:
    """Mean of ``value`` per ``by`` with its bootstrap interval: rows (by, n, mean, low, high).

    The interval holds the middle ``level`` of the means of n values drawn with replacement. Values
    are first counted in BINS parts of their range, so that a task draws from a table of bounded size.
    Values that fall on few points, such as flags, are drawn exactly. Null values are left out.
    """
    ship_package(values.sparkSession)
    rows = values.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("v"))
    span = F.broadcast(rows.groupBy(by).agg(F.min("v").alias("least"), F.max("v").alias("most")))
    part = F.least(F.floor(F.coalesce(F.try_divide(F.col("v") - F.col("least"), F.col("most") - F.col("least")), F.lit(0.0)) * BINS),
                   F.lit(BINS - 1))
    counted = rows.join(span, by).groupBy(by, part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("v"))

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        n, v, count = int(group.n.sum()), group.v.to_numpy(), group.n.to_numpy()
        rng = np.random.default_rng(seed)
        means = [rng.multinomial(n, count / n, size=100) @ v / n for _ in range(-(-draws // 100))]
        low, high = np.quantile(np.concatenate(means), [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf")
        return pd.DataFrame({by: group[by].iloc[:1], "n": n, "low": low, "high": high})

    kind = values.schema[by].dataType.simpleString()
    bounds = counted.groupBy(by).applyInPandas(draw, f"{by} {kind}, n long, low double, high double")
    return bounds.join(rows.groupBy(by).agg(F.avg("v").alias("mean")), by).select(by, "n", "mean", "low", "high")
