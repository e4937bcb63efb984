"""Previous/next row lookup within ordered groups that stays balanced when one group is huge.

A plain ``lag``/``lead`` window sends each whole group (here: a dialogue) to one task. A single
channel log can hold a large share of all turns, so instead each group is cut into *segments*: ranges
of a column that is monotone in the sort order (epoch seconds bucketed by ``segment_seconds``, and
line numbers for rows without a time). A segment that holds very many rows is cut further, by second and
line (``with_turn_segments``). The window runs per (group, segment), which spreads a big
dialogue over many tasks. Only the first and last row of each segment need a neighbour from another
segment; those come from a one-row-per-segment summary (the segment's first and last rows, cut down
map-side before their small shuffle) joined back on the segment key, which the windowed side is
already partitioned on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_SECONDS = 3600
SEGMENT_LINES = 4096
#: Turns in a time segment from which it is cut into seconds and ranges of lines.
DENSE_TURNS = 1_000_000
#: Stored bytes up to which a table isn't searched for such segments: one task can hold all of it.
ONE_TASK_BYTES = 64 << 20
_NO_TIME_BASE = -(1 << 62)
_BLOCKS = 1 << 20


def time_segment(epoch: str | Column, line_no: str | Column,
                 segment_seconds: int = SEGMENT_SECONDS, segment_lines: int = SEGMENT_LINES) -> Column:
    """Segment id monotone in (epoch NULLS FIRST, line_no): rows without a time come first, by line."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    ln = F.col(line_no) if isinstance(line_no, str) else line_no
    return (F.when(e.isNull(), F.lit(_NO_TIME_BASE) + F.floor(ln / segment_lines))
            .otherwise(F.floor(e / segment_seconds))).cast("long")


def with_turn_segments(turns: DataFrame, segment_seconds: int = SEGMENT_SECONDS, dense_turns: int | None = None,
                       segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Add ``_seg``, a segment id monotone in (timestamp_epoch NULLS FIRST, line_no), to the turns of dialogues.

    Segments are spans of ``segment_seconds``. Where a dialogue has more than ``dense_turns`` turns in
    one, each second and each ``segment_lines`` lines of it are a segment, so a burst of any size
    spreads over tasks. The dense spans are broadcast: at most one row per ``dense_turns`` turns.
    By default that limit is DENSE_TURNS, and tables of up to ONE_TASK_BYTES are spared the count.
    """
    span = time_segment("timestamp_epoch", "line_no", segment_seconds, segment_lines)
    timed = F.col("timestamp_epoch").isNotNull()
    if dense_turns is None:
        size = turns._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        if size <= ONE_TASK_BYTES:
            return turns.withColumn("_seg", span)
        dense_turns = DENSE_TURNS
    dense = (turns.where(timed).groupBy("dialogue_id", span.alias("_span")).agg(F.count(F.lit(1)).alias("_turns"))
             .where(F.col("_turns") > dense_turns).select(F.col("dialogue_id").alias("_dense"), "_span"))
    marked = turns.join(F.broadcast(dense), (F.col("dialogue_id") == F.col("_dense")) & (span == F.col("_span")), "left")
    block = F.least(F.greatest(F.floor(F.col("line_no") / segment_lines), F.lit(0)), F.lit(_BLOCKS - 1))
    seg = (F.when(~timed, span).when(F.col("_dense").isNull(), span * segment_seconds * _BLOCKS)
           .otherwise(F.col("timestamp_epoch") * _BLOCKS + block))
    return marked.select(*turns.columns, seg.cast("long").alias("_seg"))


def with_neighbours(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    segment: Column | None,
    values: Sequence[str],
    prev_name: str | None = "_prev",
    next_name: str | None = "_next",
    keep_segment: bool = False,
    prev2_name: str | None = None,
    prev_of: tuple[str, str] | None = None,
) -> DataFrame:
    """Add struct columns holding ``values`` of the previous and/or next row of each ``by`` group.

    ``order`` (expressions, or names of columns) must be a total order up to identical rows and ``segment``
    monotone in it. A missing
    neighbour gives a NULL struct; a present neighbour with NULL fields gives a struct of NULLs.
    ``prev2_name`` adds the row two places back, ``prev_of`` (boolean column, name) the last earlier row
    for which the column is true; only one of them may be given. With ``keep_segment`` the segment column ``_seg``
    stays in the output; a later call on that output reuses it (pass ``segment=None``), so the
    data is not shuffled again.
    """
    if prev2_name and prev_of:
        raise ValueError("give prev2_name or prev_of, not both")
    by = list(by)
    seg = "_seg"
    ordered = [F.col(o if isinstance(o, str) else f"_o{i}") for i, o in enumerate(order)]
    seg_col = [] if segment is None else [segment.alias(seg)]
    base = df.select(*[c for c in df.columns], *[o.alias(f"_o{i}") for i, o in enumerate(order) if not isinstance(o, str)],
                     *seg_col)
    vals = F.struct(*[F.col(v) for v in values])
    key = F.struct(*ordered)  # used for the segment heads
    want_prev = bool(prev_name or prev2_name or prev_of)

    w = Window.partitionBy(*by, seg).orderBy(*ordered)
    cols = ["*"]
    if want_prev:
        cols.append(F.lag(vals).over(w).alias("_in_prev"))
    if prev2_name:
        cols.append(F.lag(vals, 2).over(w).alias("_in_prev2"))
    if prev_of:
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        cols.append(F.last(F.when(F.col(prev_of[0]), vals), ignorenulls=True).over(earlier).alias("_in_prev_of"))
    if next_name:
        cols.append(F.lead(vals).over(w).alias("_in_next"))
    inner = base.select(*cols)

    # One small row per segment: its first row, last row and (for prev2) second-to-last row.
    edges = None
    if next_name:
        edges = base.groupBy(*by, seg).agg(F.min(F.struct(key.alias("k"), vals.alias("v")))["v"].alias("_head"))
    if prev_of:
        # As below, but the last row with and the last without the mark.
        wd = Window.partitionBy(*by, seg, prev_of[0]).orderBy(*[c.desc() for c in ordered])
        last_two = (base.select(*by, seg, prev_of[0], key.alias("_k"), vals.alias("_v"), F.row_number().over(wd).alias("_r"))
                    .where(F.col("_r") <= 1).groupBy(*by, seg)
                    .agg(F.max_by("_v", "_k").alias("_tail"),
                         F.first(F.when(F.col(prev_of[0]), F.col("_v")), ignorenulls=True).alias("_tail_of")))
    elif want_prev:
        # The last row (two rows for prev2) of each segment: a descending row number with a small
        # literal limit, which Spark applies per task before the shuffle (WindowGroupLimit).
        wd = Window.partitionBy(*by, seg).orderBy(*[c.desc() for c in ordered])
        last_two = (base.select(*by, seg, vals.alias("_v"), F.row_number().over(wd).alias("_r"))
                    .where(F.col("_r") <= (2 if prev2_name else 1))
                    .groupBy(*by, seg)
                    .agg(F.first(F.when(F.col("_r") == 1, F.col("_v")), ignorenulls=True).alias("_tail"),
                         F.first(F.when(F.col("_r") == 2, F.col("_v")), ignorenulls=True).alias("_tail2")))
    if want_prev:
        edges = last_two if edges is None else edges.join(last_two, [*by, seg], "full_outer")

    sw = Window.partitionBy(*by).orderBy(seg)
    edge_cols = [*by, seg]
    if want_prev:
        edge_cols.append(F.lag("_tail").over(sw).alias("_seg_prev"))
    if prev2_name:
        edge_cols.append(F.coalesce(F.lag("_tail2").over(sw), F.lag("_tail", 2).over(sw)).alias("_seg_prev2"))
    if prev_of:
        earlier = sw.rowsBetween(Window.unboundedPreceding, -1)
        edge_cols.append(F.last("_tail_of", ignorenulls=True).over(earlier).alias("_seg_prev_of"))
    if next_name:
        edge_cols.append(F.lead("_head").over(sw).alias("_seg_next"))
    edges = edges.select(*edge_cols)

    joined = inner.join(edges, on=[*by, seg], how="left")
    out = []
    if prev_name:
        out.append(F.coalesce("_in_prev", "_seg_prev").alias(prev_name))
    if prev2_name:
        first_in_segment = F.col("_in_prev").isNull()
        out.append(F.coalesce(
            F.col("_in_prev2"),
            F.when(~first_in_segment, F.col("_seg_prev")),
            F.when(first_in_segment, F.col("_seg_prev2"))).alias(prev2_name))
    if prev_of:
        out.append(F.coalesce("_in_prev_of", "_seg_prev_of").alias(prev_of[1]))
    if next_name:
        out.append(F.coalesce("_in_next", "_seg_next").alias(next_name))
    keep = [c for c in df.columns if c != seg]
    return joined.select(*keep, *([seg] if keep_segment else []), *out)
