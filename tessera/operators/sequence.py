"""Positions of rows within groups, safe for groups of any size.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends a whole group to
one task, so a single user (or one of two class labels) holding a third of all
rows would serialize the job.  ``positions_within`` first measures the groups
(an aggregate with map-side combine).  Groups of ordinary size are numbered
with that plain window: one hash shuffle.  Groups above ``HOT_GROUP_ROWS`` rows
(at most ``MAX_HOT_GROUPS`` of them, listed in a broadcast table of proven
size) are numbered through range slices instead; with more hot groups than
that, or with no grouping at all, every row takes the sliced path.

The sliced path range-partitions the rows on ``(g, o)``: Spark samples the
keys, so a hot group is cut into several contiguous slices of about equal size.  Each slice numbers its rows locally,
the per-slice counts (one small row per slice and group) are turned into
offsets with a running sum, and the offsets are joined back.  Every step is a
shuffle over balanced keys; no task ever holds a whole hot group.

The locally numbered rows are checkpointed before the counts are taken: the
slice of a row comes from a sampled range partitioner, and a second, separate
evaluation could sample other bounds.  Reading one reliable copy keeps the
counts and the rows consistent, also when executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, persist_for_reuse

_SLICE = "_slice"
_LOCAL = "_local_pos"

# Groups with more rows than this are numbered through range slices.
HOT_GROUP_ROWS = 2_000_000
# Most hot groups listed individually; with more, every group is sliced.
MAX_HOT_GROUPS = 10_000


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def positions_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    position_col: str = "position",
    size_col: str | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add the 1-based position of each row within its group.

    ``order_cols`` are column names or sort expressions (``F.col(c).desc()``)
    and should order each group totally; ties are numbered arbitrarily.  An
    empty ``group_cols`` numbers the whole table.  With ``size_col`` the number
    of rows in the row's group is added as well.  Groups above ``hot_rows``
    rows are sliced; the others use one window.
    """
    if not group_cols:
        return sliced_positions(df, group_cols, order_cols, position_col, size_col)
    # Measuring the groups is a second pass over ``df``: keep it so the upstream
    # work (often a deduplicating shuffle) runs once.
    df = persist_for_reuse(df)
    cold, hot = split_by_size(df, df, group_cols, hot_rows)
    if hot is None:
        return window_positions(cold, group_cols, order_cols, position_col, size_col)
    if cold is None:
        return sliced_positions(hot, group_cols, order_cols, position_col, size_col)
    return window_positions(cold, group_cols, order_cols, position_col, size_col).unionByName(
        sliced_positions(hot, group_cols, order_cols, position_col, size_col))


def split_by_size(
    df: DataFrame, measured: DataFrame, group_cols: Sequence[str], hot_rows: int,
) -> tuple[DataFrame | None, DataFrame | None]:
    """The rows of ``df`` in ordinary groups, and those in groups with more than ``hot_rows`` rows of ``measured``.

    A side is None if all rows are on the other.  With too many hot groups to list, every group counts as hot.
    """
    sizes = measured.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > hot_rows).select(*group_cols).limit(MAX_HOT_GROUPS + 1)
    hot_keys = hot.collect()
    if not hot_keys:
        return df, None
    if len(hot_keys) > MAX_HOT_GROUPS:
        return None, df
    listed = df.sparkSession.createDataFrame(hot_keys, hot.schema).withColumn("_hot", F.lit(True))
    flagged = df.join(F.broadcast(listed), list(group_cols), "left")
    return flagged.where(F.col("_hot").isNull()).drop("_hot"), flagged.where(F.col("_hot").isNotNull()).drop("_hot")


def window_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    position_col: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Positions with one window per group: right for groups of bounded size."""
    ordered = Window.partitionBy(*group_cols).orderBy(*_as_cols(order_cols))
    out = df.withColumn(position_col, F.row_number().over(ordered).cast("bigint"))
    if size_col:
        out = out.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*group_cols)))
    return out


def _join_slices(local: DataFrame, offsets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join each slice's offsets to its rows; a NULL group is a group like any other."""
    keys = [_SLICE, *group_cols]
    named = offsets.withColumnsRenamed({c: f"_key_{i}" for i, c in enumerate(keys)})
    same = [F.col(c).eqNullSafe(F.col(f"_key_{i}")) for i, c in enumerate(keys)]
    return local.join(named, same, "inner").drop(*(f"_key_{i}" for i in range(len(keys))))


def sliced_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    position_col: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Positions through balanced range slices and per-slice offsets (any group size)."""
    group = [F.col(c) for c in group_cols]
    order = _as_cols(order_cols)
    sliced = df.repartitionByRange(*group, *order).withColumn(_SLICE, F.spark_partition_id())
    local = cut_lineage(sliced.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_SLICE, *group_cols).orderBy(*order))
    ))
    counts = local.groupBy(_SLICE, *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    running = whole.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _SLICE,
        *group_cols,
        F.sum("_n").over(running).alias("_before"),
        *([F.sum("_n").over(whole).alias(size_col)] if size_col else []),
    )
    joined = _join_slices(local, offsets, group_cols)
    return joined.withColumn(
        position_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col(_LOCAL)).cast("bigint")
    ).drop(_SLICE, _LOCAL, "_before")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_cols: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` within each group in the given order.

    Same slicing scheme as ``positions_within``: balanced range slices, local
    running sums, and per-slice offsets from a small aggregate.
    """
    group = [F.col(c) for c in group_cols]
    order = _as_cols(order_cols)
    sliced = df.repartitionByRange(*group, *order).withColumn(_SLICE, F.spark_partition_id())
    local_w = Window.partitionBy(_SLICE, *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    local = cut_lineage(sliced.select(
        "*", *(F.sum(v).over(local_w).alias(f"_l_{v}") for v in value_cols)))
    totals = local.groupBy(_SLICE, *group_cols).agg(*(F.sum(v).alias(f"_t_{v}") for v in value_cols))
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    before = whole.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _SLICE, *group_cols, *(F.sum(f"_t_{v}").over(before).alias(f"_o_{v}") for v in value_cols))
    joined = _join_slices(local, offsets, group_cols)
    out = joined.select(
        *df.columns,
        *((F.coalesce(F.col(f"_o_{v}"), F.lit(0)) + F.col(f"_l_{v}")).alias(f"{prefix}{v}")
          for v in value_cols),
    )
    return out
