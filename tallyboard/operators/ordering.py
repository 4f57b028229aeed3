"""Ranks and board positions that stay balanced when one group is huge.

A plain window partitioned by a group puts the whole group in one task. A
team, a store or the "no team" group can hold a large share of all rows, so
the operators here avoid that:

* ``competition_rank`` ranks by counting rows per distinct value first: the
  window then runs over distinct totals of a group (a bounded set), not
  over its members, and the ranks are joined back.
* ``number_rows`` is ``row_number()`` that stays balanced: rows are range
  partitioned on (group, order), so a large group spreads over many tasks;
  each task learns how many rows of its group lie in earlier tasks from a
  small per-task summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.session import stored


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL team is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                rank_col: str, positive_only: bool = False) -> DataFrame:
    """Competition rank of every distinct value of ``value_col`` within its group.

    Equal values share a rank and the next rank skips (1, 2, 2, 4): a
    value's rank is one plus the number of members with a larger value.
    The window runs over distinct values, not members. With
    ``positive_only`` only values above 0 are ranked.
    """
    eligible = df.filter(F.col(value_col) > 0) if positive_only else df.filter(F.col(value_col).isNotNull())
    counts = eligible.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*group_cols, value_col,
                         (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias(rank_col))


def competition_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     rank_col: str, positive_only: bool = False) -> DataFrame:
    """Add ``rank_col``: rank by ``value_col`` descending within the group.

    Rows must be one per ranked member (for example one per associate).
    With ``positive_only`` members whose value is not above 0 get rank 0.
    """
    ranks = value_ranks(df, group_cols, value_col, rank_col, positive_only)
    out = null_safe_join(df, ranks, list(group_cols) + [value_col], "left")
    if positive_only:
        out = out.withColumn(rank_col, F.coalesce(F.col(rank_col), F.lit(0)))
    return out


def number_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                name: str = "pos", running: Mapping[str, str] | None = None,
                changes: Mapping[str, str] | None = None) -> DataFrame:
    """Add a 1-based position ``name`` within each group, in ``order``.

    ``order`` must make rows unique within a group. ``running`` maps output
    names to numeric columns whose running sum (up to and including the row,
    in the same order) is added as well. ``changes`` maps output names to text
    columns, for a running count of the rows whose text differs from that of the
    row before; a group's first row is compared with the empty text.

    Rows are range partitioned on (group, order), so a group may span many
    tasks; a small summary per (group, task) gives each task the number of
    the group's rows (and running sums) in earlier tasks, and the text that the
    last of them ended with. The laid-out rows
    are stored in the shared folder, so positions rest on one
    copy that recomputation after a lost executor cannot reorder. All columns
    of ``df`` are laid out: leave out those that are not needed.
    """
    running, changes = dict(running or {}), dict(changes or {})
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    laid = stored(df.repartitionByRange(*keys)
                  .sortWithinPartitions(*keys)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_seq", F.monotonically_increasing_id()), "positions")

    in_task = Window.partitionBy(*group_cols, "_part").orderBy("_seq")
    for out_name, src in changes.items():
        before = F.lag(F.struct(src)).over(in_task)
        differs = before.isNotNull() & ~F.col(src).eqNullSafe(before[src])
        laid = laid.withColumn(f"_c_{out_name}", differs.cast("int"))
        running[out_name] = f"_c_{out_name}"

    summary = laid.groupBy(*group_cols, "_part").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *[F.sum(src).alias(f"_t_{out}") for out, src in running.items()],
        *[f(F.struct(src), "_seq").alias(f"_{end}_{out}") for out, src in changes.items()
          for end, f in (("begin", F.min_by), ("end", F.max_by))])
    by_task = Window.partitionBy(*group_cols).orderBy("_part")
    earlier = by_task.rowsBetween(Window.unboundedPreceding, -1)
    for out_name, src in changes.items():
        before = F.lag(f"_end_{out_name}").over(by_task)
        text = F.when(before.isNull(), F.lit("")).otherwise(before[src])
        summary = summary.withColumn(f"_new_{out_name}", (~F.col(f"_begin_{out_name}")[src].eqNullSafe(text)).cast("int"))
        summary = summary.withColumn(f"_t_{out_name}", F.col(f"_t_{out_name}") + F.col(f"_new_{out_name}"))
    summary = summary.select(
        *group_cols, "_part", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *[(F.coalesce(F.sum(f"_t_{out}").over(earlier), F.lit(0))
           + (F.col(f"_new_{out}") if out in changes else F.lit(0))).alias(f"_b_{out}") for out in running])

    out = null_safe_join(laid, summary, list(group_cols) + ["_part"])
    out = out.withColumn(name, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int"))
    if running:
        within = in_task.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for out_name, src in running.items():
            out = out.withColumn(out_name, F.col(f"_b_{out_name}") + F.sum(src).over(within))
    return out.drop("_part", "_seq", "_first", "_before",
                    *[f"_b_{o}" for o in running], *[f"_c_{o}" for o in changes])
