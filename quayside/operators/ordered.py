"""Running totals and run numbering (gaps and islands) over ordered groups of any size.

A window processes a whole group in one task, so a plain window is used only after checking that all
groups are small. Otherwise the rows are range-partitioned into evenly sized slices. Each slice is
processed independently, and one summary row per slice carries the offset from preceding slices.
The size check costs an extra scan, so materialize expensive inputs first or pass ``slices`` to
skip it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.frames import count_by
from quayside.storage.scratch import materialize

# Maximum group size for which a plain window is used.
MAX_WINDOW_ROWS = 100_000

_SLICE_COLUMN = "_slice"


def _fits_in_window(df: DataFrame, groups: Sequence[str]) -> bool:
    return count_by(df, *groups).filter(F.col("row_count") > MAX_WINDOW_ROWS).isEmpty()


def _assign_slices(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    slices: int | None,
) -> DataFrame:
    """Assign slice ids and materialize them, because Spark resamples range bounds on each run."""
    partition_args = [slices] if slices else []
    partitioned = df.repartitionByRange(*partition_args, *groups, *order)
    return materialize(
        partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
    )


def _join_carry(df: DataFrame, offsets: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Join the offsets carried over from preceding slices.

    Only the first group in a slice can start in an earlier slice, so ``offsets`` has at most one
    row per slice and is safe to broadcast.
    """
    return df.join(F.broadcast(offsets), [*groups, _SLICE_COLUMN], "left")


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, str],
    slices: int | None = None,
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: column`` in ``totals``.

    Group keys and summed columns must not be null, and ``order`` should be unique within a group.
    """
    if not slices and _fits_in_window(df, groups):
        window = Window.partitionBy(*groups).orderBy(*order)
        return df.withColumns(
            {name: F.sum(c).over(window) for name, c in totals.items()}
        )

    sliced = _assign_slices(df, groups, order, slices)
    preceding_slices = (
        Window.partitionBy(*groups)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*groups, _SLICE_COLUMN)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns({name: F.sum(name).over(preceding_slices) for name in totals})
        .dropna(subset=list(totals))
    )
    slice_window = Window.partitionBy(*groups, _SLICE_COLUMN).orderBy(*order)
    return _join_carry(sliced, offsets, groups).select(
        *df.columns,
        *(
            (F.sum(column).over(slice_window) + F.coalesce(name, F.lit(0))).alias(name)
            for name, column in totals.items()
        ),
    )


def _number_runs(
    df: DataFrame, window: WindowSpec, value_col: str, name: str
) -> DataFrame:
    is_first = F.row_number().over(window) == 1
    starts_run = is_first | ~F.equal_null(value_col, F.lag(value_col).over(window))
    return df.withColumn(name, starts_run).withColumn(
        name, F.count_if(name).over(window)
    )


def with_run_numbers(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value_col: str,
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Number each group's runs of consecutive equal values in ``value_col``, starting at 1.

    Values are compared with null-safe equality. Group keys must not be null, and ``order`` must be
    unique within a group.
    """
    if not slices and _fits_in_window(df, groups):
        return _number_runs(
            df, Window.partitionBy(*groups).orderBy(*order), value_col, name
        )

    slice_window = Window.partitionBy(*groups, _SLICE_COLUMN).orderBy(*order)
    numbered = _number_runs(
        _assign_slices(df, groups, order, slices), slice_window, value_col, "_run"
    )

    group_window = Window.partitionBy(*groups).orderBy(_SLICE_COLUMN)
    has_previous_slice = F.row_number().over(group_window) > 1
    continues_run = has_previous_slice & F.equal_null(
        "_first", F.lag("_last").over(group_window)
    )
    cumulative_runs = F.sum(F.col("_runs") - F.col("_continues").cast("int")).over(
        group_window
    )
    offsets = (
        numbered.groupBy(*groups, _SLICE_COLUMN)
        .agg(
            F.max("_run").alias("_runs"),
            F.min_by(value_col, "_run").alias("_first"),
            F.max_by(value_col, "_run").alias("_last"),
        )
        .withColumns({"_follows": has_previous_slice, "_continues": continues_run})
        .withColumn("_offset", cumulative_runs - F.col("_runs"))
        .filter("_follows")
        .select(*groups, _SLICE_COLUMN, "_offset")
    )
    run_number = F.col("_run") + F.coalesce("_offset", F.lit(0))
    return _join_carry(numbered, offsets, groups).select(
        *df.columns, run_number.alias(name)
    )
