"""Skew-resistant running aggregates, row numbering and range joins over ordered data.

A plain window sends each group to one task, and an unpartitioned window sends all rows to one task. These operators
split the ordered data into blocks, apply the window within each block, and combine the results using per-block totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from saltwing.functions.columns import named_struct, bucket_index, union_all
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Rows per page in a range join. Each range is compared with at most two pages of non-matching rows.
PAGE_ROWS = 64

# Page numbers for very wide ranges are generated in batches of this size to keep each array small.
_PAGES_PER_LIST = 65536


class RunningAggregate(NamedTuple):
    """The 'sum', 'min' or 'max' of `value` over the rows 'before' or 'after' the current row, or 'all' rows in its group.

    For an empty window frame, the sum is 0 and the min and max are null.
    """

    aggregate: str
    value: Column
    rows: str = "before"


def with_range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a `block` column by range partitioning into evenly sized, ordered blocks, for data without natural blocks.

    Spark samples the range bounds randomly, so the result is checkpointed to keep block assignments stable on reuse.
    """
    return checkpoint_to_shared_dir(
        df.repartitionByRange(*order_cols).withColumn("block", F.spark_partition_id())
    )


def magnitude_block(value: Column) -> Column:
    """Return a log-scale `block` for a finite sort value, with eight blocks per power of two on each side of zero."""
    # log2 of the smallest positive double is -1074, so the shifted logarithm is never negative.
    return F.coalesce(
        F.signum(value) * F.ceil((F.log2(F.abs(value)) + 1075) * 8), F.lit(0)
    ).cast("int")


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, or over the whole DataFrame if `group_cols` is empty.

    `df` must have a `block` column that is non-decreasing within each group when sorted ascending by `order_cols`.
    Each window partition holds one block of a group, or one row per block of a group. Group columns must not be null.
    """
    block_keys = [*group_cols, "block"]
    block_totals = df.groupBy(*block_keys).agg(
        *(
            F.call_function(measure.aggregate, measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_block_totals = block_totals.select(
        *block_keys,
        *(
            F.call_function(measure.aggregate, name)
            .over(_build_window(group_cols, ["block"], measure.rows))
            .alias(f"_{name}")
            for name, measure in measures.items()
        ),
    )

    def combine_aggregates(name: str, measure: RunningAggregate) -> Column:
        cross_block_agg = F.col(f"_{name}")
        if measure.rows == "all":
            return cross_block_agg
        in_block_agg = F.call_function(measure.aggregate, measure.value).over(
            _build_window(block_keys, order_cols, measure.rows)
        )
        if measure.aggregate == "sum":
            return F.coalesce(cross_block_agg, F.lit(0)) + F.coalesce(
                in_block_agg, F.lit(0)
            )
        return (F.least if measure.aggregate == "min" else F.greatest)(
            cross_block_agg, in_block_agg
        )

    agg_cols = (
        combine_aggregates(name, measure).alias(name)
        for name, measure in measures.items()
    )
    # Use a sort-merge join: the window shuffles by these columns anyway, so a broadcast would only add overhead.
    return (
        df.join(cross_block_totals.hint("merge"), block_keys)
        .select(*df.columns, *agg_cols)
        .drop("block")
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and any extra measures. The order must have no ties."""
    blocked_df = with_range_blocks(df, [*group_cols, *order_cols])
    numbered_df = with_running_aggregates(
        blocked_df,
        group_cols,
        order_cols,
        position=RunningAggregate("sum", F.lit(1)),
        **measures,
    )
    return numbered_df.withColumn("position", F.col("position") + 1)


def aggregate_ranges(rows: DataFrame, ranges: DataFrame, weight: str) -> DataFrame:
    """Compute the `row_count`, `total` weight, `first_key` and `last_key` of the rows in each range.

    Rows must have a unique `key`. A range spans `low` (inclusive) to `high` (exclusive, or null if unbounded) and is
    identified by its other columns. Results come from running aggregates at both bounds, avoiding a row-to-range join.
    """
    row_key = F.when(F.col("is_row"), F.col("key"))
    measures = {
        "weight_before": RunningAggregate("sum", F.col("row")[weight]),
        "key_before": RunningAggregate("max", row_key),
        "key_after": RunningAggregate("min", row_key, "after"),
    }
    bounds_by_range = (
        _interleave_range_bounds(rows, ranges, **measures)
        .where("NOT is_row")
        .groupBy("range")
    )
    row_count = F.max("rows_before") - F.min("rows_before")
    return bounds_by_range.agg(
        row_count.alias("row_count"),
        (F.max("weight_before") - F.min("weight_before")).alias("total"),
        F.when(row_count > 0, F.min("key_after")).alias("first_key"),
        F.when(row_count > 0, F.max("key_before")).alias("last_key"),
    ).select("range.*", "row_count", "total", "first_key", "last_key")


def range_join(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each range to the rows it contains, with a 1-based `position`. See `aggregate_ranges` for the inputs.

    Sorting maps each range to an interval of row numbers, allowing an equi-join on page number. The cost scales with
    the output size, regardless of range width or key skew.
    """
    interleaved = _interleave_range_bounds(rows, ranges)
    numbered_rows = interleaved.where("is_row").select(
        "row",
        "rows_before",
        bucket_index(F.col("rows_before"), PAGE_ROWS).alias("page"),
    )
    row_intervals = (
        interleaved.where("NOT is_row")
        .groupBy("range")
        .agg(F.min("rows_before").alias("start"), F.max("rows_before").alias("stop"))
        .where("start < stop")
    )
    first_page = bucket_index(F.col("start"), PAGE_ROWS)
    last_page = bucket_index(F.col("stop") - 1, PAGE_ROWS)
    page_batches = row_intervals.withColumn(
        "page", F.explode(F.sequence(first_page, last_page, F.lit(_PAGES_PER_LIST)))
    )
    batch_end = F.least(F.col("page") + (_PAGES_PER_LIST - 1), last_page)
    pages = page_batches.withColumn("page", F.explode(F.sequence("page", batch_end)))
    pairs = numbered_rows.join(pages, "page").where(
        "rows_before >= start AND rows_before < stop"
    )
    return pairs.select(
        "range.*",
        "row.*",
        (F.col("rows_before") - F.col("start") + 1).alias("position"),
    )


def _interleave_range_bounds(
    rows: DataFrame, ranges: DataFrame, **measures: RunningAggregate
) -> DataFrame:
    """Union rows with range bounds and count the `rows_before` each in key order. Bounds sort first on equal keys."""
    low, high = F.col("low"), F.col("high")
    # Clamp an inverted range to its start, so the smaller of the two bounds is always `low`.
    bound_structs = named_struct(unbounded=F.lit(False), key=low), named_struct(
        unbounded=high.isNull(), key=F.greatest(low, high)
    )
    range_id = F.struct(
        *(name for name in ranges.columns if name not in ("low", "high"))
    )
    bounds = ranges.select(
        F.inline(F.array(*bound_structs)),
        F.lit(False).alias("is_row"),
        range_id.alias("range"),
    )
    row_struct = F.struct(*(name for name in rows.columns if name != "key"))
    data_rows = rows.select(
        F.lit(False).alias("unbounded"),
        "key",
        F.lit(True).alias("is_row"),
        row_struct.alias("row"),
    )
    order_cols = ["unbounded", "key", "is_row", "range"]
    blocked_df = with_range_blocks(union_all([data_rows, bounds]), order_cols)
    return with_running_aggregates(
        blocked_df,
        [],
        order_cols,
        rows_before=RunningAggregate("sum", F.col("is_row").cast("int")),
        **measures,
    )


def _build_window(
    group_cols: Sequence[str], order_cols: Sequence[str], rows: str
) -> WindowSpec:
    window = Window.partitionBy(*group_cols)
    if rows == "all":
        return window
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort to aggregate following rows.
    direction = {"before": F.asc, "after": F.desc}[rows]
    return window.orderBy(*map(direction, order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
