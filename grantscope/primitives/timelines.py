"""Skew-tolerant time series operations, for tables where one key may hold most of the rows.

A plain window sorts all rows of a key in one task. These operations first split each key's rows
into time slices that are processed in parallel. Only one or two rows per slice are then shuffled to
a single task, so that task's load scales with the time range rather than the row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.times import HOUR, elapsed_micros, add_micros, time_bucket
from grantscope.primitives.joins import union_by_name

SLICE_WIDTH = HOUR

_Step = Callable[[DataFrame, Sequence[str]], DataFrame]


def _apply_in_two_passes(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], step: _Step
) -> DataFrame:
    """Apply ``step`` within each slice, then per key to the boundary (first and last) rows of its slices."""
    slice_keys = [*keys, "_slice"]
    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    is_boundary = F.isnull(F.lag("_slice").over(window)) | F.isnull(
        F.lead("_slice").over(window)
    )
    sliced_df = df.withColumn("_slice", time_bucket(order_by[0], SLICE_WIDTH))
    first_pass_df = (
        step(sliced_df, slice_keys).withColumn("_border", is_boundary).drop("_slice")
    )
    interior_df = first_pass_df.where("NOT _border").drop("_border")
    return interior_df.unionByName(
        step(first_pass_df.where("_border").drop("_border"), keys)
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fields: Sequence[str],
    name: str,
    offset: int,
) -> DataFrame:
    fields_struct = F.struct(*fields)

    def fill_neighbour(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        neighbour = F.lead(fields_struct, offset).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(
            name, F.coalesce(name, neighbour) if name in input_df.columns else neighbour
        )

    return _apply_in_two_passes(df, keys, order_by, fill_neighbour)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *fields: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's fields. ``order_by`` must start with a timestamp."""
    return _with_neighbour(df, keys, order_by, fields, "previous", -1)


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *fields: str
) -> DataFrame:
    """Add ``next``, a struct of the following row's fields. ``order_by`` must start with a timestamp."""
    return _with_neighbour(df, keys, order_by, fields, "next", 1)


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, seq_col: str, state: Column
) -> DataFrame:
    """Collapse consecutive rows with the same ``state`` into one, ordered by ``time_col`` then ``seq_col``.

    Returns the keys, ``state``, ``started_at``, ``first_seq``, ``row_count`` and ``ended_at``,
    which is the start of the next run or null for the last one.
    """

    def merge_adjacent(runs_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy("started_at", "first_seq")
        same_state = F.lag("state").over(window).eqNullSafe(F.col("state"))
        continues_run = same_state & F.isnull(F.lag("ended_at").over(window))
        return (
            runs_df.withColumn("_opens", ~continues_run)
            .withColumn("_run", F.count_if("_opens").over(window))
            .groupBy(*partition_by, "_run", "state")
            .agg(
                F.min(F.struct("started_at", "first_seq")).alias("_first"),
                F.sum("row_count").alias("row_count"),
                F.max("ended_at").alias("ended_at"),
            )
            .select(*partition_by, "state", "_first.*", "row_count", "ended_at")
            .withColumn(
                "ended_at", F.coalesce("ended_at", F.lead("started_at").over(window))
            )
        )

    initial_runs_df = df.select(
        *keys,
        state.alias("state"),
        F.col(time_col).alias("started_at"),
        F.col(seq_col).alias("first_seq"),
        F.lit(1).alias("row_count"),
        F.lit(None).cast("timestamp").alias("ended_at"),
    )
    return _apply_in_two_passes(
        initial_runs_df, keys, ["started_at", "first_seq"], merge_adjacent
    )


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int | None = None,
) -> DataFrame:
    """Join each row to the latest ``state`` for its key at or before ``time_col``, or null if there is none.

    ``states_df`` has the join keys and a ``state`` struct whose first field is the timestamp ``at``;
    the remaining fields break ties in descending order. ``tolerance`` is the maximum age of a match.
    Both inputs are unioned into one timeline, so the work is linear even if a key has many rows in each.
    """
    left_df = df.withColumns(
        {
            "_at": F.col(time_col),
            "_slice": time_bucket(time_col, SLICE_WIDTH),
            "_probe": F.lit(True),
        }
    )
    right_df = (
        states_df.select(*keys, "state").distinct().withColumn("_at", F.col("state.at"))
    )
    first_slice = time_bucket("_at", SLICE_WIDTH)
    if tolerance is None:
        right_df = right_df.withColumn("_slice", first_slice)
        right_df = union_by_name(
            [right_df, _slice_start_states(left_df, right_df, keys)]
        )
    else:
        last_slice = time_bucket(add_micros("_at", tolerance), SLICE_WIDTH)
        right_df = right_df.withColumn(
            "_slice", F.explode(F.sequence(first_slice, last_slice))
        )

    # Nulls sort first, so a forward-filled state starts its slice and a state precedes rows with the same timestamp.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at", "_probe")
    latest_state = F.max("state").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = (
        union_by_name([left_df, right_df])
        .withColumn("state", latest_state)
        .where("_probe")
    )
    if tolerance is not None:
        joined_df = joined_df.withColumn(
            "state",
            F.when(elapsed_micros("state.at", time_col) <= tolerance, F.col("state")),
        )
    return joined_df.drop("_at", "_slice", "_probe")


def _slice_start_states(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Forward-fill the latest state to the start of each slice present in either input."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([left_df.select(*keys, "_slice"), right_df])
        .groupBy(*keys, "_slice")
        .agg(F.max("state").alias("state"))
        .withColumn("state", F.max("state").over(preceding_window))
        .where(F.isnotnull("state"))
    )


def slice_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: Column | int,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate timestamps into one span (``span_start``, ``span_end``) per key and slice of width ``max_gap``.

    Timestamps within a slice are never more than ``max_gap`` apart, so all longer gaps are preserved.
    """
    slice_id = time_bucket(time_col, F.greatest(F.lit(max_gap), F.lit(1))).alias(
        "_slice"
    )
    bounds = [F.min(time_col).alias("span_start"), F.max(time_col).alias("span_end")]
    return df.groupBy(*keys, slice_id).agg(*bounds, *agg_exprs).drop("_slice")


def with_previous_end(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous_end``, the latest end among the key's earlier spans from :func:`slice_spans`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("span_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans_df.withColumn("previous_end", F.max("span_end").over(preceding_window))


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap: Column | int, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, aggregating with ``agg_exprs``."""
    gap_count = F.count_if(elapsed_micros("previous_end", "span_start") > max_gap)
    return (
        with_previous_end(spans_df, keys)
        .withColumn(
            "_span", gap_count.over(Window.partitionBy(*keys).orderBy("span_start"))
        )
        .groupBy(*keys, "_span")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *agg_exprs,
        )
        .drop("_span")
    )


def find_long_gaps(
    events_df: DataFrame, bounds_df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Find gaps strictly longer than ``threshold`` between each key's consecutive timestamps.

    Both inputs have the keys and a timestamp ``at``; ``bounds_df`` holds the bounds of the observation
    period. Returns the keys, ``gap_start``, ``gap_end`` and ``still_open``, which is true when the gap
    ends at a bound rather than an event. Each key also gets a row for its first timestamp, with a null start.
    """
    timeline_df = union_by_name(
        [events_df.withColumn("_observed_at", F.col("at")), bounds_df]
    )
    spans_df = slice_spans(
        timeline_df,
        keys,
        "at",
        threshold,
        F.min("_observed_at").alias("_first_observed"),
    )
    return (
        with_previous_end(spans_df, keys)
        .where(
            F.isnull("previous_end")
            | (elapsed_micros("previous_end", "span_start") > threshold)
        )
        .select(
            *keys,
            F.col("previous_end").alias("gap_start"),
            F.col("span_start").alias("gap_end"),
            (~F.equal_null("span_start", "_first_observed")).alias("still_open"),
        )
    )
