"""As-of join that matches each row to the nearest event with the same key, without generating all row-event pairs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from custlake.operators.running import Frame, Running, with_running_aggregates_per_key
from custlake.operators.skew import find_hot_keys
from custlake.operators.stacking import union_by_name


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    *,
    row_time: str,
    event_time: str,
    take: Sequence[str],
    forward: bool = False,
    within: Column | None = None,
    hot_keys: Collection | None = None,
) -> DataFrame:
    """Add ``event_time`` and the ``take`` columns from the latest event with the same key at or before ``row_time``.

    Timestamp ties resolve to the greatest ``take`` values, so list any tie-breaker column first. With ``forward``, the
    earliest event at or after the row is matched, and ties resolve to the smallest values. The added columns are null
    if there is no event, or none ``within`` the given interval. Every row of ``df`` must have a key and a timestamp.

    Rows and events are unioned into one timeline per key, and a running aggregate propagates the nearest event. The
    timelines of ``hot_keys``, which are detected automatically if not provided, are split into blocks.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(key, df, events)
    # On equal timestamps, _rank sorts the event into the row's window frame, making the match inclusive.
    tagged_rows = df.withColumns({"_at": col(row_time), "_rank": lit(0)})
    tagged_events = events.filter(isnotnull(key) & isnotnull(event_time)).select(
        key,
        col(event_time).alias("_at"),
        lit(1 if forward else -1).alias("_rank"),
        struct(event_time, *take).alias("_event"),
    )
    event, nearest = col("_event"), col("_nearest")
    nearest_agg = (
        Running(F.min, event, Frame.AFTER)
        if forward
        else Running(F.max, event, Frame.BEFORE)
    )
    timeline = with_running_aggregates_per_key(
        union_by_name([tagged_rows, tagged_events]),
        key,
        ["_at", "_rank"],
        hot_keys,
        _nearest=nearest_agg,
    )

    if within is not None:
        nearest = when(F.abs(nearest[event_time] - col("_at")) <= within, nearest)
    event_columns = [nearest[name].alias(name) for name in (event_time, *take)]
    return timeline.filter(col("_rank") == 0).select(*df.columns, *event_columns)
