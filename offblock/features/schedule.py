"""Point-in-time features derived from other flights, using only data available at the prediction cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions import clock
from offblock.operators.keyed import join_lookup
from offblock.operators.ordered import preceding_frame, with_cumulative_sums
from offblock.prepare.flights import LATE_MINUTES, prediction_cutoff, with_previous_leg
from offblock.sources.scratch import materialize

# Lookback window for recent departures.
RECENT_MINUTES = 180

# Cap delays to avoid integer overflow. Any longer delay would end after every cutoff anyway.
_MAX_DELAY = 1 << 50
_MINUTES_PER_CHUNK = 1 << 16

# Actual arrival time of a leg. A scheduled arrival earlier than the departure rolls over to the next day.
_ACTUAL_ARRIVAL_SQL = """
    try_add(
        crs_arr_timestamp + INTERVAL '1' DAY * int(crs_arr_timestamp < crs_dep_timestamp),
        try_multiply(INTERVAL '1' MINUTE, try_cast(arr_delay_new AS bigint))
    )
"""


def with_departure_demand(flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``hour_start`` and the number of scheduled ``departures`` at the origin in that clock hour.

    Both inputs must have parsed dates. The schedule should include cancelled and diverted flights, since they
    were planned.
    """
    join_keys = ["origin", "hour_start"]
    hour_start = clock.timestamp_at_hour("fl_date", "crs_dep_time")
    demand_df = (
        schedule.withColumn("hour_start", hour_start)
        .groupBy(*join_keys)
        .agg(F.expr("count(*) AS departures"))
    )
    return join_lookup(
        flights.withColumn("hour_start", hour_start),
        materialize(demand_df, "demand"),
        join_keys,
    )


def with_carrier_history(legs: DataFrame) -> DataFrame:
    """Add the carrier's ``earlier_flights`` count and ``mean_delay_minutes`` over all prior days.

    Running totals are computed on one row per carrier and day, so window size is bounded by the number of days.
    """
    join_keys = ["op_unique_carrier", "fl_date"]
    prior_days_window = preceding_frame(
        Window.partitionBy("op_unique_carrier").orderBy("fl_date")
    )
    history_df = (
        legs.filter("fl_date IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.expr("count(dep_delay_new) AS flights"),
            F.expr("sum(dep_delay_new) AS minutes"),
        )
        .withColumns(
            {
                "flights": F.sum("flights").over(prior_days_window),
                "minutes": F.sum("minutes").over(prior_days_window),
            }
        )
        .selectExpr(
            *join_keys,
            "flights AS earlier_flights",
            "try_divide(minutes, flights) AS mean_delay_minutes",
        )
    )
    return join_lookup(
        legs, materialize(history_df, "carrier-history"), join_keys
    ).fillna(0, ["earlier_flights"])


def with_known_previous_leg(legs: DataFrame) -> DataFrame:
    """Add the actual arrival time of the aircraft's previous leg, and its outcome only if it landed by the cutoff.

    This also adds ``pr_arr_del15``, which often reflects an arrival after prediction time. ``known_arr_del15``
    avoids that data leakage. ``previous_flight_id`` and ``previous_arrival`` are null for legs without a tail
    number.
    """
    previous_leg_df = with_previous_leg(
        legs,
        pr_arr_del15="arr_del15",
        previous_flight_id="IF(tail_num != '', flight_id, NULL)",
        previous_arrival=f"IF(tail_num != '', {_ACTUAL_ARRIVAL_SQL}, NULL)",
    )
    flagged_df = previous_leg_df.withColumn(
        "is_known", (F.col("previous_arrival") <= prediction_cutoff()).eqNullSafe(True)
    )
    return flagged_df.withColumn(
        "known_arr_del15", F.expr("IF(is_known, pr_arr_del15, NULL)")
    )


def with_origin_backlog(legs: DataFrame) -> DataFrame:
    """Add the cutoff ``two_hour`` and the origin's backlog metrics as of that time (null if the cutoff is null).

    The metrics are ``recent_departures``, their ``recent_late`` count and ``mean_delay_minutes``, and
    ``overdue_flights`` (already late and not yet departed). To avoid a self-join, each flight emits a few increment
    and decrement events, and a running sum per airport gives the metrics at any minute.
    """
    metric_cols = (
        "recent_departures",
        "recent_late",
        "recent_minutes",
        "overdue_flights",
    )
    events_sql = f"""stack(4,
        gone, 1, int(delay >= {LATE_MINUTES}), decimal_delay, 0,
        gone + {RECENT_MINUTES}, -1, -int(delay >= {LATE_MINUTES}), -decimal_delay, 0,
        least(due + {LATE_MINUTES}, gone), 0, 0, NULL, 1,
        gone, 0, 0, NULL, -1
    ) AS (_minute, {", ".join(metric_cols)})"""
    departures_df = (
        legs.filter("crs_dep_timestamp IS NOT NULL AND dep_delay_new IS NOT NULL")
        .withColumn("due", clock.epoch_minute("crs_dep_timestamp"))
        .withColumn(
            "delay", F.expr(f"floor(least(greatest(dep_delay_new, 0), {_MAX_DELAY}))")
        )
        .selectExpr(
            "origin",
            "due",
            "delay",
            "due + delay AS gone",
            "CAST(delay AS decimal(19, 0)) AS decimal_delay",
        )
    )
    cutoffs_df = legs.withColumn("two_hour", prediction_cutoff()).withColumn(
        "_minute", clock.epoch_minute("two_hour")
    )
    deltas_df = (
        departures_df.selectExpr("origin", events_sql, "false AS is_asked")
        .union(
            cutoffs_df.filter("_minute IS NOT NULL").selectExpr(
                "origin", "_minute", *["0"] * len(metric_cols), "true"
            )
        )
        .groupBy("origin", "_minute")
        .agg(
            *[F.sum(name).alias(name) for name in metric_cols],
            F.max("is_asked").alias("is_asked"),
        )
    )
    chunk_id = F.expr(f"_minute DIV {_MINUTES_PER_CHUNK}")
    cumulative_df = with_cumulative_sums(
        materialize(deltas_df, "backlog-changes"),
        ["origin"],
        ["_minute"],
        metric_cols,
        chunk_id,
    )
    backlog_df = cumulative_df.filter("is_asked").selectExpr(
        "origin",
        "_minute",
        "recent_departures_so_far AS recent_departures",
        "recent_late_so_far AS recent_late",
        "try_divide(double(recent_minutes_so_far), recent_departures_so_far) AS mean_delay_minutes",
        "overdue_flights_so_far AS overdue_flights",
    )
    return join_lookup(
        cutoffs_df, materialize(backlog_df, "backlog"), ["origin", "_minute"]
    ).drop("_minute")
