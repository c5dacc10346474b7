"""Rule-based baseline: predict a late departure if the aircraft's previous leg arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.prepare.flights import build_legs, with_previous_leg
from offblock.prepare.model_table import LABEL


def with_prediction(flights: DataFrame) -> DataFrame:
    """Add the baseline's 0/1 ``prediction`` from ``pr_arr_del15``. An unknown previous leg counts as on time."""
    return flights.withColumn("prediction", F.expr("int(int(pr_arr_del15) <=> 1)"))


def score_baseline(raw_flights: DataFrame) -> DataFrame:
    """Return labelled legs with the baseline ``prediction`` and the previous leg's delay in minutes as ``score``."""
    legs = with_previous_leg(
        build_legs(raw_flights), pr_arr_del15="arr_del15", score="arr_delay_new"
    )
    return with_prediction(legs).fillna(0.0, ["score"]).filter(f"{LABEL} IS NOT NULL")
