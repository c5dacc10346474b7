"""Flag data quality issues in raw flights that would silently cause dropped rows, null timestamps or missing weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import clock
from offblock.operators.keyed import join_lookup
from offblock.prepare.airports import filter_us_records
from offblock.prepare.flights import LATE_MINUTES


def with_rule_violations(flights_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array naming the rules that each raw record violates. It is empty for valid records."""
    rules = {
        "bad_date": clock.parse_iso_date("fl_date").isNull(),
        "bad_dep_time": ~clock.is_time_of_day("crs_dep_time"),
        "bad_arr_time": ~clock.is_time_of_day("crs_arr_time"),
        "unknown_status": F.expr("cancelled IS NULL OR diverted IS NULL"),
        "missing_tail": F.expr("tail_num IS NULL OR tail_num = ''"),
        "missing_label": F.expr("cancelled = 0 AND diverted = 0 AND dep_del15 IS NULL"),
        "label_conflict": F.expr(
            f"(dep_del15 = 1) != (dep_delay_new >= {LATE_MINUTES})"
        ),
        "unknown_origin": F.expr("_known_origin IS NULL"),
        "unknown_dest": F.expr("_known_dest IS NULL"),
    }
    codes_df = filter_us_records(airports_df).select("airport").distinct()
    joined_df = flights_df
    for join_key in ("origin", "dest"):
        joined_df = join_lookup(
            joined_df,
            codes_df.selectExpr(f"airport AS {join_key}", f"true AS _known_{join_key}"),
            [join_key],
        )

    # Use an empty-string placeholder: array_remove supports codegen, whereas filtering nulls from an array does not.
    violations = F.array(
        *[
            F.when(is_violated, name).otherwise("")
            for name, is_violated in rules.items()
        ]
    )
    return joined_df.withColumn("broken_rules", F.array_remove(violations, "")).drop(
        "_known_origin", "_known_dest"
    )
