"""Tests comparing the generic operators with brute-force results on random data with nulls, ties and hot keys."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offblock.operators import distributions
from offblock.operators.asof import AsOfJoin
from offblock.operators.correlation import compute_correlations
from offblock.operators.keyed import join_lookup, get_latest_per_key
from offblock.operators.nearest import nearest_join
from offblock.operators.ordered import with_neighbour, with_cumulative_sums
from offblock.operators.polygons import join_containing_polygon
from offblock.operators.sizes import (
    MIN_CHUNK_ROWS_SETTING,
    SMALL_BYTES_SETTING,
    can_broadcast,
)
from offblock.sources.local import from_rows
from tests.support import assert_same_rows, settings

FORCE_LARGE_INPUT_CONF = {SMALL_BYTES_SETTING: 0}
SMALL_CHUNKS_CONF = {MIN_CHUNK_ROWS_SETTING: 5, **FORCE_LARGE_INPUT_CONF}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def ordered_rows(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, None, "a", "é"]),
            rng.choice([None, 7, rng.randrange(-50, 50)]),
            n,
            rng.choice([None, n]),
        )
        for n in range(400)
    ]
    timestamp_expr = (
        "TIMESTAMP_NTZ '2019-03-10 02:30:00' + INTERVAL '0.000001' SECOND * t AS moment"
    )
    return from_rows(spark, rows, "k string, t int, n int, v int").selectExpr(
        "*", timestamp_expr
    )


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("forced", [{}, SMALL_CHUNKS_CONF], ids=["uncut", "cut"])
def test_with_neighbour_matches_window_lag_and_lead(
    spark, ordered_rows, forced, following
):
    expected_col = (F.lead if following else F.lag)("v").over(
        Window.partitionBy("k").orderBy("moment", "n")
    )
    with settings(spark, forced):
        result_df = with_neighbour(
            ordered_rows, ["k"], ["moment", "n"], {"neighbour": "v"}, following
        )
    assert_same_rows(result_df, ordered_rows.select("*", expected_col).collect())


@pytest.mark.parametrize(
    ("forced", "piece"),
    [({}, None), (SMALL_CHUNKS_CONF, None), (FORCE_LARGE_INPUT_CONF, "t DIV 4")],
)
@pytest.mark.parametrize("keys", [["k"], []])
def test_cumulative_sums_match_window_sums(spark, ordered_rows, keys, forced, piece):
    window = Window.partitionBy(*keys)
    expected_df = ordered_rows.select(
        "*", F.sum("v").over(window.orderBy("t", "n")), F.sum("v").over(window)
    )
    with settings(spark, forced):
        result_df = with_cumulative_sums(
            ordered_rows, keys, ["t", "n"], ["v"], F.expr(piece) if piece else None
        )
    assert_same_rows(result_df, expected_df.collect())


def test_single_large_group_is_split_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "string(NULL) AS k", "TIMESTAMP_NTZ '2019-01-01 00:00:00.000001' AS t", "id"
    )
    with settings(
        spark,
        {MIN_CHUNK_ROWS_SETTING: 500, **FORCE_LARGE_INPUT_CONF, **NO_COALESCE_CONF},
    ):
        result_df = with_neighbour(df, ["k"], ["t", "id"], {"before": "id"})
        assert get_largest_partition_fraction(result_df) < 0.3
        assert result_df.filter("before = id - 1").count() == 39_999


def test_hot_key_in_small_file_is_split_with_default_settings(spark, tmp_path):
    spark.range(400_000).selectExpr(
        "'hot' AS k", "id DIV 1000 AS t", "id % 1000 AS n"
    ).write.parquet(f"{tmp_path}/hot")
    df = spark.read.parquet(f"{tmp_path}/hot")
    assert can_broadcast(df)
    assert (
        get_largest_partition_fraction(
            with_neighbour(df, ["k"], ["t", "n"], {"before": "n"})
        )
        < 0.7
    )


@pytest.mark.parametrize("ticks_per_piece", [3, 40, 1 << 16, None])
@pytest.mark.parametrize(
    ("last_holds", "max_age"), [(True, None), (False, None), (True, 5)]
)
def test_asof_join_matches_brute_force(spark, ticks_per_piece, last_holds, max_age):
    rng = random.Random(2)

    def random_timestamp():
        return rng.choice(
            [None, 0, 300, *[rng.randrange(-150, 150)] * 12, rng.randrange(280, 320)]
        )

    readings = [
        (rng.choice(["a", "b", None]), random_timestamp(), i, rng.choice([None, i]))
        for i in range(90)
    ]
    readings += readings[:10]
    rows = [
        (i, rng.choice(["a", "b", "c", None]), random_timestamp()) for i in range(250)
    ]

    def find_asof_match(key, asof_time):
        key_readings = sorted(
            r[1:]
            for r in readings
            if key is not None and r[0] == key and r[1] is not None
        )
        candidates = [
            r for r in key_readings if asof_time is not None and r[0] <= asof_time
        ]
        if (
            not candidates
            or (not last_holds and asof_time >= key_readings[-1][0])
            or asof_time - candidates[-1][0] > (max_age or math.inf)
        ):
            return None, None
        return candidates[-1][1:]

    with settings(spark, FORCE_LARGE_INPUT_CONF if ticks_per_piece else {}):
        result_df = AsOfJoin(
            "k",
            "asked",
            "taken",
            ["number"],
            last_holds,
            max_age,
            ticks_per_piece or 1 << 16,
        ).join(
            from_rows(spark, rows, "id int, k string, asked bigint"),
            from_rows(spark, readings, "k string, taken bigint, number int, v int"),
            {"number": F.col("number"), "v": F.col("v")},
        )
    assert_same_rows(result_df, [(*row, *find_asof_match(*row[1:])) for row in rows])


def test_asof_join_splits_hot_key_across_partitions(spark):
    left_df = spark.range(20_000).selectExpr("'hot' AS k", "id * 100 AS asked")
    right_df = spark.range(2_000).selectExpr(
        "'hot' AS k", "id * 1000 AS taken", "id AS number"
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = AsOfJoin("k", "asked", "taken", ["number"]).join(
            left_df, right_df, {"number": F.col("number")}
        )
        assert get_largest_partition_fraction(joined_df) < 0.3
        assert joined_df.filter("number = asked DIV 1000").count() == 20_000


def test_nearest_join_matches_brute_force(spark):
    rng = random.Random(3)
    sites = [
        (f"s{i:03}", rng.gauss(40, stddev), rng.gauss(-90, stddev))
        for i, stddev in enumerate([0.01, 1, 20] * 60)
    ]
    sites += [
        ("tie-b", 1.0, 0.0),
        ("tie-a", -1.0, 0.0),
        ("tie-c", -1.0, 0.0),
        ("lost", None, 0.0),
    ]
    points = [
        (i, rng.gauss(40, stddev), rng.gauss(-90, stddev))
        for i, stddev in enumerate([0.01, 2, 60] * 40)
    ]
    points += [(-1, 0.0, 0.0), (-2, 5e4, -7e6), (-3, None, 1.0), (-4, *sites[0][1:])]

    def find_nearest_site(y, x):
        if y is None:
            return None, None
        distance, site = min(
            (math.hypot(y - sy, x - sx), site)
            for site, sy, sx in sites
            if sy is not None
        )
        return site, distance

    coordinate_schema = "latitude double, longitude double"
    result_df = nearest_join(
        from_rows(spark, points, f"id int, {coordinate_schema}"),
        from_rows(spark, sites, f"site string, {coordinate_schema}"),
        "site",
    )
    assert_same_rows(
        result_df, [(*point, *find_nearest_site(*point[1:])) for point in points]
    )


def test_point_in_polygon_handles_edges_vertices_and_concavities(spark):
    rings = {
        1: [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)],
        2: [(0, 0), (6, 0), (6, 4), (3, 1), (0, 4), (0, 0)],
    }
    points = [(y / 2, x / 2) for y in range(-1, 10) for x in range(-1, 14)]

    def find_containing_zone(y, x):
        for polygon_id, ring in rings.items():
            edges = [
                (a, b) for a, b in itertools.pairwise(ring) if (a[1] > y) != (b[1] > y)
            ]
            if (
                sum(
                    x < a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1])
                    for a, b in edges
                )
                % 2
            ):
                return f"zone {polygon_id}"
        return None

    polygons_df = from_rows(
        spark,
        [
            (polygon_id, f"zone {polygon_id}", ring)
            for polygon_id, ring in rings.items()
        ],
        "polygon_id int, zone string, ring array<struct<longitude: double, latitude: double>>",
    )
    result_df = join_containing_polygon(
        from_rows(spark, [*points, (None, 1.0)], "latitude double, longitude double"),
        polygons_df,
        ["zone"],
    )
    assert_same_rows(
        result_df,
        [
            *[(*point, find_containing_zone(*point)) for point in points],
            (None, 1.0, None),
        ],
    )


def test_latest_per_key_keeps_entire_row_and_null_join_keys_do_not_match(spark):
    versions_df = from_rows(
        spark,
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x"), (None, 3, "y")],
        "k string, n int, v string",
    )
    latest_df = get_latest_per_key(versions_df, ["k"], ["n"])
    assert_same_rows(latest_df, [("a", 2, None), (None, 3, "y")])
    facts_df = from_rows(spark, [("a",), ("a",), (None,), ("b",)], "k string")
    assert_same_rows(
        join_lookup(facts_df, latest_df, ["k"]),
        [("a", 2, None), ("a", 2, None), (None, None, None), ("b", None, None)],
    )


def test_means_and_medians_are_exact_over_full_int_range(spark):
    rng = random.Random(4)
    full_range_values = [rng.randrange(-(2**31), 2**31) for _ in range(100)]
    df = from_rows(
        spark,
        zip(full_range_values, [-10, *[-11] * 9, *[None] * 90], [None] * 100),
        "wide int, cold int, absent int",
    )
    expected = [
        (
            "wide",
            100,
            statistics.fmean(full_range_values),
            int(statistics.mean(full_range_values)),
            statistics.median_low(full_range_values),
        ),
        ("cold", 10, -10.9, -10, -11),
        ("absent", 0, None, None, None),
    ]
    with settings(spark, FORCE_LARGE_INPUT_CONF):
        assert_same_rows(
            distributions.compute_means_and_medians(df, df.columns), expected
        )


def test_nan_counts_as_missing(spark):
    df = from_rows(
        spark, [(1.0, ""), (math.nan, "NaN"), (None, None)], "x double, text string"
    )
    assert_same_rows(
        distributions.count_nulls(df, df.columns), [("x", 3, 2), ("text", 3, 1)]
    )


def test_histograms_handle_extreme_values_and_constant_columns(spark):
    df = from_rows(
        spark,
        [(-(2**31), 7, None), (0, 7, None), (2**31 - 1, None, None)],
        "wide int, flat int, absent int",
    )
    histograms_df = distributions.compute_histograms(df, df.columns, 4).select(
        "feature", "bin_no", "occurrences"
    )
    expected = [("wide", bin_no, count) for bin_no, count in enumerate([1, 0, 1, 1])]
    assert_same_rows(
        histograms_df,
        expected
        + [("flat", bin_no, count) for bin_no, count in enumerate([0, 0, 2, 0])],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = random.Random(5)
    rows = [
        (1e9 + rng.random(), rng.choice([None, rng.random()]), 0.1, None)
        for _ in range(200)
    ]
    df = from_rows(
        spark, rows, "far double, gappy double, flat double, absent double"
    ).repartition(5)
    correlations = {
        (row.feature_a, row.feature_b): row
        for row in compute_correlations(df, df.columns).collect()
    }
    complete_pairs = np.array([(x - 1e9, y) for x, y, *_ in rows if y is not None])

    assert len(correlations) == 6
    assert correlations["gappy", "far"].pair_count == len(complete_pairs)
    assert correlations["gappy", "far"].correlation == pytest.approx(
        np.corrcoef(complete_pairs.T)[0, 1], abs=1e-12
    )
    assert (
        correlations["flat", "far"].pair_count,
        correlations["flat", "far"].correlation,
    ) == (200, None)
    assert (
        correlations["absent", "far"].pair_count,
        correlations["absent", "far"].correlation,
    ) == (0, None)
