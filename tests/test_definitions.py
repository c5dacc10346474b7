"""Test that every job with a reference SQL query matches that query's result."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from offblock import definitions
from offblock.catalog import JOBS
from offblock.incremental.cells import PERIOD_DAYS_SETTING
from offblock.operators.sizes import MIN_CHUNK_ROWS_SETTING, SMALL_BYTES_SETTING
from tests.support import split_into_landing_files, assert_matches_reference, settings

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in definitions.names()]

# For the messy dataset, force the code paths used for large, skewed data.
SETTINGS_BY_DATASET = {
    "small": {},
    "empty": {},
    "messy": {
        SMALL_BYTES_SETTING: 0,
        MIN_CHUNK_ROWS_SETTING: 20,
        PERIOD_DAYS_SETTING: 1,
    },
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Return a future per selected comparison on one dataset. They run concurrently as they mostly wait on Spark."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    stream_sources = split_into_landing_files(
        spark, data_dir, tmp_path_factory.mktemp("landing")
    )

    def compare(name: str) -> None:
        assert_matches_reference(
            JOBS[name](
                spark, stream_sources if name.startswith("stream_") else data_dir
            ),
            name,
            data_dir,
        )

    with settings(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {name: pool.submit(compare, name) for name in reversed(job_names)}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
