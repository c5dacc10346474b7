"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

from pathlib import Path

import pytest

from offblock import cli
from offblock.catalog import JOBS
from offblock.sources.store import TableStore
from tests.support import assert_matches_reference, assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in readme
    ] == []


def test_report_can_be_saved_listed_and_queried(spark, messy, tmp_path, capsys):
    cli.main(
        ["class_balance", "--data", messy, "--output", str(tmp_path), "--show", "0"]
    )
    assert_matches_reference(
        TableStore(spark, str(tmp_path)).read("class_balance"), "class_balance", messy
    )
    cli.main(["tables", str(tmp_path)])
    assert f"{tmp_path}/class_balance/" in capsys.readouterr().out
    cli.main(
        ["sql", str(tmp_path), "SELECT concat(count(*), ' classes') FROM class_balance"]
    )
    assert "3 classes" in capsys.readouterr().out


def test_saved_model_scores_without_raw_sources(spark, messy, tmp_path):
    output_dir = str(tmp_path)
    cli.main(["flights_with_weather", "--data", messy, "--output", output_dir])
    cli.main(
        [
            "saved_model_scoring",
            "--data",
            messy,
            "--output",
            output_dir,
            "--test-year",
            "2018",
        ]
    )
    (flights_dir,) = TableStore(spark, output_dir).folders("flights_with_weather")
    cli.main(["score", output_dir, flights_dir])
    cli.main(["alerts", output_dir, flights_dir])

    store = TableStore(spark, output_dir)
    scores_df, alerts_df = (
        store.read(table).select("flight_id", "probability")
        for table in ("model_scores", "live_alerts")
    )
    assert scores_df.count() == store.notes["rows:flights_with_weather"]
    assert_same_rows(alerts_df, scores_df.collect())
    with pytest.raises(
        FileNotFoundError, match="no model named random_forest, but default"
    ):
        cli.main(["score", output_dir, flights_dir, "--model", "random_forest"])


def test_load_text_overwrites_table_and_superseded_version_is_listed(
    spark, tmp_path, capsys
):
    (tmp_path / "gates.txt").write_text("gate|open\nA1|1\n")
    for _ in range(2):
        cli.main(
            [
                "load-text",
                f"{tmp_path}/out",
                "gates",
                f"{tmp_path}/gates.txt",
                "--separator",
                "|",
                "--show",
                "0",
            ]
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/gates/current"), [("A1", 1)])
    cli.main(["tables", f"{tmp_path}/out", "--superseded"])
    assert capsys.readouterr().out.count("/gates/version-") == 1
