"""Tests for source readers, the table store and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offblock.checks import CheckFailed, collect_bounded
from offblock.prepare import jobs
from offblock.prepare.text_tables import TextSource, load_text_tables
from offblock.sources import delimited, schemas, scratch, upstream
from offblock.sources import store as store_module
from offblock.sources.footers import SchemaMismatch
from offblock.sources.local import from_rows
from offblock.sources.raw import RawSources
from offblock.sources.store import TableStore
from tests import made_up
from tests.support import (
    split_into_landing_files,
    assert_matches_reference,
    assert_same_rows,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_reads_multi_file_source_and_registers_view(spark, messy, tmp_path):
    flights = made_up.generate_messy_sources()["flights"]
    for file_index in range(3):
        made_up.write_file(
            tmp_path / f"part-{file_index}.parquet", "flights", flights[file_index::3]
        )
    split_sources = RawSources(spark, messy, {"flights": f"{tmp_path}/part-*.parquet"})
    assert_same_rows(
        jobs.raw_sources_load(spark, split_sources),
        jobs.raw_sources_load(spark, messy).collect(),
    )
    assert spark.sql("SELECT count(*) FROM flights").first()[0] == len(flights)


def test_schema_mismatch_lists_all_missing_and_mistyped_columns(spark, messy, tmp_path):
    airports = RawSources(spark, messy)["airports"]
    airports.drop("longitude").withColumn("latitude", F.lit("north")).write.parquet(
        f"{tmp_path}/airports.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="latitude is string, expected double; column longitude is missing",
    ):
        RawSources(spark, str(tmp_path))["airports"]


def test_reads_csv_source_with_columns_in_any_order(spark, tmp_path):
    header = ",".join(["EXTRA", *reversed(schemas.AIRPORTS.names)]).upper()
    (tmp_path / "master.csv").write_text(
        f'{header}\nx,1,-75.5,40,,US,"Alder, QX","The ""Old"" Field",01A,1,11\n'
    )
    airports = RawSources(spark, "unused", {"airports": f"{tmp_path}/master.csv"})[
        "airports"
    ]
    assert airports.schema == schemas.AIRPORTS
    assert_same_rows(
        airports,
        [(11, 1, "01A", 'The "Old" Field', "Alder, QX", "US", None, 40.0, -75.5, 1)],
    )


@pytest.mark.parametrize("job", [jobs.raw_sources_load, jobs.flights_clean])
@pytest.mark.parametrize("flaw", ["is missing", "is string, expected int"])
def test_schema_mismatch_in_later_file_reports_file_path(
    spark, messy, tmp_path, job, flaw
):
    sources = split_into_landing_files(spark, messy, tmp_path / "a b")
    second_file = tmp_path / "a b" / "flights" / "1.parquet"
    table = pq.read_table(second_file).drop_columns("cancelled")
    pq.write_table(
        (
            table
            if flaw == "is missing"
            else table.append_column("cancelled", table["origin"])
        ),
        second_file,
    )
    with pytest.raises(
        SchemaMismatch, match=f"a b/flights/1.parquet: column cancelled {flaw}"
    ):
        job(spark, sources)


def test_reads_partition_column_from_directory_names(spark, messy, tmp_path):
    flights = RawSources(spark, messy)["flights"]
    flights.write.partitionBy("year").parquet(f"{tmp_path}/flights.parquet")
    assert_matches_reference(
        jobs.flights_clean(spark, str(tmp_path)), "flights_clean", messy
    )


def test_reads_source_with_custom_delimiter(spark, messy, tmp_path):
    airports = RawSources(spark, messy)["airports"]
    delimited.write_text(airports, f"{tmp_path}/text", "|")
    assert_same_rows(
        RawSources(spark, "", {"airports": f"{tmp_path}/text/*.csv"}, "|")["airports"],
        airports.collect(),
    )


def test_text_round_trip_preserves_delimiters_quotes_and_newlines(spark, tmp_path):
    texts = [
        "a;b,c",
        ' "quoted" ',
        '"',
        '""',
        "one\ntwo",
        "one\r\ntwo\r",
        "back\\slash\\",
        " ",
        "#",
        "Ž",
        "",
        None,
    ]
    df = from_rows(
        spark,
        [(key / 3 * 1e10, text) for key, text in enumerate(texts)],
        "Key double, text string",
    )
    delimited.write_text(df.repartition(3), f"{tmp_path}/text", ";")
    loaded_df = delimited.read_text(spark, f"{tmp_path}/text", ";")
    assert loaded_df.dtypes == [("key", "double"), ("text", "string")]
    assert_same_rows(loaded_df, [(key, text or None) for key, text in df.collect()])


def test_infers_first_type_that_fits_all_values(spark, tmp_path):
    lines = [
        "A;b.c;d;e;f;g;h",
        "+7;1;1;2019-02-28;2019-02-28;1;",
        '007;3000000000;-.5E1;"";2019-02-30; 2;',
    ]
    (tmp_path / "values.txt").write_text("\r\n".join(lines))
    profile_df = load_text_tables(
        spark, [TextSource("values", f"{tmp_path}/*.txt", ";")], f"{tmp_path}/out"
    )
    assert_same_rows(
        profile_df.drop("source_table", "row_count"),
        [
            ("a", "int", 0, 1, None),
            ("b.c", "bigint", 0, 2, None),
            ("d", "double", 0, 2, None),
            ("e", "date", 1, 1, None),
            ("f", "string", 0, 2, 20),
            ("g", "string", 0, 2, 3),
            ("h", "string", 2, 0, 0),
        ],
    )
    assert TableStore(spark, f"{tmp_path}/out").read("values").first()[:4] == (
        7,
        1,
        1.0,
        date(2019, 2, 28),
    )
    assert (
        delimited.read_text(spark, f"{tmp_path}/*.txt", ";", infer_types=False).first()[
            0
        ]
        == "+7"
    )


def test_airport_csv_load_quarantines_malformed_lines(spark, messy, tmp_path):
    (tmp_path / "export.csv").write_text(
        "\n".join(made_up.AIRPORT_CSV_LINES), encoding="utf-8"
    )
    sources = RawSources(spark, messy, {"airport_lines": f"{tmp_path}/export.csv"})
    loaded_df = jobs.airport_csv_load(spark, sources, f"{tmp_path}/out")
    reasons = {
        row.line_no: row.reason
        for row in TableStore(spark, f"{tmp_path}/out")
        .read("airport_export_quarantine")
        .collect()
    }

    assert_same_rows(
        loaded_df.select("line_no", "latitude"),
        [(2, 40.0), (3, 40.0), (5, None), (6, 1.0)],
    )
    assert sorted(reasons) == list(range(8, len(made_up.AIRPORT_CSV_LINES) + 1))
    assert [reasons[line_no] for line_no in (8, 10, 12, 14)] == [
        "not 10 fields",
        "no airport_seq_id",
        "broken quoting",
        "latitude is not a fitting number",
    ]


def test_ingest_casts_columns_and_assigns_ids_in_load_order(spark, tmp_path):
    null_columns = [
        f"string(NULL) AS {name.upper()}" for name in schemas.WEATHER.names[4:]
    ]
    for station in (1, 2):
        columns = [
            f"{station} AS STATION",
            "timestamp_seconds(id * 3600) AS DATE",
            "'40.5' AS LATITUDE",
            "1 AS UNUSED",
            *null_columns,
        ]
        upstream.ingest(
            spark.range(0, 4, numPartitions=2).selectExpr(*columns),
            "weather",
            f"{tmp_path}/weather.parquet",
        )
    reports = sorted(RawSources(spark, str(tmp_path))["weather"].collect())

    assert len({report.obs_id for report in reports}) == 8
    assert [report.station for report in reports] == ["1"] * 4 + ["2"] * 4
    assert (reports[1].date, reports[1].latitude) == (datetime(1970, 1, 1, 1), 40.5)


def test_failed_transaction_rolls_back_tables_and_notes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="made up"), store.transaction() as txn:
        txn.notes["done"] = True
        assert ids(txn.write("numbers", spark.range(5))) == [0, 1, 2, 3, 4]
        assert ids(TableStore(spark, str(tmp_path)).read("numbers")) == [0, 1]
        txn.write(
            "other", spark.range(1).selectExpr("int(raise_error('made up')) AS id")
        )

    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (list(reader), reader.notes, ids(reader.read("numbers"))) == (
            ["numbers"],
            {},
            [0, 1],
        )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.save("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("numbers", spark.range(2))
    assert ids(TableStore(spark, str(tmp_path)).read("numbers")) == [0]


def test_append_and_replace_write_one_file_per_small_partition(spark, tmp_path):
    df = spark.range(600_000).selectExpr("id", "md5(string(id)) AS text")
    store = TableStore(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.append("added", df, F.expr("id % 20"))
        txn.replace_partitions("replaced", df, F.expr("id % 20"))
    assert [
        (len(store.read(name).inputFiles()), store.read(name).count()) for name in store
    ] == [(20, 600_000)] * 2


def test_partitions_are_replaced_appended_to_and_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    store = TableStore(spark, str(tmp_path))
    parity = F.expr("id % 2")
    with store.transaction() as txn:
        txn.write_partitioned("numbers", spark.range(4), parity)
        even_folders = txn.folders("numbers", [0])
        txn.replace_partitions("numbers", spark.range(5, 6), parity)
        assert ids(
            txn.append("numbers", spark.range(7, 8), parity).read("numbers")
        ) == [7]
        assert len(txn.folders("numbers", [1])) == 2
        txn.append("numbers", spark.range(9, 10), parity)

    assert ids(store.read("numbers")) == [0, 2, 5, 7, 9]
    assert (store.folders("numbers", [0]), len(store.folders("numbers", [1]))) == (
        even_folders,
        1,
    )
    assert ids(store.read("numbers", [7])) == []


def test_store_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "RETAINED_COMMITS", 2)
    previous_store = TableStore(spark, str(tmp_path))
    previous_store.save("numbers", spark.range(1))
    store = TableStore(spark, str(tmp_path))
    for row_count in range(2, 6):
        store.save("numbers", spark.range(row_count))
    assert sorted(
        spark.read.parquet(folder).count() for folder in store.superseded()
    ) == [1, 4]
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 5


def test_current_path_contains_only_latest_run_output(
    spark, small, empty, messy, tmp_path
):
    unrelated_file = tmp_path / "flights_clean" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not the job's")
    for data_dir in (small, empty, messy):
        jobs.flights_clean(spark, data_dir, str(tmp_path))
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/flights_clean/current"), "flights_clean", messy
    )
    assert (
        len(TableStore(spark, str(tmp_path)).superseded()) == 2
        and unrelated_file.exists()
    )


def test_crash_between_commit_and_swap_loses_no_data(spark, tmp_path, monkeypatch):
    TableStore(spark, str(tmp_path)).save("numbers", spark.range(1))
    first_reader = TableStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableStore, "_make_current", lambda *args: 1 / 0)
        TableStore(spark, str(tmp_path)).save("numbers", spark.range(2))
    second_reader = TableStore(spark, str(tmp_path))
    assert (ids(first_reader.read("numbers")), ids(second_reader.read("numbers"))) == (
        [0],
        [0, 1],
    )
    TableStore(spark, str(tmp_path)).save("numbers", spark.range(3))
    assert (
        ids(second_reader.read("numbers")),
        ids(spark.read.parquet(f"{tmp_path}/numbers/current")),
    ) == ([0, 1], [0, 1, 2])


def test_job_removes_scratch_files_after_saving_output(spark, messy, tmp_path):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    assert not jobs.flights_with_weather(spark, messy, str(tmp_path)).isEmpty()
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        file = Path(
            scratch.materialize(spark.range(1), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_SETTING)
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(CheckFailed):
        collect_bounded(spark.range(4), 3, "numbers")
