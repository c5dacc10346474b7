"""Command-line interface: one subcommand per job, plus ingestion, scoring and store inspection commands."""

from __future__ import annotations

import argparse
import inspect
import logging
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.catalog import JOBS
from offblock.models import deployment
from offblock.prepare.text_tables import TextSource, load_text_tables
from offblock.session import build_session
from offblock.sources import schemas, scratch, upstream
from offblock.sources.raw import RawSources
from offblock.sources.store import TableStore
from offblock.streaming.alerts import read_flight_stream, raise_alerts
from offblock.streaming.runner import StreamJob

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    scratch.set_local_fallback_folder(tempfile.gettempdir())
    result = options.command(build_session(options.master, dict(options.conf)), options)
    if result is not None and options.show:
        result.show(options.show, truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.name]
    sources = RawSources(spark, options.data, dict(options.source), options.separator)
    job_kwargs = {name: getattr(options, name) for name in _get_job_parameters(job)}
    if "output" in inspect.signature(job).parameters:
        return job(spark, sources, options.output, **job_kwargs)
    result = job(spark, sources, **job_kwargs)
    return (
        TableStore(spark, options.output).save(options.name, result)
        if options.output
        else result
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append an upstream Parquet batch of flights or weather to its source, assigning ids and casting types."""
    upstream.ingest(
        spark.read.parquet(options.delivery),
        options.feed,
        f"{options.data}/{options.feed}.parquet",
    )


def _load_text(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load delimited text files with a header into a store table and describe its columns."""
    source = TextSource(
        options.table, options.pattern, options.separator, options.infer_types
    )
    return load_text_tables(spark, [source], options.store)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score new flights with a saved model and write the results to the store as model_scores."""
    store = TableStore(spark, options.store)
    model = deployment.load(store, options.model)
    return store.save(
        "model_scores", deployment.score(model, spark.read.parquet(options.flights))
    )


def _stream_alerts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream flights from a directory, score them with the saved model, and write live_alerts to the store."""
    job = StreamJob(TableStore(spark, options.store), "live_alerts", options.interval)
    return raise_alerts(job, read_flight_stream(job, options.flights))


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the tables in a store and their current Parquet directories."""
    store = TableStore(spark, options.store)
    if options.superseded:
        print(*store.superseded(), sep="\n")
        return
    for table in store:
        print(table, *store.folders(table), sep="\n    ")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL against the tables in a store."""
    store = TableStore(spark, options.store)
    for table in store:
        store.read(table).createOrReplaceTempView(table)
    return spark.sql(options.statement)


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job's keyword-only parameters that can be set from the CLI, with their defaults."""
    keyword_params = [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind == param.KEYWORD_ONLY
    ]
    cli_params = [
        param
        for param in keyword_params
        if param.default is param.empty or isinstance(param.default, int | float | None)
    ]
    return {param.name: param.default for param in cli_params}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_source_pattern(text: str) -> tuple[str, str]:
    name, pattern = _parse_key_value(text)
    if name not in schemas.BY_SOURCE:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(schemas.BY_SOURCE)}"
        )
    return name, pattern


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "offblock", description="Flight punctuality analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, doc_source: Callable[..., object] | None = None
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source or command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(name=name, command=command)
        subparser.add_argument(
            "--master", help="Spark master; left to spark-submit if not given"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="Spark setting as NAME=VALUE",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        return subparser

    for name, job in JOBS.items():
        _add_job_arguments(add_command(name, _run_job, job), job)

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("feed", choices=upstream.FEEDS)
    ingest_parser.add_argument("delivery", help="path pattern of the published files")
    ingest_parser.add_argument("--data", required=True, help="folder of the sources")

    score_parser = add_command("score", _score)
    alerts_parser = add_command("alerts", _stream_alerts)
    tables_parser = add_command("tables", _list_tables)
    sql_parser = add_command("sql", _run_sql)
    text_parser = add_command("load-text", _load_text)
    for subparser in (
        score_parser,
        alerts_parser,
        tables_parser,
        sql_parser,
        text_parser,
    ):
        subparser.add_argument("store", help="the output folder of earlier jobs")
    for subparser in (score_parser, alerts_parser):
        subparser.add_argument(
            "flights", help="Parquet folder of flights with their weather"
        )
    alerts_parser.add_argument(
        "--interval", help="keep running and look for new files this often"
    )
    score_parser.add_argument(
        "--model", default=deployment.DEFAULT_MODEL, help="name of the saved model"
    )
    tables_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer in use instead",
    )
    sql_parser.add_argument("statement")
    text_parser.add_argument("table")
    text_parser.add_argument("pattern", help="path pattern of the text files")
    text_parser.add_argument("--separator", default=",")
    text_parser.add_argument(
        "--infer-types", default=True, action=argparse.BooleanOptionalAction
    )
    return parser


def _add_job_arguments(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    command.add_argument(
        "--data",
        required=True,
        help="folder with flights.parquet, weather.parquet and so on",
    )
    command.add_argument(
        "--output", help="folder to store tables in; without it nothing is kept"
    )
    command.add_argument(
        "--source",
        type=_parse_source_pattern,
        action="append",
        default=[],
        help="a source elsewhere, as NAME=PATTERN",
    )
    command.add_argument(
        "--separator", default=",", help="separator of the sources that are text"
    )
    for name, default in _get_job_parameters(job).items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            command.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        elif default is inspect.Parameter.empty:
            command.add_argument(flag, required=True)
        else:
            command.add_argument(
                flag,
                default=default,
                type=type(default or ""),
                help="default: %(default)s",
            )
