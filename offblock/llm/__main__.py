"""Run a job on a corpus folder: ``python -m offblock.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import tempfile
from collections.abc import Sequence

from offblock.llm import jobs
from offblock.session import build_session
from offblock.sources import scratch

JOBS = (
    jobs.main_texts,
    jobs.languages,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.document_digests,
    jobs.simhash_groups,
    jobs.source_mix,
    jobs.formatted_conversations,
    jobs.sentencepiece_round_trip,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "offblock.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet, pages.parquet and so on",
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    scratch.set_local_fallback_folder(tempfile.gettempdir())
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
