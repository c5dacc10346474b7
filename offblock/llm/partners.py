"""For each web page, the nearest page on its host that it is no copy of, and the lines that the two share.

The search needs only *outlines*: a hash and a size for each line. They are shuffled into even runs of host and path, so
a large host is spread over many tasks, and most pages find their partner right beside them. Consecutive pages that are
copies of each other form a *group*, which may span any number of runs. Its partner is sent to each of these.
"""

from __future__ import annotations

import functools
import itertools
import os.path
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from offblock.llm.alignment import longest_common_subsequence
from offblock.llm.batches import iter_slices
from offblock.sources.scratch import materialize

Record = dict[str, Any]

SORT_COLUMNS = ("host", "path", "page_id")

_PAGE_BATCH_SIZE = 256
_DIFFERENT_HOST = -1

# An outline's first entry stands for the headlines, and each further one for a line.
_OUTLINE_DTYPE = np.dtype([("hash", "<u8"), ("size", "<u4")])

# Only a group's first page has ``near_before``, and only its last one ``near_after``.
_POSITION_SCHEMA = "run int, host string, copy_group long, near_before int, near_after int, outline binary"

# A page with the same headline that shares more of the text than this is a copy, which shows nothing of the template.
_DUPLICATE_THRESHOLD = 0.6

# How many times further each pass looks, for the pages that are copies of all that they were offered before.
_SEARCH_GROWTH_FACTOR = 8


def encode_outline(headlines: Sequence[str], lines: Iterable[tuple[str, int]]) -> bytes:
    """A page's outline. Each line comes with the size that it counts for in telling whether the page is a copy."""
    entries = [(repr(headlines), sum(map(len, headlines))), *lines]
    return np.array(
        [(xxhash.xxh3_64_intdigest(text.encode()), size) for text, size in entries],
        _OUTLINE_DTYPE,
    ).tobytes()


def map_pages(
    pages: DataFrame,
    function: Callable[[Iterator[Record]], Iterator[Record]],
    largest: str,
    columns: str,
) -> DataFrame:
    """Stream each task's rows through a function, a few at a time by the size of their ``largest`` column."""
    schema = DataType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_slices(batch[largest])
            for row in batch[part].to_pylist()
        )
        results = function(rows)
        while some := list(itertools.islice(results, _PAGE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    apply.__name__ = function.__name__
    return pages.mapInArrow(apply, schema)


def find_partners(outlines: DataFrame) -> DataFrame:
    """One row for each ``digest``: its ``partner_id``, or null, and the positions of the ``shared`` lines.

    The rows are overlapping runs of ``ORDER``, with an ``outline`` and a ``digest`` that only repeated rows share.
    """
    id_type = dict(outlines.dtypes)["page_id"]
    result = f"digest binary, partner_id {id_type}, shared array<int>"
    in_order = outlines.repartition("run").sortWithinPartitions(
        "run", *SORT_COLUMNS, "digest"
    )
    compared = map_pages(
        in_order,
        _against_neighbours,
        "outline",
        f"{result}, page_id {id_type}, {_POSITION_SCHEMA}",
    )
    compared = materialize(compared, "outlines")
    beside = compared.where("shared IS NOT NULL").select(
        "digest", "partner_id", "shared"
    )
    return functools.reduce(
        DataFrame.union, _match_other_groups(compared, result), beside
    )


def _against_neighbours(rows: Iterator[Record]) -> Iterator[Record]:
    """Where each page stands, with groups counted per run, and its partner if it need not look further for one."""
    for _, run in itertools.groupby(rows, key=lambda row: row["run"]):
        before, row, opens, groups = None, None, True, 0
        distinct = (
            next(repeats)
            for _, repeats in itertools.groupby(run, key=lambda row: row["digest"])
        )
        for after in itertools.chain(distinct, [None]):
            near_before = _common_prefix_length(before, row)
            near_after = _common_prefix_length(row, after)
            closes = near_after == _DIFFERENT_HOST or not _are_duplicates(
                row["outline"], after["outline"]
            )
            if row and not row["is_guest"]:
                groups += opens
                ends = {
                    "near_before": near_before if opens else None,
                    "near_after": near_after if closes else None,
                }
                found = _match_nearest(row, (before, after)) if opens and closes else {}
                yield row | ends | found | {"copy_group": groups}
            before, row, opens = row, after, closes


def _common_prefix_length(row: Record | None, other: Record | None) -> int:
    """The length of the common prefix of two paths on one host."""
    if row and other and row["host"] and row["host"] == other["host"]:
        return len(os.path.commonprefix([row["path"], other["path"]]))
    return _DIFFERENT_HOST


def _match_nearest(row: Record, neighbours: Sequence[Record | None]) -> Record:
    """The result with the nearest neighbour that is no copy. Empty if there are some on the host, but only copies."""
    on_host = [
        other
        for other in neighbours
        if _common_prefix_length(row, other) != _DIFFERENT_HOST
    ]
    for other in sorted(on_host, key=lambda other: -_common_prefix_length(row, other)):
        if (shared := _find_shared_lines(row["outline"], other["outline"])) is not None:
            return {"partner_id": other["page_id"], "shared": shared}
    return {} if on_host else {"shared": []}


def _match_other_groups(compared: DataFrame, result: str) -> Iterator[DataFrame]:
    """The results of the pages that have none yet, pass by pass until each has a partner or has tried its host."""
    # One row for each of a bounded number of runs.
    counts = compared.groupBy("run").agg(F.max("copy_group").alias("groups"))
    earlier = counts.select(
        "run",
        (F.sum("groups").over(Window.orderBy("run")) - F.col("groups")).alias(
            "earlier"
        ),
    )
    numbered = compared.join(F.broadcast(materialize(earlier, "earlier-groups")), "run")
    numbered = numbered.withColumn("copy_group", F.expr("copy_group + earlier"))

    waiting = numbered.where("shared IS NULL")
    sides = waiting.groupBy("copy_group").agg(
        F.expr("IF(max(near_before) >= max(near_after), -1, 1) AS side")
    )
    waiting = waiting.select("digest", "run", "host", "copy_group", "outline")
    first = 1
    last = 1
    while not waiting.isEmpty():
        asking = (
            waiting.select("run", "host", "copy_group")
            .distinct()
            .join(sides, "copy_group")
        )
        # Joining by run as well spreads a large group over as many tasks as it has runs.
        pairs = waiting.join(
            _generate_candidates(asking, numbered, first, last),
            ["run", "copy_group"],
            "left",
        )
        tried = map_pages(pairs, _against_offers, "outline", f"{result}, choice long")
        best = F.min_by(F.struct("partner_id", "shared"), F.zeroifnull("choice")).alias(
            "best"
        )
        found = materialize(
            tried.groupBy("digest").agg(best).select("digest", "best.*"), "partners"
        )
        yield found
        waiting = materialize(waiting.join(found, "digest", "anti"), "waiting-pages")
        first = last + 1
        last = last * _SEARCH_GROWTH_FACTOR


def _generate_candidates(
    asking: DataFrame, numbered: DataFrame, first: int, last: int
) -> DataFrame:
    """For each group in each run, its choices of partner from ``first`` to ``last``, as far as its host has them.

    Odd choices lie on the group's nearer ``side``. Another group is represented by the page at its facing end.
    """
    choices = asking.selectExpr("*", f"explode(sequence({first}L, {last}L)) AS choice")
    choices = choices.withColumn(
        "other",
        F.expr("copy_group + IF(choice % 2 = 1, side, -side) * ((choice + 1) DIV 2)"),
    )
    ends = numbered.where("near_before IS NOT NULL OR near_after IS NOT NULL")
    ends = ends.selectExpr(
        "host", "copy_group AS other", "near_before", "near_after", "page_id", "outline"
    )
    facing = choices.join(ends, ["host", "other"]).where(
        "IF(other > copy_group, near_before, near_after) IS NOT NULL"
    )
    return facing.selectExpr(
        "run", "copy_group", "choice", "page_id AS partner_id", "outline AS offered"
    )


def _against_offers(rows: Iterator[Record]) -> Iterator[Record]:
    """The result with each offered page that is no copy. A page that is offered none is past both ends of its host."""
    for row in rows:
        shared = (
            _find_shared_lines(row["outline"], row["offered"]) if row["offered"] else []
        )
        if shared is not None:
            yield row | {"shared": shared}


def _are_duplicates(outline: bytes, other: bytes) -> bool:
    if outline[: _OUTLINE_DTYPE.itemsize] != other[: _OUTLINE_DTYPE.itemsize]:
        return False
    return outline == other or (
        _find_shared_lines(outline, other) is None
        and _find_shared_lines(other, outline) is None
    )


def _find_shared_lines(outline: bytes, other: bytes) -> list[int] | None:
    """The positions of a page's lines that align with the other page, or None if it is a copy of that."""
    own = np.frombuffer(outline, _OUTLINE_DTYPE)
    others = np.frombuffer(other, _OUTLINE_DTYPE)
    shared = longest_common_subsequence(
        own["hash"][1:].tolist(), others["hash"][1:].tolist()
    )
    sizes = own["size"][1:].tolist()
    share = sum(sizes[place] for place in shared) / max(sum(sizes), 1)
    return (
        None
        if own[0] == others[0]
        and share >= (_DUPLICATE_THRESHOLD if own["size"][0] else 1)
        else shared
    )
