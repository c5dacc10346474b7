"""Test data helpers. All texts are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.sources.local import from_rows

VERY_LONG_TEXT = " ".join(f"Word{i * i % 5003} and" for i in range(40_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   WORDS ",
    "two words",
    "ÉCOLE école İ ß     ▁ 漢字 🙂 \U0010fffd \x00 \x1f",
    "<s> </s> <unk> <0x41>",
    "a" * 5000,
    VERY_LONG_TEXT,
]

# Names that the operators use for temporary columns, and names that need quoting.
CLASHING_COLUMNS = (
    "_host",
    "_of_host",
    "_identified",
    "_member",
    "_source",
    "_size",
    "_target",
    "_copy",
    "_mix",
    "_salt",
    "_piece",
    "block",
    "fingerprint",
    "host",
    "label",
    "part",
    "place",
    "rank",
    "root",
    "run",
    "score",
    "size",
    "a.b",
    "c `d`",
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Build a documents DataFrame from rows of ID, text, and optional language and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return from_rows(
        spark, padded, "doc_id long, text string, lang string, source string"
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents from the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    return make_documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (3, "another text"),
            (None, "has no id"),
        ],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in df.collect()} == {
        CLASHING_COLUMNS
    }
