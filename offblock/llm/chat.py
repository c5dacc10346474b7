"""Format conversations as training text, with round-trip validation against the original turns.

The text follows this grammar, where content never contains a control string::

    conversation = "<s>" turn*
    turn         = "[INST]" content "[/INST]"                    user
                 | "[REPLY]" content "</s>"                      assistant
                 | "[SYS]" content "[/SYS]"                      system
                 | "[ROLE]" content "[SAYS]" content "[/ROLE]"   custom role and its text

Turns are first rendered verbatim, then parsed and compared with the input. Turns that fail the round trip have their
content escaped: a backslash is inserted after the first character of each control string, including those that
already have backslashes there. The parser removes one backslash.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.batches import make_sliced_udf, sanitize_text
from offblock.operators.ordered import with_cumulative_sums
from offblock.operators.sizes import broadcast_if_small
from offblock.sources.scratch import materialize

TURNS_PER_PART = 256

BOS_TOKEN = "<s>"
LOSS_ROLE = "assistant"

_ROLE_DELIMITERS = {
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
    "system": ("[SYS]", "[/SYS]"),
}
_CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
_ROLE_BY_DELIMITERS = {
    delimiters: role for role, delimiters in _ROLE_DELIMITERS.items()
}

CONTROL_STRINGS = (
    BOS_TOKEN,
    *_CUSTOM_ROLE_DELIMITERS,
    *(token for delimiters in _ROLE_DELIMITERS.values() for token in delimiters),
)
_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_CONTROL_OR_ESCAPED_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(token[0])}\\*{re.escape(token[1:])}" for token in CONTROL_STRINGS
    )
)

_PART_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>, n_turns long, n_escaped long"
_TURN_BATCH_SIZE = 1 << 12


class Turn(NamedTuple):
    role: str
    text: str


class MalformedChatError(ValueError):
    """Raised when text does not follow the chat grammar."""


def escape(content: str) -> str:
    return _CONTROL_OR_ESCAPED_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", content
    )


def unescape(content: str) -> str:
    return _CONTROL_OR_ESCAPED_PATTERN.sub(
        lambda match: match[0].replace("\\", "", 1), content
    )


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]]:
    """Parse a formatted conversation, or one part of it, into turns and their text spans in code points."""
    position = len(BOS_TOKEN) if formatted.startswith(BOS_TOKEN) else 0
    matches = _CONTROL_PATTERN.finditer(formatted, position)
    turns = []
    spans = []
    for opening in matches:
        turn_matches = [
            opening,
            *(
                next(matches, opening)
                for _ in range(2 if opening[0] == _CUSTOM_ROLE_DELIMITERS[0] else 1)
            ),
        ]
        delimiters = tuple(match[0] for match in turn_matches)
        if opening.start() != position or (
            delimiters != _CUSTOM_ROLE_DELIMITERS
            and delimiters not in _ROLE_BY_DELIMITERS
        ):
            break
        role = _ROLE_BY_DELIMITERS.get(delimiters) or unescape(
            formatted[opening.end() : turn_matches[1].start()]
        )
        start = turn_matches[-2].end()
        end = turn_matches[-1].start()
        position = turn_matches[-1].end()
        turns.append(Turn(role, unescape(formatted[start:end])))
        spans.append((start, end))
    if position != len(formatted):
        raise MalformedChatError(f"no complete turn begins at code point {position}")
    return turns, spans


def render(turns: Sequence[Turn], prefix: str = BOS_TOKEN) -> dict[str, object]:
    """Render turns as ``text`` that round-trips exactly, along with ``loss_spans``, ``n_turns`` and ``n_escaped``."""
    rendered = [_format_turn(*turn) for turn in turns]
    escaped_indices = set()
    while (
        spans := _spans_if_round_trips(text := prefix + "".join(rendered), turns)
    ) is None:
        failed_indices = {
            i
            for i, turn in enumerate(turns)
            if not _spans_if_round_trips(rendered[i], [turn])
        }
        if failed_indices <= escaped_indices:
            raise MalformedChatError("escaping does not make these turns read back")
        for i in failed_indices:
            rendered[i] = _format_turn(*map(escape, turns[i]))
        escaped_indices |= failed_indices
    loss_spans = [span for turn, span in zip(turns, spans) if turn.role == LOSS_ROLE]
    return {
        "text": text,
        "loss_spans": loss_spans,
        "n_turns": len(turns),
        "n_escaped": len(escaped_indices),
    }


def format_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text. Other columns are ignored.

    Conversations are split into parts of at most ``turns_per_part`` rows, so no task holds an entire long conversation,
    even if its turn numbers are duplicated or null. Each output row has a zero-based ``part`` index, ``n_parts`` and
    the fields from :func:`render`. Concatenating the parts gives the full conversation. Loss spans cover exactly the
    assistant's text.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are ordered by
    turn (nulls last), then by role and text. Duplicate rows are preserved.
    """

    def render_parts(parts: pa.Array, part_indices: pa.Array) -> pa.Array:
        turn_lists = (
            [Turn(row["role"], row["text"]) for row in part]
            for part in parts.to_pylist()
        )
        results = [
            render(part, "" if index else BOS_TOKEN)
            for part, index in zip(turn_lists, part_indices.to_pylist())
        ]
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        fields = {
            "text": pa.string(),
            "loss_spans": pa.list_(span_type),
            "n_turns": pa.int64(),
            "n_escaped": pa.int64(),
        }
        return pa.array(results, pa.struct(fields))

    section = F.floor(F.col("turn") / turns_per_part).alias("section")
    # Wrap the key in a struct to make joins null-safe.
    group_key = F.struct("conv_id", section, F.lit(0).cast("long").alias("slot")).alias(
        "place"
    )
    content_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    keyed_df = turns_df.select(
        group_key,
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", *content_cols).alias(
            "row"
        ),
    )
    keyed_df = _split_oversized_groups(keyed_df, turns_per_part)
    conversation_window = Window.partitionBy("place.conv_id")
    part_cols = {
        "part": F.row_number().over(
            conversation_window.orderBy(F.asc_nulls_last("place.section"), "place.slot")
        )
        - 1,
        "n_parts": F.count("*").over(conversation_window),
    }
    return (
        keyed_df.groupBy("place")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .join(
            keyed_df.select("place")
            .distinct()
            .withColumns(part_cols)
            .hint("shuffle_hash"),
            "place",
        )
        .withColumn(
            "rendered",
            make_sliced_udf(render_parts, _PART_SCHEMA, _TURN_BATCH_SIZE)(
                "rows", "part"
            ),
        )
        .select("place.conv_id", "part", "n_parts", "rendered.*")
    )


def _split_oversized_groups(keyed_df: DataFrame, max_rows: int) -> DataFrame:
    """Split each oversized ``place`` group into ordered slots of at most ``max_rows`` rows.

    Duplicate rows are aggregated into counts first, and exploded again only after repartitioning by slot.
    """
    skewed_keys_df = materialize(
        keyed_df.groupBy("place")
        .count()
        .filter(F.col("count") > max_rows)
        .select("place"),
        "crowded-turns",
    )
    if skewed_keys_df.isEmpty():
        return keyed_df
    regular_df, skewed_df = (
        keyed_df.join(broadcast_if_small(skewed_keys_df), "place", how)
        for how in ("left_anti", "left_semi")
    )
    counts_df = materialize(
        skewed_df.groupBy("place", "row").agg(F.count("*").alias("copies")),
        "counted-turns",
    )
    split_df = (
        with_cumulative_sums(counts_df, ["place"], ["row"], ["copies"])
        .selectExpr(
            "place", "row", "copies_so_far - copies AS start", "copies_so_far AS stop"
        )
        .withColumn(
            "slot",
            F.expr(
                f"explode(sequence(start DIV {max_rows}, (stop - 1) DIV {max_rows}))"
            ),
        )
        .withColumn(
            "copies",
            F.expr(
                f"int(least(stop, (slot + 1) * {max_rows}) - greatest(start, slot * {max_rows}))"
            ),
        )
        .withColumn("place", F.col("place").withField("slot", F.col("slot")))
        .repartition("place")
    )
    return regular_df.union(
        split_df.select("place", F.explode(F.array_repeat("row", F.col("copies"))))
    )


def _format_turn(role: str, text: str) -> str:
    if role in _ROLE_DELIMITERS:
        return text.join(_ROLE_DELIMITERS[role])
    opening, separator, closing = _CUSTOM_ROLE_DELIMITERS
    return f"{opening}{role}{separator}{text}{closing}"


def _spans_if_round_trips(
    formatted: str, turns: Sequence[Turn]
) -> list[tuple[int, int]] | None:
    try:
        parsed_turns, spans = parse(formatted)
    except MalformedChatError:
        return None
    return spans if parsed_turns == list(turns) else None
