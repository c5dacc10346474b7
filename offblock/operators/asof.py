"""Backward as-of join: match each row to the latest reading for its key at or before its time.

Joining on the key and filtering on a range would produce a cross product within each key. Instead, rows and
readings are unioned and sorted, and readings are forward-filled onto the rows. To spread a hot key across
tasks, its timeline is split into *chunks*, each a fixed number of ticks (integer time units) long:

1. a pass over the key and time columns finds each chunk's last reading, and from that the one valid at its start;
2. rows and readings are shuffled by chunk, with boundary readings replicated to the later chunks that need them;
3. if either side has more rows in a chunk than the chunk has ticks, they are first deduplicated to one per tick.

The chunk length therefore bounds every window partition, regardless of skew. Both inputs are scanned more than
once, so they should be cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.operators.keyed import join_lookup, get_latest_per_key
from offblock.operators.ordered import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)
from offblock.operators.sizes import broadcast_if_small
from offblock.sources.scratch import materialize


@dataclass(frozen=True)
class AsOfJoin:
    """Matches each row to the latest reading with the same ``key`` where ``taken <= asked``.

    ``asked`` and ``taken`` name the time columns of the rows and the readings. Both hold integers with the same
    epoch and unit, such as minutes. Ties on time go to the reading with the highest ``precedence``. If
    ``last_holds`` is False, a reading is valid only until the next one and a key's last reading never matches,
    as in a join on bounded validity intervals. Readings more than ``max_age`` ticks old are rejected.
    """

    key: str
    asked: str
    taken: str
    precedence: Sequence[str]
    last_holds: bool = True
    max_age: int | None = None
    ticks_per_piece: int = 1 << 16

    def join(
        self, df: DataFrame, readings: DataFrame, outputs: Mapping[str, Column]
    ) -> DataFrame:
        """Return each row exactly once, adding ``outputs`` evaluated on its reading, or on nulls if unmatched.

        The expressions are never evaluated on unmatched readings. Rows with a null key or time never match
        and skip the shuffle.
        """
        readings = readings.filter(
            f"{self.key} IS NOT NULL AND {self.taken} IS NOT NULL"
        )
        is_joinable = F.expr(f"{self.key} IS NOT NULL AND {self.asked} IS NOT NULL")
        no_match = F.lit(None).cast(readings.schema.simpleString()).alias("_match")
        resolved = _flatten_matches(
            df.filter(~is_joinable).select(F.expr("struct(*) AS _row"), no_match),
            outputs,
        )
        df = df.filter(is_joinable)

        chunks = materialize(self._pieces(df, readings), "asof-pieces")
        max_rows, max_readings = chunks.selectExpr(
            "zeroifnull(max(_rows))", "zeroifnull(max(_readings))"
        ).first()
        if max_readings > self.ticks_per_piece:
            regular, skewed = self._divide(
                readings,
                self.taken,
                chunks.filter(f"_readings > {self.ticks_per_piece}"),
            )
            readings = regular.union(
                get_latest_per_key(skewed, [self.taken, self.key], self.precedence)
            )
        if max_rows > self.ticks_per_piece:
            skewed_chunks = chunks.filter(f"_rows > {self.ticks_per_piece}")
            df, skewed = self._divide(df, self.asked, skewed_chunks)
            matches = self._match(
                skewed.select(self.asked, self.key).distinct(),
                readings,
                skewed_chunks,
                outputs,
            )
            resolved = resolved.union(
                join_lookup(skewed, matches, [self.asked, self.key])
            )
        return self._match(df, readings, chunks, outputs).union(resolved)

    def _piece_of(self, time_column: str) -> str:
        return f"{time_column} DIV {self.ticks_per_piece}"

    def _pieces(self, df: DataFrame, readings: DataFrame) -> DataFrame:
        """Summarize each key and chunk: counts, times of the boundary readings, and time of the key's last reading."""
        row_chunks = df.selectExpr(
            self.key,
            f"{self._piece_of(self.asked)} AS _piece",
            "true AS _is_row",
            "NULL AS _tick",
        )
        window = Window.partitionBy(self.key).orderBy("_piece")
        return (
            row_chunks.union(
                readings.selectExpr(
                    self.key, self._piece_of(self.taken), "false", self.taken
                )
            )
            .groupBy(self.key, "_piece")
            .agg(
                F.expr("count_if(_is_row) AS _rows"),
                F.expr("count_if(NOT _is_row) AS _readings"),
                F.expr("max(_tick) AS _closing"),
            )
            .withColumn("_opening", F.max("_closing").over(preceding_frame(window)))
            .withColumn("_last", F.max("_closing").over(unbounded_frame(window)))
        )

    def _divide(
        self, df: DataFrame, time_column: str, skewed_chunks: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split one side of the join into the rows outside the skewed chunks and the rows inside them."""
        chunked = df.selectExpr("*", f"{self._piece_of(time_column)} AS _piece")
        join_keys = [self.key, "_piece"]
        lookup = broadcast_if_small(skewed_chunks.select(*join_keys))
        regular, skewed = (
            chunked.join(lookup, join_keys, how).select(*df.columns)
            for how in ("left_anti", "left_semi")
        )
        return regular, skewed

    def _route(self, readings: DataFrame, chunks: DataFrame) -> DataFrame:
        """Assign readings to chunks, replicating boundary readings and tagging them with their key's ``_last``."""
        boundary_times = f"explode(array(_opening, _closing)) AS {self.taken}"
        routes = chunks.filter("_rows > 0").selectExpr(
            self.key, boundary_times, "_piece", "_last"
        )
        routed = readings.join(
            broadcast_if_small(routes), [self.taken, self.key], "left"
        )
        return routed.withColumn(
            "_piece", F.expr(f"coalesce(_piece, {self._piece_of(self.taken)})")
        )

    def _match(
        self,
        df: DataFrame,
        readings: DataFrame,
        chunks: DataFrame,
        outputs: Mapping[str, Column],
    ) -> DataFrame:
        """Union both sides and forward-fill the readings within each chunk.

        Each side is packed into a struct column, which is null on the other side's rows.
        """
        chunk_expr = f"{self._piece_of(self.asked)} AS _piece"
        left = df.selectExpr(
            chunk_expr,
            self.key,
            f"{self.asked} AS _tick",
            "true AS _is_row",
            "struct(*) AS _row",
        )
        right = self._route(readings, chunks).selectExpr(
            "_piece",
            self.key,
            f"{self.taken} AS _tick",
            "false AS _is_row",
            "struct(*) AS _reading",
        )
        precedence = [f"_reading.{name}" for name in self.precedence]
        window = Window.partitionBy("_piece", self.key).orderBy(
            "_tick", "_is_row", *precedence
        )
        conditions = ["_match IS NOT NULL"]
        if self.max_age is not None:
            conditions.append(f"_tick - _match.{self.taken} <= {self.max_age}")
        if not self.last_holds:
            conditions.append(f"NOT _match.{self.taken} <=> _match._last")
        matched = (
            left.unionByName(right, allowMissingColumns=True)
            .withColumn(
                "_match",
                F.last("_reading", ignorenulls=True).over(cumulative_frame(window)),
            )
            .filter("_is_row")
            .selectExpr(
                "_row", f"IF({' AND '.join(conditions)}, _match, NULL) AS _match"
            )
        )
        return _flatten_matches(matched, outputs)


def _flatten_matches(matched: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    return (
        matched.select("_row", "_match.*")
        .withColumns(dict(outputs))
        .selectExpr("_row.*", *outputs)
    )
