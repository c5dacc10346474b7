"""Parsing of comma-separated strings that pack values with a quality code, such as ``-0011,5``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possible outcomes of parsing a reading, in the order they are checked.
PARSE_STATUSES = ("absent", "marked_missing", "bad_quality", "not_numeric", "usable")

# An optional sign and at most nine digits always fit in an int.
_INTEGER_PATTERN = r"^[+-]?[0-9]{1,9}\z"


def _is_in_sql(expression: str, values: tuple[str, ...]) -> str:
    return f"{expression} IN ({', '.join(map(repr, values))})" if values else "false"


def _isolate_codegen(expression: str) -> Column:
    """Repeat the expression so that subexpression elimination generates a separate method for it.

    The value is unchanged. A dozen fields in one method exceed the JVM's JIT size limit and run interpreted.
    """
    return F.expr(f"greatest({expression}, {expression})")


@dataclass(frozen=True)
class CodedField:
    """Position and validation rules for one value in a coded column.

    Token positions are 1-based. Negative positions count from the end, and out-of-range positions clamp
    to the nearest token. ``within`` first truncates the string to that many leading tokens. Missing-value
    sentinels and quality codes are compared as untrimmed strings, so ``09`` does not match ``9``.
    """

    name: str
    source: str
    value_at: int
    quality_at: int | None
    missing_marks: tuple[str, ...] = ()
    bad_qualities: tuple[str, ...] = ()
    within: int | None = None
    numeric: bool = True

    def value(self) -> Column:
        """Return the decoded value, or null if it is missing or invalid."""
        raw_value = self._piece(self.value_at)
        is_invalid = f"{_is_in_sql(raw_value, ('', *self.missing_marks))} OR {self._is_rejected()} OR {self._is_garbled()}"
        typed_value = f"CAST({raw_value} AS int)" if self.numeric else raw_value
        return _isolate_codegen(f"IF({is_invalid}, NULL, {typed_value})")

    def verdict(self) -> Column:
        """Return the index of the first matching status in ``PARSE_STATUSES``."""
        raw_value = self._piece(self.value_at)
        conditions = (
            f"{self.source} IS NULL OR {raw_value} = ''",
            _is_in_sql(raw_value, self.missing_marks),
            self._is_rejected(),
            self._is_garbled(),
        )
        branches = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(conditions)
        )
        return _isolate_codegen(f"CASE {branches} ELSE {len(conditions)} END")

    def _piece(self, position: int) -> str:
        source_sql = (
            f"substring_index({self.source}, ',', {self.within})"
            if self.within
            else self.source
        )
        substring_sql = f"substring_index({source_sql}, ',', {position})"
        if abs(position) == 1:
            return substring_sql
        return f"substring_index({substring_sql}, ',', {-1 if position > 0 else 1})"

    def _is_rejected(self) -> str:
        return (
            _is_in_sql(self._piece(self.quality_at), self.bad_qualities)
            if self.quality_at
            else "false"
        )

    def _is_garbled(self) -> str:
        return (
            f"{self._piece(self.value_at)} NOT RLIKE r'{_INTEGER_PATTERN}'"
            if self.numeric
            else "false"
        )
