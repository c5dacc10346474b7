"""Strict parsing of a single CSV line (RFC 4180).

Spark's CSV reader repairs stray quotes and accepts numbers such as ``1d`` or ``NaN``. Loads that
quarantine malformed lines need to detect them, so these expressions accept only the standard format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""
    is_well_formed = rf"{line} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})', 1)"
    unquoted = """IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return F.expr(
        f"IF({is_well_formed}, transform({raw_fields}, raw -> nullif({unquoted}, '')), NULL)"
    )


def starts_with_field(line: str, word: str) -> Column:
    """Check whether the first field, quoted or not, equals ``word``, which must have no special characters."""
    return F.expr(rf"""{line} RLIKE r'^(?:{word}|"{word}")(?:,|\z)'""")


def cast_field(field: str, data_type: DataType) -> Column:
    """Cast the field to a string, finite double or integer. Return null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.expr(field)
    cast_sql = f"try_cast({field} AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType):
        return F.expr(
            f"IF({field} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
        )
    return F.expr(f"IF({field} RLIKE r'{_INTEGER_PATTERN}', {cast_sql}, NULL)")
