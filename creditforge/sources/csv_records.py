"""Cast CSV fields to their declared types while preserving raw values that fail to parse.

Spark's typed CSV reader silently nulls invalid values, including ``8033.00`` in an integer column,
and pads or truncates records with the wrong number of fields. To avoid this, fields are read as
strings and cast here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    regexp_extract,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from creditforge.functions.text import matches_fully

# Map of column name to raw value for fields that failed to cast; null if there are none.
MISFITS = "_misfits"
MISFITS_TYPE = "map<string, string>"
# Full raw text of a record with the wrong number of fields; null for well-formed records.
MALFORMED = "_malformed"

_WHOLE_DECIMAL = r"\A *([-+]?[0-9]+)\.0* *\z"
_FLOATING_POINT = (
    r" *(?:[-+]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|Infinity)|NaN) *"
)


def text_schema(file_columns: list[str]) -> StructType:
    """Return an all-string read schema with :data:`MALFORMED` as the corrupt record column."""
    return StructType(
        [StructField(name, StringType()) for name in (*file_columns, MALFORMED)]
    )


def decode_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast raw records to ``schema``, reporting errors in :data:`MALFORMED` and :data:`MISFITS`."""
    raw_df = raw_df.toDF(*schema.names, MALFORMED)
    dtypes = {column.name: column.dataType.simpleString() for column in schema}
    parsed = {
        name: _parse_number(col(name), dtype)
        for name, dtype in dtypes.items()
        if dtype != "string"
    }
    cast_failed = {
        name: value.isNull() & (col(name) != "") for name, value in parsed.items()
    }
    bad_values = array(
        *(when(failed, col(name)) for name, failed in cast_failed.items())
    )
    bad_values_by_column = map_from_arrays(lit(list(parsed)), bad_values)
    cast_errors = map_filter(
        bad_values_by_column, lambda _, raw_value: raw_value.isNotNull()
    )
    has_cast_errors = isnull(MALFORMED) & greatest(lit(False), *cast_failed.values())
    return raw_df.withColumns({**parsed, MISFITS: when(has_cast_errors, cast_errors)})


def _parse_number(text: Column, dtype: str) -> Column:
    if dtype == "double":
        return when(matches_fully(text, _FLOATING_POINT), text.try_cast(dtype))
    return coalesce(
        text.try_cast(dtype), regexp_extract(text, _WHOLE_DECIMAL, 1).try_cast(dtype)
    )
