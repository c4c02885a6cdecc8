"""Parse delimited text stored in a column into records and fields.

``from_csv`` parses a single record and does not expose its field count, so whole files are split with regular
expressions. All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_empty_array


def _field_pattern(separator: str) -> str:
    return rf'(?:"[^"]*+")*+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+'


def split_records(text: Column | str, separator: str) -> Column:
    """Split file contents into raw records, dropping the byte-order mark and empty lines."""
    field_pattern = _field_pattern(separator)
    record_pattern = (
        rf"({field_pattern}(?:{re.escape(separator)}{field_pattern})*+)(?:\r?\n|\z)"
    )
    records = F.regexp_extract_all(
        F.regexp_replace(text, "\\A\ufeff", ""), F.lit(record_pattern), 1
    )
    return coalesce_empty_array(F.array_remove(records, ""))


def split_fields(record: Column | str, separator: str) -> Column:
    """Split a raw record into fields and unquote them, without trimming whitespace."""
    pattern = f"({_field_pattern(separator)}){re.escape(separator)}"
    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(separator)), F.lit(pattern), 1),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
