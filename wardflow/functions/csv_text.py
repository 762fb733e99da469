"""Parse CSV content stored in a string column.

`from_csv` requires a single schema for all rows, but each input file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

# Matches a comma followed by a quoted or unquoted field. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_csv_lines(content: Column) -> Column:
    """Split file content into lines, dropping the byte-order mark and any empty or space-only lines."""
    text = when(
        content.startswith("\N{BYTE ORDER MARK}"), substr(content, lit(2))
    ).otherwise(content)
    return F.filter(split(text, r"\r?\n"), lambda line: trim(line) != "")


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and skip the field regex."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
