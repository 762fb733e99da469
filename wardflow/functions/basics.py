"""General-purpose column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    explode,
    lit,
    struct,
    to_json,
    when,
)


def array_size_or_zero(array_col: Column | str) -> Column:
    """Return the array size, or 0 if the array is null."""
    return coalesce(array_size(array_col), lit(0)).cast("long")


def array_or_empty(array_col: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array_col, array())


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`, returning 0 when the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def format_decimal(number: Column, decimal_places: int) -> Column:
    """Format a number with fixed decimal places. Unlike `format_string`, this rounds half to even."""
    return call_function("format_number", number, lit("0." + "0" * decimal_places))


def has_text(text: Column) -> Column:
    """Return whether `text` contains any character other than Unicode whitespace, or null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small mapping of literals, returning null if it is missing."""
    return coalesce(
        *[when(key == map_key, lit(value)) for map_key, value in mapping.items()]
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(
        struct(*columns),
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        },
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that Catalyst does not inline it into each downstream use."""
    return explode(array(expr))
