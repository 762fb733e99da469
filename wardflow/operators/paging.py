"""Offset-based pagination for DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from wardflow.operators.ordering import with_position

MAX_PAGE_SIZE = 500

# A top-k sends the first offset + limit rows of every partition to one task, so it is only used for early pages.
MAX_TOP_K = 2_000


def take_page(
    df: DataFrame, order: Sequence[Column | str], limit: int, offset: int = 0
) -> DataFrame:
    """Sort by `order`, skip `offset` rows and return up to `limit` rows, each with its 1-based `position`."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE_SIZE}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must be 0 or more, got {offset}")
    if offset + limit > MAX_TOP_K:
        on_page = col("position").between(offset + 1, offset + limit)
        return with_position(df, order).filter(on_page).orderBy("position").limit(limit)

    entry = struct(struct(*order).alias("key"), struct(*df.columns).alias("row"))
    page_df = (
        df.orderBy(*order)
        .offset(offset)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return page_df.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + offset + 1).cast("long").alias("position")
    )


def page_number(position: Column, page_size: int) -> Column:
    """Return the 1-based number of the page containing `position`."""
    return ceil(position / page_size)


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.select(count("*")).scalar()
