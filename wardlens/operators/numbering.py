"""Assign globally ordered row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.storage import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Number rows from ``start`` in ``order_by`` order, in the int column ``output_col``.

    Returns the numbered DataFrame and its row count. Rows are range-partitioned by the sort, and
    only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({output_col}, {_POSITION_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=start)
    )
    row_number_expr = f"int(array({offsets})[{partition_expr}] + ({output_col} & {2**_POSITION_BITS - 1}))"
    return sorted_df.withColumn(output_col, F.expr(row_number_expr)), sum(
        partition_sizes.values()
    )
