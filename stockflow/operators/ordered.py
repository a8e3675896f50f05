"""Running totals and row numbers that scale to groups of any size.

A plain window sorts each group in a single task. Here rows are range-partitioned into evenly sized
blocks, the window runs within each block, and the group's total from preceding blocks is added as
an offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from stockflow.functions.windows import before, so_far
from stockflow.operators.joins import null_safe_join, salted_join
from stockflow.operators.partitioning import repartition_by_index
from stockflow.sources.workspace import stage

BLOCK = "block"


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows range-partitioned by the group keys ``by`` and then ``order``, which must have no ties.

    The ``block`` column numbers the consecutive ranges in that sort order.
    """

    rows: DataFrame
    order: Sequence[Column | str]
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ) -> "OrderedBlocks":
        """Range-partition rows into blocks, materializing them because boundaries are sampled."""
        partitioned = rows.repartitionByRange(*by, *order)
        return cls(
            stage(partitioned.withColumn(BLOCK, spark_partition_id()), "blocks"),
            order,
            by,
        )

    def running_total(
        self,
        amount: Column | str,
        output_column: str,
        per_group: DataFrame | None = None,
    ) -> DataFrame:
        """Add the cumulative sum of a non-null ``amount`` per group, including the current row.

        If given, ``per_group`` is inner joined using the block as a salt, sharing the window's
        shuffle. Groups missing from it are dropped.
        """
        block_keys = [*self.by, BLOCK]
        preceding_blocks_window = before(Window.partitionBy(*self.by).orderBy(BLOCK))
        block_offsets = (
            self.rows.groupBy(*block_keys)
            .agg(F.sum(amount).alias("_amount"))
            .select(
                *block_keys,
                F.sum("_amount").over(preceding_blocks_window).alias("_carried")
            )
            .filter(col("_carried").isNotNull())
        )
        if per_group is None:
            df = repartition_by_index(self.rows, BLOCK)
        else:
            df = salted_join(self.rows, per_group, self.by, BLOCK)
        block_window = so_far(Window.partitionBy(*block_keys).orderBy(*self.order))
        # Only a block's first group can have an offset, so at most one row per block is broadcast.
        return (
            null_safe_join(df, broadcast(block_offsets), block_keys, "left")
            .withColumn(
                output_column,
                F.sum(amount).over(block_window) + coalesce("_carried", lit(0)),
            )
            .drop("_carried")
        )

    def row_numbers(self, output_column: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(lit(1), output_column)


def top_k(df: DataFrame, by: str, k: int, *tiebreakers: str) -> DataFrame:
    """Return the ``k`` rows with the largest ``by`` values, nulls last."""
    return sort_by_value(df, by, *tiebreakers).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, *tiebreakers: str) -> DataFrame:
    """Return the ``k`` rows with the smallest ``by`` values, nulls first."""
    return df.orderBy(asc_nulls_first(by), *tiebreakers).limit(k)


def sort_by_value(df: DataFrame, by: str, *tiebreakers: str) -> DataFrame:
    """Sort rows in descending order of ``by``, nulls last."""
    return df.orderBy(desc_nulls_last(by), *tiebreakers)
