"""Number rows 1..N in a total order without a single-partition window.

The rows are range-partitioned and sorted on the order columns and frozen
with a reliable checkpoint, so counting and numbering see identical
partitions. Each row's position is its index inside its partition plus the
number of rows in all earlier partitions. Only one small row per partition
reaches the offsets table, and the broadcast holds nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def with_positions(df: DataFrame, order_by: list[str], position: str = "position") -> DataFrame:
    """Add ``position``, numbering rows from 1 in ascending order of ``order_by``.

    ``order_by`` must be a total order for positions to be deterministic.
    """
    frozen = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = frozen.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)).alias(
            "_row"
        ),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        position, (F.col("_offset") + F.col("_row") + 1).cast("bigint")
    )
    return numbered.select(position, *df.columns)
