"""Global row numbering without a single-partition window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.workspace import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above bit 33


def with_global_position(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Number the rows 1..n in the given total order.

    The rows are range-partitioned and sorted in parallel; each row takes its
    index inside its sorted partition, plus the number of rows in the earlier
    partitions. Only the per-partition counts (one row per partition, a bound
    fixed by the partition count) are broadcast. The sorted, tagged rows are
    checkpointed so the tags are computed once.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), part == F.col("_part"))
        .withColumn(name, F.col("_start") + local + 1)
        .drop("_mid", "_part", "_start")
    )
