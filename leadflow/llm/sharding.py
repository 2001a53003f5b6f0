"""Cut a corpus into shards of nearly equal bytes with sampled splitters.

1. A sample of about ``SAMPLE_ROWS`` keys, drawn with a chance in proportion to
   each record's size, gives quantile boundaries.
2. Records are partitioned by these ranges and sorted within each.
3. Equal texts stay together. Groups of copies that are large against a shard, a bounded
   number, are placed first, each in the emptiest shard. Only a group that fits no shard
   is divided.
4. All other records fill the room that is left. The exact bytes before each record (range
   totals plus a running sum) decide its shard, which subdivides every range that is fuller
   than the sample said.

The key is the text's hash. Copies of a very common text also spread over several ranges by
doc_id, so no task has to sort them all.

A null text counts as an empty one. Repeated rows get slots of their own, rows without a
doc_id come first in their group.
"""

import heapq
import itertools

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table
from leadflow.sources.workspace import new_run_dir, persist

SHARDS = 40
RANGES_PER_SHARD = 4
SAMPLE_ROWS = 16_000
ROW_OVERHEAD = 16
#: A group of copies is large if it takes more than this part of a shard.
LARGE_SHARE = 1 / 64
_NO_ID = -(2**63)


def sampled_splitters(records: DataFrame, ranges: int, n_bytes: int) -> list[tuple[int, int]]:
    """Boundaries (key, doc_id) of ranges of about equal bytes.

    Each record's priority is exponential with its size as the rate, so the rows
    below a limit are a sample weighted by size; the limit sets how many to expect. A boundary's doc_id
    is the least possible one unless the key fills more than one range.
    """
    uniform = (F.xxhash64("doc_id", "key").bitwiseAND((1 << 52) - 1) + 1) / float(1 << 52)
    drawn = records.where(-F.log(uniform) / F.col("size") <= SAMPLE_ROWS / max(n_bytes, 1))
    keys = sorted(tuple(row) for row in drawn.select("key", "doc_id").collect())
    quantiles = sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}) if keys else []
    seen: set[int] = set()
    splitters = []
    for key, doc_id in quantiles:
        splitters.append((key, doc_id if key in seen else _NO_ID))
        seen.add(key)
    return splitters


def range_of(splitters: list[tuple[int, int]]):
    """A column function: how many splitters are not above a (key, doc_id)."""
    keys = np.array([key for key, _ in splitters], np.int64)
    doc_ids = np.array([doc_id for _, doc_id in splitters], np.int64)

    @F.pandas_udf("int")
    def part(key: pd.Series, doc_id: pd.Series) -> pd.Series:
        low, high = (np.searchsorted(keys, key, side) for side in ("left", "right"))
        out = low.copy()
        for first in np.unique(low[low < high]):  # keys that are splitters themselves
            same = (low == first) & (low < high)
            last = np.searchsorted(keys, keys[first], "right")
            out[same] += np.searchsorted(doc_ids[first:last], doc_id[same], "right")
        return pd.Series(out)

    return part


def place_groups(groups: list[tuple[int, int]], shards: int, n_bytes: int) -> tuple[dict[int, list[tuple[int, int]]], list[int]]:
    """Shards of large groups (key, bytes), and where the others go.

    A group has a list of (shard, bytes of the group up to there). The others, in order, go to
    the first shard until their bytes reach the first of the returned limits, and so on.
    """
    fair = -(-n_bytes // shards)
    filled = [(0, shard) for shard in range(shards)]
    places: dict[int, list[tuple[int, int]]] = {}
    for key, size in sorted(groups, key=lambda group: (-group[1], group[0])):
        placed = 0
        while placed < size:
            used, shard = heapq.heappop(filled)
            part = size if size <= fair else min(size - placed, max(fair - used, 1))
            placed += part
            places.setdefault(key, []).append((shard, placed))
            heapq.heappush(filled, (used + part, shard))
    left = n_bytes - sum(size for _, size in groups)
    level, emptiest = 0, sorted(used for used, _ in filled)
    for count in range(1, shards + 1):  # fill the emptiest shards to one level
        level = (left + sum(emptiest[:count])) / count
        if count == shards or level <= emptiest[count]:
            break
    room = {shard: max(0, level - used) for used, shard in filled}
    return places, [int(limit) for limit in itertools.accumulate(room[shard] for shard in range(shards))]


def shard_by_bytes(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to records with the columns doc_id, key, size."""
    spark = records.sparkSession
    given, records = records.columns, records.withColumn("id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    n_bytes = records.agg(F.sum("size")).collect()[0][0] or 0
    large = records.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * shards > LARGE_SHARE * n_bytes)
    places, limits = place_groups([tuple(row) for row in large.collect()], shards, n_bytes)  # at most shards / LARGE_SHARE
    ranged = records.withColumn("part", range_of(sampled_splitters(records, shards * RANGES_PER_SHARD, n_bytes))("key", "doc_id"))
    known = spark.createDataFrame([(key, [s for s, _ in own], [end for _, end in own]) for key, own in places.items()], "key long, shards array<int>, ends array<long>")
    ranged = ranged.join(F.broadcast(known), "key", "left").withColumn("filler", F.when(F.col("ends").isNull(), F.col("size")).otherwise(0))

    # Bytes before each range: of what fills up, and of each large group.
    totals = ranged.groupBy("part", F.when(F.col("ends").isNotNull(), F.col("key")).alias("of")).agg(F.sum("size").alias("bytes"))
    before, sums = [], {None: 0}
    ranges: dict[int, dict] = {}
    for row in totals.collect():  # a row for each range and large group in it
        ranges.setdefault(row.part, {})[row.of] = row.bytes
    for part in sorted(ranges):
        for key in ranges[part].keys() | {None}:
            before.append((part, key, sums.get(key, 0)))
            sums[key] = sums.get(key, 0) + ranges[part].get(key, 0)
    fill_before = spark.createDataFrame([(part, n) for part, key, n in before if key is None], "part int, fill_before long")
    group_before = spark.createDataFrame([row for row in before if row[1] is not None], "part int, key long, group_before long")

    group = Window.partitionBy("part", "key")
    fill = F.sum("filler").over(Window.partitionBy("part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    in_group = F.sum("size").over(group.orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1))
    placed = (
        ranged.join(F.broadcast(fill_before), "part")
        .join(F.broadcast(group_before), ["part", "key"], "left")
        .withColumn("fill", F.col("fill_before") + F.coalesce(fill, F.lit(0)))
        .withColumn("fill", F.min("fill").over(group))
        .withColumn("in_group", F.col("group_before") + F.coalesce(in_group, F.lit(0)))
    )
    reached = F.size(F.filter(F.lit(limits[:-1]).cast("array<long>"), lambda limit: limit <= F.col("fill")))
    own = F.col("shards")[F.size(F.filter("ends", lambda end: end <= F.col("in_group")))]
    placed = placed.withColumn("shard", F.when(F.col("ends").isNull(), reached).otherwise(own).cast("int"))

    # Slots go on from range to range.
    firsts, rows = [], {}
    for row in placed.groupBy("part", "shard").agg(F.count("*").alias("rows")).orderBy("part").collect():  # ranges times shards at most
        firsts.append((row.part, row.shard, rows.get(row.shard, 0)))
        rows[row.shard] = rows.get(row.shard, 0) + row.rows
    firsts = spark.createDataFrame(firsts, "part int, shard int, first long")
    row = F.row_number().over(Window.partitionBy("part", "shard").orderBy("key", "doc_id"))
    slots = placed.join(F.broadcast(firsts), ["part", "shard"]).withColumn("slot", (F.col("first") + row - 1).cast("long"))
    return slots.withColumn("doc_id", F.col("id")).select(*given, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the place in it of every document."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    records = persist(records, new_run_dir(spark, "shard-keys"))
    return shard_by_bytes(records).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
