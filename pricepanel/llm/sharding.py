"""Dealing documents to shards of near equal size, equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.storage import stored

#: Rows numbered together.
BLOCK_ROWS = 10_000


def longest_first(groups: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Deals groups, given as (size, number of groups of that size): by falling size, each to the least loaded shard so far.

    Groups of one size are alike, so the shards' parts of them follow each other: the result is (size,
    shard, first, end), with groups of a size numbered from 0. Turns that repeat are taken together.
    """
    loads = [(0, shard) for shard in range(shards)]
    dealt = []
    for size, left in sorted(groups, reverse=True):
        taken = [0] * shards
        while left:
            low, shard = loads[0]
            if left >= shards and max(loads)[0] - low <= size:  # from here on, each gets one in turn
                turns = left // shards
                loads = [(load + turns * size, each) for load, each in loads]
                taken = [n + turns for n in taken]
                left -= turns * shards
                continue
            second = min(loads[1:3], default=(low + left * size, 0))[0]
            more = min(left, max(1, -((low - second) // size)))
            heapq.heapreplace(loads, (low + more * size, shard))
            taken[shard] += more
            left -= more
        first = 0
        for shard, n in enumerate(taken):
            if n:
                dealt.append((size, shard, first, first + n))
            first += n
    return dealt


def _numbered_within(rows: DataFrame, group: str, order: list[str], blocks: int, name: str) -> DataFrame:
    """`rows` with the column `name`: gapless numbers from 0 within each `group`, however many of the rows it has."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(group, "block").count().select(group, "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "block").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(before, [group, "block"]).withColumn(name, F.col("before") + F.col("within")).drop("block", "before", "within")


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """The shard of every document (doc_id, text), with near equal bytes in each and equal texts together.

    A document's size is its text's UTF-8 bytes plus one; null counts as an empty text. Groups of
    equal texts go, largest first, to the least loaded shard. Spark's driver deals numbers of groups by
    size, so its list grows with the different sizes only. A group larger than a shard's share stays
    whole and fills its shard alone as far as possible.

    Columns: doc_id, size, text_crc32, shard, slot (gapless from 0 in each shard). Repeated rows get
    a slot each. An empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        documents.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("content")
        ),
        "sharding",
    )
    groups = stored(rows.groupBy("content").agg(F.sum("size").alias("group_size")), "sharding-groups")
    sizes = groups.groupBy("group_size").count().collect()  # one row for each size
    blocks = 1 + sum(row["count"] for row in sizes) // BLOCK_ROWS
    dealt = documents.sparkSession.createDataFrame(
        longest_first([(row["group_size"], row["count"]) for row in sizes], shards), "group_size long, shard int, first long, end long"
    )
    placed = (
        _numbered_within(groups, "group_size", ["content"], blocks, "number")
        .join(dealt, "group_size")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
        .select("content", "shard")
    )
    placed = stored(rows.join(placed, "content"), "sharded")
    return _numbered_within(placed, "shard", ["doc_id", "content"], blocks, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
