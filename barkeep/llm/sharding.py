"""Deal documents into shards on a consistent-hash ring with bounded loads.

Each shard owns ``replicas`` virtual nodes on a ring of ``CELLS`` positions. A
document hashes to a cell and belongs to the next node clockwise. Every shard takes
``rows / shards`` documents, rounded so that the counts differ by at most one;
documents that meet a full shard continue clockwise to the next shard with room.
So the balance is exact, while most documents keep their shard when shards are
added.

All documents of a cell are alike to the ring, so the walk needs only the counts by
cell: at most ``CELLS`` numbers, whatever the size of the table. The result says
which ranks within each cell go to which shard, and from which slot on; it is joined
back as a small table. Ranks come from a window by cell.

A null text has no bytes; documents that repeat an id share a cell. Input columns
named like a result column are replaced.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep.llm.corpus import read_documents, whole_text

CELLS = 1 << 14
RANGE_SCHEMA = "array<struct<cell:int,low:bigint,high:bigint,shard:int,slot:bigint>>"


def ring_nodes(shards: int, replicas: int) -> list[tuple[int, int]]:
    """The virtual nodes (cell, shard) in ring order."""
    return sorted((zlib.crc32(f"shard {shard} replica {replica}".encode()) % CELLS, shard)
                  for shard in range(shards) for replica in range(replicas))


def deal_cells(counts: dict[int, int], shards: int, replicas: int = 64) -> list[dict]:
    """Ranges of ranks by cell, each with its shard and first slot, from the row count of each cell."""
    nodes = ring_nodes(shards, replicas)
    cells = [cell for cell, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    ranges = []
    for cell in sorted(counts):
        low, node = 0, bisect_left(cells, cell)
        while low < counts[cell]:
            shard = nodes[node % len(nodes)][1]
            taken = min(counts[cell] - low, room[shard] - filled[shard])
            if taken:
                ranges.append({"cell": cell, "low": low, "high": low + taken, "shard": shard, "slot": filled[shard]})
                filled[shard] += taken
                low += taken
            node += 1
    return ranges


def assign_shards(docs: DataFrame, shards: int = 16, replicas: int = 64, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id, size, text_crc32, shard and gapless slot in the shard."""
    cell = F.pmod(F.xxhash64(F.col(id_column), F.lit("ring")), F.lit(CELLS)).cast("int").alias("cell")
    counts = {row["cell"]: row["count"] for row in docs.select(cell).groupBy("cell").count().collect()}
    ranges = json.dumps(deal_cells(counts, shards, replicas))
    dealt = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(ranges), RANGE_SCHEMA))).withColumnRenamed(
        "cell", "of_cell")
    text = whole_text(F.col(text_column))
    sized = docs.select(F.col(id_column).alias("id"), cell, (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    order = Window.partitionBy("cell").orderBy(F.col("id").asc_nulls_last(), "text_crc32", "size")
    ranked = sized.withColumn("rank", F.row_number().over(order) - 1)
    return (ranked.join(F.broadcast(dealt), (F.col("cell") == F.col("of_cell")) & (F.col("rank") >= F.col("low"))
                        & (F.col("rank") < F.col("high")))
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("slot") + F.col("rank") - F.col("low")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of ``documents`` with row counts at most one apart."""
    dealt = assign_shards(read_documents(spark, tables_dir).select("doc_id", "text"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
