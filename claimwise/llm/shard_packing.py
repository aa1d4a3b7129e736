"""Shards of near-equal size: vector bin packing over bytes, tokens and rows.

Documents with equal texts form a group that stays in one shard. Placing every
group one by one would need all of them in one place, so light groups are first
gathered by a hash into a fixed number of cells, and only cells and heavy
groups are placed. A group is heavy from the size of an average cell on, in any
dimension, so there are at most three times as many heavy groups as cells,
whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.stored import stored

#: What is balanced, and how much each counts; bytes decide how long a shard takes to read.
DIMENSIONS = {"bytes": 1.0, "tokens": 0.05, "rows": 0.05}
CELLS_PER_SHARD = 256
#: Rows that are numbered together when slots are dealt out.
NUMBERED_TOGETHER = 2_000


def place(sizes: np.ndarray, shards: int, weights: Sequence[float]) -> np.ndarray:
    """Shard of each item; an item goes where its dot product with what is left of the capacity is highest.

    ``sizes`` has a row per item and a column per dimension. Columns are scaled
    to their weight, larger items go first, and ties go to the lowest shard.
    """
    totals = sizes.sum(axis=0)
    scaled = sizes / np.where(totals > 0, totals, 1) * np.asarray(weights)
    left = np.tile(np.asarray(weights) / shards, (shards, 1))
    placed = np.zeros(len(sizes), dtype=np.int32)
    for item in np.argsort(-scaled.sum(axis=1), kind="stable"):
        shard = int(np.argmax(left @ scaled[item]))
        left[shard] -= scaled[item]
        placed[item] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                  row_overhead: int = 16, cells_per_shard: int = CELLS_PER_SHARD) -> DataFrame:
    """Give every document a shard and a slot in it.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus ``row_overhead``), ``text_crc32``, ``shard`` (from 0) and ``slot``
    (from 0, without gaps in each shard). A null text has no bytes and groups
    with empty ones. Ids may be null or repeat. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    items = stored(docs.select(
        F.col(id_column), (F.octet_length(text) + row_overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("_group"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("_tokens"),
    ), "shard-items")

    cells = shards * cells_per_shard
    groups = items.groupBy("_group").agg(F.sum("size").alias("bytes"), F.sum("_tokens").alias("tokens"),
                                         F.count(F.lit(1)).alias("rows"))
    total = items.agg(F.sum("size").alias("bytes"), F.sum("_tokens").alias("tokens"),
                      F.count(F.lit(1)).alias("rows")).first()
    heavy = F.lit(False)
    for dimension in DIMENSIONS:
        heavy = heavy | (F.col(dimension) * cells > (total[dimension] or 0))
    # A heavy group is a unit of its own; its digest cannot be mistaken for a cell's number.
    unit = F.when(heavy, F.col("_group")).otherwise(F.pmod(F.xxhash64("_group"), F.lit(cells)).cast("string"))
    units = groups.groupBy(unit.alias("_unit"), heavy.alias("_heavy")).agg(
        *[F.sum(dimension).alias(dimension) for dimension in DIMENSIONS]).orderBy("_unit").toPandas()
    units["shard"] = place(units[list(DIMENSIONS)].to_numpy(dtype=float), shards,
                           list(DIMENSIONS.values()))

    spark = docs.sparkSession
    plan = F.broadcast(spark.createDataFrame(
        [(str(u), bool(h), int(s)) for u, h, s in zip(units["_unit"], units["_heavy"], units["shard"], strict=True)],
        "_unit string, _heavy boolean, shard int"))  # at most four times as many rows as cells
    by_group = plan.where("_heavy").select(F.col("_unit").alias("_group"), F.col("shard").alias("_own"))
    by_cell = plan.where("not _heavy").select(F.col("_unit").alias("_cell"), F.col("shard").alias("_shared"))
    placed = (items.join(F.broadcast(by_group), "_group", "left")
              .withColumn("_cell", F.pmod(F.xxhash64("_group"), F.lit(cells)).cast("string"))
              .join(F.broadcast(by_cell), "_cell", "left")
              .withColumn("shard", F.coalesce("_own", "_shared")))

    # Slots: number the rows of small parts of a shard, each from where the parts before it end.
    parts = max(1, (total["rows"] or 0) // (shards * NUMBERED_TOGETHER))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64(id_column, "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_part").count().select(
        "shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy(F.col(id_column), "text_crc32")
    numbered = placed.withColumn("_number", F.row_number().over(within)).join(starts, ["shard", "_part"])
    return numbered.select(id_column, "size", "text_crc32", "shard",
                           (F.col("_start") + F.col("_number") - 1).cast("long").alias("slot"))
