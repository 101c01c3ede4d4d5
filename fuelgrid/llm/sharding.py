"""Deals documents into shards by vector bin packing, balancing bytes, words and rows together.

Documents with equal texts form a group that stays in one shard as far as it fits. Large groups are
placed one by one; small ones are first gathered by hash into bundles. There are a fixed number of
bundles per shard, and only so many groups can exceed a bundle's size, so the placement sees a bounded
number of items however many documents there are. Items go, largest first, to the shard where the dot
product of the item and the shard's remaining room is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid.sources.store import run_store

SHARDS = 40
#: Bundles of small groups per shard; a group above the size of one in any measure is placed by itself.
BUNDLES_PER_SHARD = 128
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Rows that are numbered in one task, about.
ROWS_PER_RUN = 5_000

_MEASURES = ("bytes", "words", "rows")


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; a row of `items` holds its measures as shares of a shard's capacity."""
    room = np.ones((shards, items.shape[1]))
    out = np.empty(len(items), dtype=np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        out[i] = np.argmax(room @ items[i])
        room[out[i]] -= items[i]
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of `docs`; slots count from 0 in each shard.

    Sizes are in UTF-8 bytes with a fixed part per row. A null text counts as an empty one. Repeated rows
    each get a slot. A group larger than a shard's share is split by a hash of the id.
    """
    store = run_store(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store.write(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        (F.regexp_count(text, F.lit(r"\s+")) + 1).cast("long").alias("words"),
    ), "shards", "rows")
    measures = [F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*measures).first()
    share = {m: max(1.0, (total[m] or 0) / shards) for m in _MEASURES}
    groups = rows.groupBy("group").agg(*measures)
    fullest = F.greatest(*(F.col(m) / share[m] for m in _MEASURES))
    large = groups.where(fullest > 1 / BUNDLES_PER_SHARD).select("group", F.ceil(fullest).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("id", "size"), F.col("pieces"))
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * BUNDLES_PER_SHARD))
    items = rows.join(F.broadcast(large), "group", "left").withColumns({
        "own": F.when(F.col("pieces").isNotNull(), F.col("group")), "part": F.when(F.col("pieces").isNotNull(), piece).otherwise(bundle),
    })
    loads = items.groupBy("own", "part").agg(*measures).orderBy("own", "part").collect()
    placed = place(np.array([[r[m] / share[m] for m in _MEASURES] for r in loads]).reshape(-1, 3), shards)
    where = docs.sparkSession.createDataFrame(
        [(r.own, r.part, int(s)) for r, s in zip(loads, placed)], "own_ long, part_ long, shard int"
    )
    runs = (total["rows"] or 0) // (shards * ROWS_PER_RUN) + 1
    dealt = items.join(F.broadcast(where), F.col("own").eqNullSafe(F.col("own_")) & (F.col("part") == F.col("part_"))).select(
        "id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run")
    )
    counts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    at = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32", "size"))
    return dealt.withColumn("at", at).join(offsets, ["shard", "run"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("at") - 1).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of the `documents` table of a folder, with sizes near equal."""
    shards = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
