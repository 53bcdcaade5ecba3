"""Sharding by vector bin packing: bytes, tokens (words) and rows are balanced jointly.

Documents with equal texts form a group that stays together. Groups are packed by
their three-dimensional size: the largest first, each into the shard whose residual
capacity has the highest dot product with it. The table that is packed has a fixed
bound: small groups are bundled by hash, and a group too large for one shard's fair
share is split by document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.llm.common import read_documents, staged

SHARDS = 16
WORD = r"[^\x20\x09-\x0D]++"  # counts as a token
BUNDLES_PER_SHARD = 256
# A group is split when it exceeds this part of a shard in any dimension, so at most
# 3 * SHARDS * PARTS_PER_SHARD groups are ever split.
PARTS_PER_SHARD = 64
DIMENSIONS = ("bytes", "tokens", "rows")


def assign(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each item of ``sizes`` (items by dimensions).

    Sizes count as parts of a shard's fair share. The largest item goes first, to the
    shard where the dot product of its size and the residual capacity is highest.
    """
    parts = sizes * shards / np.maximum(sizes.sum(0), 1)
    residual = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-parts.max(1), kind="stable"):
        out[item] = np.argmax(residual @ parts[item])
        residual[out[item]] -= parts[item]
    return out


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and a slot in it for every row of ``documents``.

    A document's size is its UTF-8 bytes plus one; a null text has no bytes. Equal
    texts share a shard unless together they exceed a fixed part of one. Slots count
    from 0 in each shard without gaps. Columns: doc_id, size, text_crc32, law
    (``bytes``: shards are nearly equal in size), shard, slot, grown_shard (null).
    Repeated rows are placed one by one; other columns of ``documents`` are ignored;
    an empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = staged(documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.xxhash64(text).alias("text_group"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    limits = {name: max(1.0, (total[name] or 0) / (shards * PARTS_PER_SHARD)) for name in DIMENSIONS}
    large = (rows.groupBy("text_group").agg(*sums)
             .select("text_group", F.ceil(F.greatest(*(F.col(k) / v for k, v in limits.items()))).alias("parts")).where("parts > 1").collect())
    bundles = shards * BUNDLES_PER_SHARD
    starts, first = [], bundles
    for group in large:
        starts.append((group["text_group"], first, group["parts"]))
        first += group["parts"]
    split = spark.createDataFrame(starts, "text_group long, first long, parts long")
    bundled = rows.join(F.broadcast(split), "text_group", "left").withColumn(
        "bundle", F.coalesce(F.col("first") + F.pmod(F.xxhash64("doc_id", "row"), "parts"), F.pmod("text_group", F.lit(bundles))))
    filled = bundled.groupBy("bundle").agg(*sums).orderBy("bundle").collect()
    chosen = assign(np.array([[r[k] for k in DIMENSIONS] for r in filled], float).reshape(-1, len(DIMENSIONS)), shards)
    used, places = [0] * shards, []
    for bundle, shard in zip(filled, chosen.tolist()):
        places.append((bundle["bundle"], shard, used[shard]))
        used[shard] += bundle["rows"]
    placed = bundled.join(F.broadcast(spark.createDataFrame(places, "bundle long, shard int, before long")), "bundle")
    position = F.row_number().over(Window.partitionBy("bundle").orderBy("doc_id", "row"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + position - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to 16 shards of nearly equal bytes, tokens and rows."""
    return sharded(read_documents(spark, sf_dir))
