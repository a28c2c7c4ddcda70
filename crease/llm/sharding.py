"""Shuffle a corpus into shards in two passes, whatever its size.

Pass one scatters rows by seeded hashes into buckets that fit in memory; pass
two shuffles each bucket with Fisher-Yates (Spark's ``shuffle``) and writes
it.  A row's shard depends on its key and the number of shards alone, by
rendezvous hashing: each shard draws a hash for the key and the highest draw
wins, so one more shard only takes rows into itself.

Rows: NULL keys share one draw per shard and are spread over buckets by their
text.  Repeated rows are all written.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.session import scratch_dir

BUCKET_BYTES = 24 << 20
# A bucket is one row of the offset table; up to this many are broadcast (about 32 MB).
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: str, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is highest."""
    return F.expr(f"array_max(transform(sequence(0, {shards - 1}), "
                  f"s -> named_struct('draw', xxhash64({seed}L, s, `{key}`), 's', s))).s")


def row_bytes(text: str) -> Column:
    """Size of a row: its text in UTF-8 plus an 8-byte key."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 8


def write_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 24,
                 seed: int = 7, bucket_bytes: int = BUCKET_BYTES, location: str | None = None) -> str:
    """Write ``docs`` in shuffled order, one folder per shard, and return the folder.

    Rows become the struct ``row``, so no column of the input can clash with
    ``shard``, ``bucket`` and ``position``.
    """
    spark = docs.sparkSession
    location = location or scratch_dir(spark, "shards")
    total = docs.agg(F.sum(row_bytes(text))).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    scattered = docs.select(
        shard_of(key, shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)).alias("order_key"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
    ).withColumn("bucket", (F.col("shard") * per_shard + F.pmod("order_key", F.lit(per_shard))).cast("int"))
    # One bucket is one partition, so its shuffle starts from the same seed on every run.
    in_order = F.expr("array_sort(rows, (a, b) -> CASE WHEN a.order_key < b.order_key THEN -1 "
                      "WHEN a.order_key > b.order_key THEN 1 ELSE 0 END)")
    (scattered.repartitionById(shards * per_shard, "bucket")
     .groupBy("shard", "bucket").agg(F.collect_list(F.struct("order_key", "row")).alias("rows"))
     .select("shard", "bucket", F.posexplode(F.shuffle(in_order, F.lit(seed))).alias("position", "entry"))
     .select("shard", "bucket", "position", "entry.row")
     .write.partitionBy("shard").parquet(location))
    return location


def read_shards(spark: SparkSession, location: str, row: T.StructType) -> DataFrame:
    """The written rows, of schema ``row``, with ``slot``, their place in the shard from 0 without gaps."""
    rows = spark.read.schema(T.StructType([
        T.StructField("bucket", T.IntegerType()), T.StructField("position", T.IntegerType()),
        T.StructField("row", row), T.StructField("shard", T.IntegerType())])).parquet(location)
    sizes = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    top = rows.agg(F.max("bucket")).first()[0] or 0
    if top < BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    return rows.join(offsets, "bucket").select(
        "shard", (F.col("offset") + F.col("position")).cast("long").alias("slot"), "row")
