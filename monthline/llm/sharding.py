"""Contiguous shards of nearly equal size in bytes, cut from global prefix sums.

Rows are range-partitioned by id and each partition's total is taken. Totals of the
partitions before it give a partition its place in the whole order, so a row's prefix
sum needs only the rows of its own partition. A row goes to the shard in whose equal
share of all bytes its middle lies; shards therefore differ from an equal share by no
more than one row at either end, and keep the order of the ids.

A row's size is the UTF-8 bytes of its text (null: none) plus one. Repeated and null
ids are allowed: rows of one id stay in scan order, null ids come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline import session
from monthline.sources.tables import read_table

ROWS_PER_PARTITION = 1_000_000


def place_in_order(rows: DataFrame, order: str, size: str) -> DataFrame:
    """Add `before`, the sum of `size` over all rows in front, and `part`, for rows in order of a column."""
    spark = rows.sparkSession
    path = session.fresh_path(spark, "ordered_rows")
    slices = max(2 * spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_PARTITION)
    (rows.withColumn("tie", F.monotonically_increasing_id())
     .repartitionByRange(slices, F.col(order).asc_nulls_first(), F.col("tie"))
     .sortWithinPartitions(F.col(order).asc_nulls_first(), "tie")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    ordered = spark.read.parquet(path)
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ordered.groupBy("part").agg(F.sum(size).alias("part_size"))
              .select("part", F.coalesce(F.sum("part_size").over(so_far), F.lit(0)).alias("part_before")))
    inside = (Window.partitionBy("part").orderBy(F.col(order).asc_nulls_first(), "tie")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ordered.join(totals, "part")
            .withColumn("before", F.col("part_before") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("part_before", "tie"))


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, size in bytes, text checksum, shard (from 0) and gapless slot inside its shard."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = place_in_order(sized, "id", "size")
    total = placed.agg(F.coalesce(F.max(F.col("before") + F.col("size")), F.lit(1)).alias("total"))
    middle = F.col("before") + F.col("size") / 2
    dealt = placed.crossJoin(F.broadcast(total)).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("total"))).cast("int"))
    # Rows of a shard in one partition are numbered there; the shard's rows in earlier partitions are added.
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first_slot = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot"))
    nth = F.row_number().over(Window.partitionBy("part", "shard").orderBy("before")) - 1
    return (dealt.withColumn("nth", nth).join(first_slot, ["shard", "part"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("nth")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 16 contiguous shards of nearly equal bytes."""
    dealt = shard_by_bytes(read_table(spark, folder, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
