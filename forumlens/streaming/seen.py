"""Which log positions a stream has read, so that later batches can leave out repeated reads.

Positions are kept as bitmaps: one row for each 64 neighbouring offsets of a partition.  A batch reads
back only the bitmaps of the offsets that it holds itself; Parquet statistics skip the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEEN_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("block", T.LongType()), T.StructField("offsets", T.LongType()), T.StructField("batch", T.LongType())])

_BLOCK = ["topic", "partition", "block"]


def first_reads(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` (topic, partition, offset, ...) at positions that no earlier batch held, once each.

    The batch's own positions are stored at ``<seen_path>/batch=N``.  A batch that runs again replaces
    them and looks at earlier batches only, so it gives the same rows.
    """
    spark = batch.sparkSession
    bit = F.expr("shiftleft(1L, CAST(pmod(`offset`, 64) AS INT))")
    rows = batch.dropDuplicates(["topic", "partition", "offset"]).withColumns(
        {"block": F.floor(F.col("offset") / 64).cast("long"), "bit": bit})
    (rows.groupBy(*_BLOCK).agg(F.bit_or("bit").alias("offsets")).sortWithinPartitions(*_BLOCK)
     .write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}"))
    span = spark.read.schema(SEEN_SCHEMA).parquet(f"{seen_path}/batch={batch_id}").agg(F.min("block"), F.max("block")).first()
    earlier = (spark.read.schema(SEEN_SCHEMA).parquet(seen_path)
               .where((F.col("batch") < batch_id) & F.col("block").between(span[0], span[1]))
               .groupBy(*_BLOCK).agg(F.bit_or("offsets").alias("offsets")))
    known = F.coalesce(F.col("offsets").bitwiseAND(F.col("bit")), F.lit(0)) != 0
    return rows.join(earlier, _BLOCK, "left").where(~known).select(*batch.columns)
