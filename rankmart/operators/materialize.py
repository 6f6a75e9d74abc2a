"""Materialising an intermediate result that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.session import scratch_path


def materialize(df: DataFrame, name: str = "stage", compression: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Later steps then read the stored rows instead of recomputing them, and a
    plan that joins a result with an aggregate of itself (a maximum, ranked
    distinct values) cannot compute it twice when the optimizer pushes a
    different filter into each branch.  Unlike an eager ``checkpoint()`` of an
    uncached result, the write computes ``df`` exactly once.  The table lives
    in the cluster's shared folder, so it survives the loss of any executor,
    and the lineage ends here.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def with_places(df: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``place``, stored.

    Spark numbers rows by how it cuts the files, which depends on the cores present when a
    scan begins.  Steps that meet again by place must therefore read stored numbers.
    """
    return materialize(df.withColumn("place", F.monotonically_increasing_id()), "placed-rows", "zstd")


def at_places(df: DataFrame, places: DataFrame, listed: bool = True) -> DataFrame:
    """The rows of ``df`` whose place is listed in ``places``, or those whose place is not.

    The list reaches every task as bitmaps, about one bit for each row of the whole table, so
    the rows themselves are never shuffled and a long list takes little room.
    """
    marks = places.groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.expr("shiftright(_byte, cast(bitmap_bit_position(place) % 8 as int)) & 1") == 1, F.lit(False))
    return (df.withColumn("_bucket", F.bitmap_bucket_number("place")).join(F.broadcast(marks), "_bucket", "left")
            .withColumn("_byte", byte).where(marked if listed else ~marked).select(*df.columns))
