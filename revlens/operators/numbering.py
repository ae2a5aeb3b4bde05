"""Dense numbers for keys, without sorting them all in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import work_dir


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct keys with a column ``name`` of integers from 0, in order of the keys.

    Keys are dealt into ranges; the driver sees only the ranges' sizes.
    """
    spark = rows.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.select(key).distinct().repartitionByRange(parts, key).withColumn("_part", F.spark_partition_id())).checkpoint()
    starts, before = [], 0
    for r in dealt.groupBy("_part").count().orderBy("_part").collect():
        starts.append((r["_part"], before))
        before += r["count"]
    first = spark.createDataFrame(starts, "_part int, _first long")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    return dealt.withColumn("_at", place).join(first, "_part").select(key, (F.col("_first") + F.col("_at")).cast("int").alias(name))
