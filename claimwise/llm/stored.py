"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimwise.session import shared_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that survive lost executors, and several
    of them can share the rows without computing them again. The folder goes
    when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jvm is None or context._jsc is None:  # the application has stopped already
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
