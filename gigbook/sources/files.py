"""Single files through Hadoop's file systems, so any cluster store works."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """``(file system, path)`` as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def publish(spark: SparkSession, path: str, fill: Callable, replace: bool = False) -> None:
    """Have ``fill`` write a new file, and give it its name only once it is complete.

    Readers thus see a whole file or none. With ``replace`` it takes the place
    of an earlier file, otherwise an existing one is an error.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, target = file_system(spark, path)
    new = hadoop.Path(target.getParent(), f"_new-{uuid.uuid4().hex}")
    out = fs.create(new, False)
    try:
        fill(out)
    finally:
        out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE if replace else rename.NONE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(target), options)
