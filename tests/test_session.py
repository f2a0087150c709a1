import time

from pyspark.sql import functions as F

from gigbook.session import DROP_SHUFFLES, staged


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_staged_data_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLES)
    counts = spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
    rows = staged(counts)
    end = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < end:  # they are removed in the background
        time.sleep(0.2)
    assert not left
    assert rows.count() == 100 and counts.count() == 100
    assert spark.conf.get(DROP_SHUFFLES) == setting
