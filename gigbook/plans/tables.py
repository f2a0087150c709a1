"""Access to a folder of history tables stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.sources.log import read_log, read_log_table


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one history table with its declared column types."""
    wanted = schema.HISTORY[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted.fields])


@dataclass
class History:
    """The four history tables as DataFrames."""

    city: DataFrame
    venue: DataFrame
    band: DataFrame
    concert: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "History":
        return cls(**{name: read_table(spark, folder, name) for name in schema.HISTORY})

    def as_dict(self) -> dict[str, DataFrame]:
        return {"city": self.city, "venue": self.venue, "band": self.band, "concert": self.concert}

    def bands(self) -> DataFrame:
        """Band rows with exact copies counted once (copies share their id)."""
        return self.band.dropDuplicates(["id"])

    def concerts(self) -> DataFrame:
        """Concert rows with exact copies counted once (copies share their id)."""
        return self.concert.dropDuplicates(["id"])


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_log_table(spark, table_path(folder, "log_lines"))


def log_fields(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, table_path(folder, "log_lines"))
