"""Intermediate tables of one run, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.workspace import fresh_path


class Scratch:
    """Saves intermediate tables where every executor can read them again.

    A saved table cuts the lineage, so a lost executor costs a re-read and not a
    recomputation. ``drop`` removes a table that this object saved itself.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = fresh_path(spark, purpose)
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back with the same schema."""
        self.saved += 1
        path = f"{self.root}/{self.saved}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table._scratch_path = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table returned by ``save`` once nothing reads it any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(table._scratch_path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
