"""Tables that always hold the latest row of every key, for readers who open them directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from clickflow.streaming.micro import path_exists


class CurrentTable:
    """A Parquet table in which a micro-batch replaces the rows of the keys that it touched.

    The table is split by ``part``, an expression of the key; only touched parts are written again, and each is switched over when it
    is complete. The new parts are first written beside the table. If a micro-batch has to be repeated, it goes on from
    there, so a stop halfway loses no rows."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], part: Column, schema: str):
        self.spark, self.path, self.key, self.part, self.schema = spark, path.rstrip("/"), key, part, schema

    def read(self) -> DataFrame:
        return self._stored().drop("part")

    def _stored(self) -> DataFrame:
        schema = f"{self.schema}, part long"
        return self.spark.read.schema(schema).parquet(self.path) if path_exists(self.spark, self.path) else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in place of all rows with the same keys."""
        staged = f"{self.path}_staged/batch={batch_id}"
        if not path_exists(self.spark, f"{staged}/_SUCCESS"):
            rows = rows.withColumn("part", self.part.cast("long"))
            touched, keys = rows.select("part").distinct(), rows.select(*self.key).distinct()
            others = self._stored().join(touched, "part", "left_semi").join(keys, self.key, "left_anti")
            others.unionByName(rows).write.mode("overwrite").parquet(staged)
        parts = self.spark.read.schema(f"{self.schema}, part long").parquet(staged)
        parts.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)
