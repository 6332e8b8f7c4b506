"""Tables that one run of an operator writes for itself, in the shared folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_root


class Scratch:
    """A new folder under ``spark.checkpoint.dir``. A table written here is read back from
    storage by later steps, so a lost executor costs no more than the running step."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._made: dict[str, int] = {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        self._made[name] = self._made.get(name, 0) + 1
        path = f"{self._folder}/{name}-{self._made[name]}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote, once nothing reads them any more."""
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs
        for name in names:
            for k in range(1, self._made.pop(name, 0) + 1):
                path = hadoop.Path(f"{self._folder}/{name}-{k}")
                path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
