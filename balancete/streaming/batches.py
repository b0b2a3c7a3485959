"""Tables that the micro-batches of a stream add to, each exactly once."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH = "lote"

#: No file is too old to be read: by default, a stream passes over files a week older than the newest one.
ANY_AGE = "36500d"

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int | None = None):
    """Streams started inside keep their state in RocksDB and store only its changes.

    The state may then be larger than the executors' memory, and a batch costs
    what it changes, not what the state holds. It is cut into ``partitions``
    (by default those of shuffles) when a stream first starts, and stays so;
    each costs every batch some time.
    """
    settings = ROCKSDB if partitions is None else ROCKSDB | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class BatchTables:
    """One batch's part of the tables below ``root``.

    Each batch writes folders of its own (``lote=<id>``) and replaces them
    when it runs again after a failure, so no row is lost or stored twice, and
    neither writing nor reading back touches what earlier batches stored.
    """

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        self.spark, self.root, self.batch_id = spark, root.rstrip("/"), batch_id

    def save(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Store this batch's rows of ``table`` and return them."""
        path = f"{self.root}/{table}/{BATCH}={self.batch_id}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def earlier(self, table: str, schema) -> DataFrame | None:
        """The rows that the batch before this one stored in ``table``."""
        if self.batch_id == 0:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/{BATCH}={self.batch_id - 1}")
