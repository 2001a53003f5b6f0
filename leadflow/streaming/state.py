"""Where streaming queries keep their keyed state."""

from contextlib import contextmanager

from pyspark.sql import SparkSession

_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB: on local disk, not in the heap,
    with only the changes of a batch copied to the checkpoint.

    Each partition of the state costs time in every batch, however little it holds, and their number
    stays as it is once a query has run. It is at most twice the number of task slots.

    A query copies the settings when it starts, so those of the session are put back.
    """
    partitions = min(int(spark.conf.get(_PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    settings = _ON_DISK | {_PARTITIONS: str(partitions)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
