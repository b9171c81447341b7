"""How streams keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Every micro-batch opens and commits each part of the state, however few of its
# keys change, so a stream has few parts; RocksDB keeps a large one off the heap.
STATE_PARTITIONS = 12
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keeping_state(spark: SparkSession, partitions: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams that start in this block keep their state in so many parts.

    A stream takes these settings along from its first start, and its checkpoint
    holds them from then on. The session gets its own back when the block ends.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
        # A micro-batch then stores its changes alone, not the files of the database.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
