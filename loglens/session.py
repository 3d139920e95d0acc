"""Session settings the library relies on, and the shared scratch location."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    * Log clock times are kept as written, so the session time zone is UTC.
    * Legacy log files use charsets such as GB2312, which Spark 4 only decodes
      when Java charsets are enabled; undecodable bytes become U+FFFD so that a
      job can quarantine them instead of failing.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
    return spark


_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Settings for the streaming jobs, applied before a query first starts.

    De-duplication state grows with distinct (window, region, device) keys, so
    it is kept in RocksDB on local disk instead of the executor heap, with
    changelog checkpointing so each batch uploads only its changes. A provider
    the session already chose is left alone. Both settings are fixed in a
    query's checkpoint when it first starts.
    """
    configure(spark)
    if spark.conf.get(_STATE_PROVIDER_KEY, _DEFAULT_STATE_PROVIDER) == _DEFAULT_STATE_PROVIDER:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Counting the rows of a store costs a look-up for every row that is written.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to storage that all executors share, and a
    missing setting is an error. Only a local session, whose executors are its
    own threads, gets a private folder instead.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="loglens-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the checkpoint root; ``fresh`` adds a unique leaf."""
    segments = [checkpoint_root(spark), "loglens", *parts]
    if fresh:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)
