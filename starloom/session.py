"""Session settings and the shared folder used for checkpoints and staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution (runtime join
# strategy, skew splitting, partition coalescing) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams that remember every order line keep their state on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "starloom", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...).  In local mode, when it is
    unset, a fresh folder is created so checkpoints work during development.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = configured or tempfile.mkdtemp(prefix="starloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging), never a given path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(folder):
        files.delete(folder, True)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Put the finished folder ``staged`` in the place of ``target`` by renaming.

    An earlier version is moved aside to ``<parent>/_previous/`` and never deleted here; if the
    new one cannot take its place, it moves back.  Both paths must lie in one file system.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    new, old = path(staged), path(target.rstrip("/"))
    aside = path(path(old.getParent(), "_previous"), f"{old.getName()}-{uuid.uuid4().hex[:12]}")
    files = old.getFileSystem(context._jsc.hadoopConfiguration())
    replaces = files.exists(old)
    if replaces:
        files.mkdirs(aside.getParent())
        if not files.rename(old, aside):
            raise OSError(f"{target} could not be moved aside")
    files.mkdirs(old.getParent())
    if not files.rename(new, old):
        if replaces:
            files.rename(aside, old)
        raise OSError(f"{staged} could not be moved to {target}")
