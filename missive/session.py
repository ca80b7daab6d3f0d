"""Session helpers: building a session and finding shared scratch space.

Every job in this package is a plain function over DataFrames, so any
session works. These helpers only set what the jobs rely on: UTC as the
session zone (all send times are instants), adaptive execution with skew
splitting (hot senders and shared desk addresses make join keys skewed),
and a checkpoint folder for iterative jobs and streaming state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs assume. They are safe on a cluster as well: AQE
# re-plans joins from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "missive",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the archive jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        builder = builder.config("spark.driver.memory", "8g")
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; it is read from the
    session and used as is. Where it is unset, a local run gets a fresh
    private folder, recorded in the session so that the run keeps using it;
    on a cluster that would be another disk for each executor, so it fails.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="missive-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) as Spark itself sees ``path``, local or remote."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    files, at = hadoop_path(spark, path)
    files.mkdirs(at)
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read from there, so that
    later steps neither compute it again nor carry its plan."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
