"""Session settings and shared work folders.

The plans are written for Catalyst and adaptive query execution (AQE): AQE
re-plans joins from measured sizes (a broadcast only when the measured side
is under ``spark.sql.autoBroadcastJoinThreshold``), splits skewed join
partitions (the ``Uncredited`` placeholder holds about a tenth of all
credits) and coalesces small shuffle partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the plans are tuned for.  ``apply_recommended`` sets only those the
#: caller has not set, so a cluster's own values win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings that are still unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    either gets a fresh temporary folder, as tests do; on a cluster the
    setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="reelgraph-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The name of a new folder under the shared checkpoint root for one run.

    The folder itself is made by whatever Spark job writes to it, so the root
    may be in any store that Spark reaches.
    """
    return f"{checkpoint_root(spark)}/reelgraph/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new shared work folder and read again.

    Cuts the lineage: what follows reads the files, also after the loss of an
    executor, and the optimizer knows their size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
