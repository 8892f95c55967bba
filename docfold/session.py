"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these plans at scale: adaptive execution re-plans
# joins and coalesces partitions at runtime and splits skewed join partitions
# (one person may hold a large share of all credits); the RocksDB state store
# keeps streaming deduplication state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "docfold") -> SparkSession:
    """A local session with the recommended settings, for tests and benchmarks.

    A checkpoint folder is created only when the environment names none.
    """
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.driver.memory", "8g")
    spark = b.getOrCreate()
    if not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docfold-ckpt-"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    jd = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jd.get() if jd.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set on the context if needed.

    The cluster's ``spark.checkpoint.dir`` is used when given; only in local
    mode is a new temporary folder created when none is configured.
    """
    base = checkpoint_root(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="docfold-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, streaming checkpoints and exports.

    It lives under the cluster's checkpoint folder so that every executor sees
    it and it survives the loss of any one machine.  In local mode, when no
    checkpoint folder is configured, a new temporary folder is used instead.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/docfold/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it from there, for results that several steps use."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
