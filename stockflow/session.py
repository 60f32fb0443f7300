"""Spark session settings the operators are written for."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every stockflow job relies on: UTC business clocks, adaptive
# execution (runtime broadcast of small join sides, partition coalescing and
# skew-join splitting for the hot barcodes), disk-backed stream state and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (stock per barcode, totals per invoice, open carts) lives in
    # RocksDB on local disk with changelog checkpoints, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark remove the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster pass no master and no checkpoint_dir: both come from the
    cluster's own configuration.
    """
    builder = SparkSession.builder.appName("stockflow")
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When the setting is missing, a local-mode session (a test, a laptop)
    gets a fresh temporary folder; a cluster session raises instead, since
    only a folder every executor can reach will do there.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables, "
                "checkpoints or stream state need a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="stockflow-")
        spark.conf.set("spark.checkpoint.dir", value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return str(value).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint df reliably into the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/stockflow/{job}/{uuid.uuid4().hex}"


def job_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a job that adds to one set of tables, the same on every run.

    A run after a stop finds there what earlier runs have committed.
    """
    digest = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:32]
    return f"{checkpoint_dir(spark)}/stockflow/{job}/{digest}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make stockflow importable on the executors of this application, once.

    The corpus operators run Python functions defined in stockflow on the
    executors. The package is zipped on the driver and added
    with addPyFile, as --py-files would, so jobs also run where the executors'
    image lacks it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="stockflow-code-"), "stockflow"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
