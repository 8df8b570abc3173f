"""Session construction and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting for hot keys such as the house account), UTC session
# time, and dynamic partition overwrite for incremental merges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None,
                  app_name: str = "slatework") -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs.

    On a cluster pass the shared checkpoint folder (or set
    ``spark.checkpoint.dir`` in the cluster config); locally a caller may pass
    any folder it owns.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    root = checkpoint_root(spark, required=False)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Lineage cuts, streaming checkpoints and intermediate tables live below it,
    so that every executor can reach them and they survive executor loss.
    A local session without the setting uses a folder inside its warehouse; on a
    cluster that folder might not be shared, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder below the checkpoint root that a job keeps for one source.

    It is the same in every run, so the job goes on where it stopped and its
    table can be found.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Cuts lineage like a checkpoint, but compressed and with columns that later
    reads can prune.  The folder is new for each call and stays until the
    owner of the checkpoint root clears it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared checkpoint root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def fresh_table_location(spark: SparkSession, name: str) -> str:
    """A new folder in the warehouse for one version of table ``name``.

    Stored results are written to a fresh folder and the catalog entry is
    pointed at it, so a rerun (in this or a later session) never collides
    with files an earlier run left behind.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
