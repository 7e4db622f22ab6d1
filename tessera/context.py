"""Session-level helpers shared by all jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SUBDIR = "_tessera_state"


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming state.

    Uses ``spark.checkpoint.dir`` from the session, or else the SparkContext checkpoint
    directory. Only a session in local mode may leave both unset: it gets a folder under the SQL
    warehouse directory. On a cluster that could be one machine's own disk, which the other
    machines cannot read, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + _LOCAL_SUBDIR
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the folder it writes to."""
    root = state_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def job_state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable per-job, per-input folder so a stopped job resumes where it left off."""
    digest = hashlib.sha1("|".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{state_root(spark)}/{job}/{digest}"


def store_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared state folder and return the stored rows.

    Like ``checkpoint`` this cuts the lineage, so a lost executor costs no earlier stage. In
    loops it is the better choice: the planner sees the table's real size, while a checkpointed
    frame keeps the estimate of its old plan, which grows with every join of the loop. The table
    stays in the state folder, whose retention is the cluster's, as for checkpoints.

    That size is the compressed one. Sorted or repetitive rows can take a hundred times as much in
    memory, so joins with a stored table that grows with the input carry a ``merge`` hint: otherwise
    Spark may send the whole table through the driver as a broadcast.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
