"""Session helpers: a configured local session and the shared work folder.

Jobs that must cut lineage or keep streaming state need a folder every
executor can reach. On a cluster that is ``spark.checkpoint.dir`` (or the
folder given to ``SparkContext.setCheckpointDir``); the library never invents a
machine-local folder there. Only in local mode, when nothing is configured, a
fresh scratch folder is created so that tests and laptops work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A local session set up the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("callflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.legacy.javaCharsets", "true")
        .config("spark.sql.legacy.codingErrorAction", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it
    is unset and the master is local, a scratch folder is created and installed
    as the checkpoint folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="callflow-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared work folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "callflow-work", *parts, uuid.uuid4().hex])


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class StepStore:
    """Materializes the steps of an iterative job as Parquet in the shared work folder.

    Each step is written and read back, which cuts lineage and gives the next
    step true size statistics (a checkpointed plan keeps the estimates of the
    plan it came from, and join estimates multiply over rounds). Only steps
    written by this store are removed, and the newest ``keep`` stay.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 3):
        self.spark, self.root, self.keep = spark, work_path(spark, name), keep
        self.steps: list[str] = []

    def __call__(self, df):
        path = f"{self.root}/step-{len(self.steps):05d}"
        df.write.mode("overwrite").parquet(path)
        self.steps.append(path)
        for old in self.steps[:-self.keep]:
            if old:
                delete_path(self.spark, old)
        self.steps = [None] * max(0, len(self.steps) - self.keep) + self.steps[-self.keep:]
        return self.spark.read.parquet(path)
