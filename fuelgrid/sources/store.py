"""Layered table storage: raw, interim, model and serving tables as Parquet folders.

A ``TableStore`` writes each table whole with ``mode("overwrite")`` and reads it back, so
every stage replaces its earlier output and a rerun after a failure starts clean. Lost executors
leave no partial rows, but an overwrite first deletes the old table: a job that stops during it
leaves none until it is run again. What must stay readable is appended instead.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "fuelgrid.work.dir"


def set_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share; set where it is unset.

    It is ``spark.checkpoint.dir``, else the folder set on the context, else one under
    ``fuelgrid.work.dir``. A local session without any of them gets a fresh temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get(WORK_DIR_CONF, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set spark.checkpoint.dir (or {WORK_DIR_CONF}) to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="fuelgrid-")
    folder = folder.rstrip("/") + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``fuelgrid.work.dir``, else one in the checkpoint folder."""
    checkpoints = set_checkpoint_dir(spark)
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    return explicit.rstrip("/") if explicit else f"{checkpoints}/fuelgrid"


def run_store(spark: SparkSession) -> TableStore:
    """A store in a new folder of its own, for the intermediate tables of one run."""
    return TableStore(spark, f"{shared_work_dir(spark)}/run-{uuid.uuid4().hex}")


def store_for_source(spark: SparkSession, source_dir: str) -> TableStore:
    """A store under the shared work folder, one per raw landing folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_work_dir(spark)}/warehouse-{tag}")


class TableStore:
    """Parquet tables under ``root/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replaces the table whole and returns it read back from storage."""
        path = self.path(layer, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Adds rows to a table; those already there stay readable throughout."""
        df.write.mode("append").parquet(self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def has(self, layer: str, name: str) -> bool:
        """Whether the table has been written. Any failure but a missing folder is raised."""
        try:
            self.read(layer, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True
