"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillbook-")
    shared_dir = shared_dir.rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if (
        checkpoint_dir is None
        or f"{urlsplit(shared_dir).path}/" not in f"{checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tillbook-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back with ``reader``, which defaults to the DataFrame's session.

    Unlike a checkpoint, Parquet supports column and row group pruning and provides actual size statistics.
    Iterative algorithms need those statistics because size estimates multiply with every self-join.
    """
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
