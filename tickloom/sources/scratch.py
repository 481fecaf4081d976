"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local
from tickloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions default to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        files.create_temp_folder(spark, tempfile.gettempdir(), "tickloom")
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder that exists for the application's lifetime."""
    return files.create_temp_folder(spark, get_shared_folder(spark), label)


def save(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fails if `location` already exists."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once into a scratch table. This also truncates lineage in iterative jobs."""
    return save(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")
