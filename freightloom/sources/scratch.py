"""Store intermediate tables in the cluster's shared folder, where they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from freightloom.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_folders: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freightloom-"))
    return sc.getCheckpointDir()


def _get_app_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, creating it on first use."""
    root = shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, root
    if cache_key not in _app_folders:
        _app_folders[cache_key] = TemporaryFolder(spark, root, "freightloom").path
    return _app_folders[cache_key]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application ends."""
    return f"{_get_app_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def work_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder scoped to a ``with`` block, for repeated steps in long-running applications."""
    return TemporaryFolder(spark, _get_app_folder(spark), "work")


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer an accurate size for join planning.
    """
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else scratch_folder(df.sparkSession, "rows")
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
