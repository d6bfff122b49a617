"""Staging of intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfscore.sources.folders import TemporaryFolder

# Maps each DataFrame returned by `stage` to the folder that holds its data.
_STAGING_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder that is accessible to all executors and deleted on application exit."""
    return _create_temp_folder(spark, name).path


def stage(
    rows: DataFrame, name: str, supersedes: DataFrame | None = None, **options: object
) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder and read the result back.

    Unlike caching, this survives executor loss and truncates the lineage. Unlike checkpointing,
    it supports column pruning and gives Spark size statistics for choosing a join strategy.
    After the write, the staged table `supersedes` is released. `options` go to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, name)
    rows.write.options(**options).parquet(f"{folder.path}/rows")
    staged_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _STAGING_FOLDERS[staged_df] = folder
    if supersedes is not None:
        release_staged(supersedes)
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames that are no longer needed. Ignore other DataFrames."""
    for df in dfs:
        if folder := _STAGING_FOLDERS.pop(df, None):
            folder.remove()


def _create_temp_folder(spark: SparkSession, name: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_shared_folder(spark), f"shelfscore-{name}")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscore-"))
    return sc.getCheckpointDir()
