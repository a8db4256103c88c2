"""Versioned outputs that a rerun can replace at the same path.

    PATH/version=00000003/          current version
    PATH/_retired/version=.../      archived versions, ignored by Spark readers

A new version is published with a single rename before the previous one is archived, so an interrupted run still
leaves a complete output. Archived versions are not deleted; cleanup is left to the owner's retention policy.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rationcast.sources import files

RETIRED = "_retired"


def _list_versions(spark: SparkSession, path: str) -> list[files.FileEntry]:
    return files.glob(spark, f"{path}/version=*")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` holds unversioned data, to avoid mixing output with unrelated files."""
    is_file = any(not entry.is_folder for entry in files.glob(spark, path))
    if is_file or any(
        not entry.name.startswith(("version=", "_", "."))
        for entry in files.glob(spark, f"{path}/*")
    ):
        raise FileExistsError(
            f"{path} holds something other than earlier results and is left as it is"
        )


def current_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest version under `path`, or `path` itself if it has no versions."""
    versions = _list_versions(spark, path)
    return versions[-1].path if versions else path


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and, on success, publish it as the current version of `path`."""
    require_replaceable(spark, path)
    previous_versions = _list_versions(spark, path)
    next_version = (
        int(previous_versions[-1].name.removeprefix("version=")) + 1
        if previous_versions
        else 1
    )
    with files.publishing(spark, f"{path}/version={next_version:08d}") as staging_path:
        yield staging_path
    for version in previous_versions:
        files.move(spark, version.path, f"{path}/{RETIRED}/{version.name}")


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as the current version of a Parquet table and read it back."""
    spark = df.sparkSession
    with replacing(spark, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return (
        spark.read.schema(df.schema)
        .parquet(current_version(spark, path))
        .select(df.columns)
    )
