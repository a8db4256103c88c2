"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rationcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="rationcast-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate results.

    Only a `local` session may leave it unset; on a cluster, executors cannot read the driver's temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder().name


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the outputs of one run."""
    return f"{shared_folder(spark)}/rationcast/{prefix}-{uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared folder, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    enable_checkpoints(rows.sparkSession)
    # toDF assigns new expression IDs. Without them, column references can be ambiguous when the result is joined
    # back to its source DataFrame.
    return rows.toDF(*rows.columns).checkpoint()


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    Unlike a checkpoint, Parquet gives the planner size statistics, so the table is broadcast only if it is small.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the DataFrame as a temporary Parquet table that is deleted on exit.

    Unlike a checkpoint, Parquet is columnar, supports pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    with files.temporary_folder(spark, f"{shared_folder(spark)}/rationcast") as folder:
        rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model metrics, using Arrow so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
