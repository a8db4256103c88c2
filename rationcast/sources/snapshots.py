"""Timestamped CSV forecast snapshots, written by the forecast job and read by the report job."""

import re
from collections.abc import Mapping
from datetime import datetime
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import PREDICTED, PREDICTION_MONTH, get_level_keys
from rationcast.errors import MissingForecastError
from rationcast.sources import files
from rationcast.sources.schemas import TRANSACTIONS_LAYOUT
from rationcast.sources.versions import current_version, replacing

# Format of the run timestamp in output names.
RUN_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

# Run metadata file in a snapshot folder. It is written last, so it also marks the snapshot as complete.
RUN_METADATA_FILE = "_run.json"

# CSV table in a snapshot folder that lists the rejected input files excluded from the forecast.
REJECTED_FILES_PATH = "_refused_files/list.csv"


class Snapshot(NamedTuple):
    """The name (without extension) and path of a saved forecast."""

    name: str
    path: str


def format_run_timestamp(run_time: datetime | None = None) -> str:
    """Format `run_time` for use in output names, defaulting to the current time."""
    return (run_time or datetime.now()).strftime(RUN_TIMESTAMP_FORMAT)


def next_available_path(spark: SparkSession, stem: str, extension: str = "") -> str:
    """Return the first unused path, inserting `.2`, `.3` and so on between `stem` and `extension` if needed."""
    candidates = chain(
        [f"{stem}{extension}"], (f"{stem}.{attempt}{extension}" for attempt in count(2))
    )
    return next(path for path in candidates if not files.exists(spark, path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write standard CSV with a header, without trimming whitespace. Part files preserve row order."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def snapshot_path(
    spark: SparkSession, folder: str, level: str, run_time: datetime | None = None
) -> str:
    """Return an unused snapshot path. A later run of the same name supersedes the earlier one without deleting it."""
    return next_available_path(
        spark,
        f"{folder}/predictions_{level}_level_{format_run_timestamp(run_time)}",
        ".csv",
    )


def write_forecast(
    forecast: DataFrame,
    level: str,
    path: str,
    metadata: Mapping | None = None,
    refused: DataFrame | None = None,
    replace: bool = False,
) -> None:
    """Atomically write a forecast with its run `metadata` and the list of rejected files (`refused`).

    `path` must not exist, unless `replace` is set and it holds only earlier forecasts also written with `replace`.
    """
    spark = forecast.sparkSession
    with (replacing if replace else files.publishing)(spark, path) as staging_path:
        write_csv(
            forecast.select(*get_level_keys(level), PREDICTED, PREDICTION_MONTH),
            staging_path,
        )
        if refused is not None:
            write_csv(refused, f"{staging_path}/{REJECTED_FILES_PATH}")
        files.write_json(
            spark,
            f"{staging_path}/{RUN_METADATA_FILE}",
            {"level": level, **(metadata or {})},
        )


def read_forecast(spark: SparkSession, path: str, level: str = "card") -> DataFrame:
    """Read the current version of a saved forecast. The read fails if the header does not match the level's schema.

    A folder written by a job is read in multiline mode, so its keys may contain line breaks. A standalone file
    can be any size and must stay splittable across tasks, so its keys may not.
    """
    path = current_version(spark, path)
    dtypes = {field.name: field.dtype for field in TRANSACTIONS_LAYOUT}
    key_schema = ", ".join(f"{key} {dtypes[key]}" for key in get_level_keys(level))
    # With a nullValue that matches no key, unquoted empty fields read as null and quoted ones as empty strings.
    return spark.read.csv(
        path,
        schema=f"{key_schema}, {PREDICTED} double, {PREDICTION_MONTH} string",
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue="\0",
        multiLine=files.exists(spark, f"{path}/{RUN_METADATA_FILE}"),
        mode="FAILFAST",
    )


def find_latest_snapshot(
    spark: SparkSession, folder: str, level: str = "card"
) -> Snapshot:
    """Return a level's most recently modified snapshot: a single CSV file or a completed folder of part files."""
    pattern = f"{folder}/predictions_{level}_level_*.csv"
    completed = [
        entry
        for entry in files.glob(spark, pattern)
        if not entry.is_folder
        or files.exists(spark, f"{entry.path}/{RUN_METADATA_FILE}")
    ]
    if not completed:
        raise MissingForecastError(f"No saved forecast matches {pattern}")
    # Modification times can be coarse, so break ties by run timestamp and then by attempt number.
    latest = max(
        completed,
        key=lambda entry: (
            entry.modified,
            [int(n) for n in re.findall(r"\d+", entry.name)],
        ),
    )
    return Snapshot(latest.name.partition(".")[0], latest.path)


def export_runs(forecasts_by_level: Mapping[str, DataFrame], folder: str) -> None:
    """Export each saved forecast run of each level as a snapshot, oldest first."""
    # Pass timestamps as strings, because a Python datetime would be interpreted in the system time zone.
    runs = sorted(
        (saved_at, level)
        for level, df in forecasts_by_level.items()
        for (saved_at,) in df.select("saved_at")
        .distinct()
        .select(F.col("saved_at").cast("string"))
        .collect()
    )
    for saved_at, level in runs:
        run_df = forecasts_by_level[level].filter(
            F.col("saved_at") == F.lit(saved_at).cast("timestamp_ntz")
        )
        path = snapshot_path(
            run_df.sparkSession, folder, level, datetime.fromisoformat(saved_at)
        )
        write_forecast(run_df, level, path)
