"""Read raw CSV deliveries as numbered lines, validate each file, and parse accepted files into typed rows.

Deliveries arrive as a table with one file per row, or as a folder of files of any size. Both are normalised to
the same line-level schema (`file_id`, `kind`, `header`, `record_no`, `line`) for all downstream processing.
The header line is record 0, and an empty file has one row with a null `record_no`.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rationcast.functions.csv_text import (
    CLOCK_FORMATS,
    field_text,
    filled_lines,
    has_broken_quoting,
    split_fields,
    to_clock,
)
from rationcast.sources import files
from rationcast.sources.schemas import LAYOUTS, Field, coerce
from rationcast.sources.workspace import scratch_table

ACCEPTED = "ok"

# Columns that identify a version of a file, used for change detection.
FILE_STATE_COLUMNS = ["file_id", "length", "modified"]

_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
_URI_PREFIX = r"\A[^/]*(//[^/]*)?"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_SMALL_FILE_COST = "64k"
_HEADERS = list(
    dict.fromkeys(field.header for layout in LAYOUTS.values() for field in layout)
)


def _with_header(deliveries: DataFrame, header_line: Column) -> DataFrame:
    """Add a `header` struct with the header's field count and the index of each known column (-1 if missing)."""
    parsed = deliveries.withColumn(
        "header", F.transform(split_fields(header_line), field_text)
    )
    indices = F.transform(
        F.lit(_HEADERS), lambda name: F.array_position("header", name).cast("int") - 1
    )
    return parsed.withColumn(
        "header", F.struct(F.size("header").alias("width"), indices.alias("slots"))
    )


def _field_index(field: Field) -> Column:
    return F.col("header.slots")[_HEADERS.index(field.header)]


def _raw_field_value(field: Field) -> Column:
    return field_text(F.get("fields", _field_index(field)))


def _parse(text: Column, dtype: str) -> Column:
    return (
        to_clock(text, dtype)
        if dtype in CLOCK_FORMATS
        else coerce(text, "string", dtype)
    )


def lines_from_table(deliveries: DataFrame) -> DataFrame:
    """Explode a table of `file_id`, `kind` and `content` into numbered lines.

    Parsing costs far more than reading, so a table with fewer partitions than cores is repartitioned
    first. A large table needs no shuffle.
    """
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    if deliveries.rdd.getNumPartitions() < parallelism:
        deliveries = deliveries.repartition(parallelism, "file_id")
    file_lines = deliveries.select(
        "file_id", "kind", filled_lines(F.col("content")).alias("lines")
    )
    numbered_lines = _with_header(file_lines, F.get("lines", 0)).select(
        "file_id",
        "kind",
        "header",
        F.posexplode_outer("lines").alias("record_no", "line"),
    )
    return numbered_lines.withColumn("record_no", F.col("record_no").cast("long"))


def _uri_path(uri_column: str) -> Column:
    return F.regexp_replace(uri_column, _URI_PREFIX, "").alias("uri_path")


@contextmanager
def reading_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost, unless already configured, so a task can read thousands of small files.

    Spark's default cost of 4 MB per file would create a task and an output file for every 32 small deliveries.
    """
    if spark.conf.get(_OPEN_COST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST_SETTING, _SMALL_FILE_COST)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST_SETTING)


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every `.csv` file under `folder` with its `FILE_STATE_COLUMNS`. `file_id` is the file's relative path."""
    binary_files = spark.read.load(folder, "binaryFile", **_CSV_LISTING_OPTIONS)
    # The scan skips empty files, so take the paths from the reader's file index, keeping them in the JVM.
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        binary_files._jdf.inputFiles()
    )
    if uris.isEmpty():
        raise FileNotFoundError(f"There are no CSV files under {folder}")
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )

    root = re.sub(_URI_PREFIX, "", files.qualified_uri(spark, folder))
    relative_path = F.regexp_replace("uri_path", rf"\A{re.escape(root)}/", "")
    modified = F.unix_millis("modificationTime").alias("modified")
    file_states = binary_files.select(
        _uri_path("_metadata.file_path"), "length", modified
    )
    return (
        uris_df.select(_uri_path("value"))
        .withColumn(
            "file_id", F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        )
        .join(file_states, "uri_path", "left")
        .fillna(0)
    )


@contextmanager
def lines_of_folder(folder: str, listing: DataFrame) -> Iterator[DataFrame]:
    """Yield the numbered lines of files selected from `list_csv_files`, valid only within the context.

    A file's kind is the first whose required columns are all in its header, or null. Files older than every listed
    file are pruned without being opened. Large files are read in parallel blocks, and only one row per block is
    sorted to find the file's header and each block's first record number.
    """
    min_modified = (
        listing.filter(F.col("length") > 0).select(F.min("modified")).collect()[0][0]
    )
    raw_lines = (
        listing.sparkSession.read.text(folder, lineSep="\n", **_CSV_LISTING_OPTIONS)
        .filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_millis(F.lit(min_modified).cast("long"))
        )
        .select(
            _uri_path("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
        .filter(F.col("line") != "")
        .withColumn("position", F.monotonically_increasing_id())
    )
    # Positions depend on the input splits, so materialize the lines once to keep them stable. Materializing the
    # block metadata also gives the planner the size statistics to decide whether to broadcast it.
    with scratch_table(raw_lines) as lines, scratch_table(
        _build_block_metadata(lines, listing)
    ) as blocks:
        numbered_lines = lines.join(blocks, ["uri_path", "block"]).select(
            "file_id",
            "kind",
            "header",
            (F.col("position") + F.col("shift")).alias("record_no"),
            "line",
        )
        empty_files = blocks.filter(F.col("block").isNull()).select(
            "file_id", "kind", "header"
        )
        yield numbered_lines.unionByName(empty_files, allowMissingColumns=True)


def _build_file_listing(text: DataFrame, folder: str) -> DataFrame:
    """Return one row per input file, including empty files."""
    spark = text.sparkSession
    root = re.sub(_URI_PREFIX, "", files.qualified_uri(spark, folder))
    rows = []
    for uri in text.inputFiles():
        uri_path = re.sub(_URI_PREFIX, "", uri)
        file_id = unquote(uri_path.removeprefix(f"{root}/"))
        rows.append(
            {"uri_path": uri_path, "file_id": file_id, "kind": kind_of(file_id)}
        )
    if not rows:
        raise FileNotFoundError(f"There are no CSV files under {folder}")
    return small_frame(spark, rows, "uri_path string, file_id string, kind string")


def _build_block_metadata(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each block's file header, kind and `shift`, the offset from line position to record number."""
    file_window = Window.partitionBy("uri_path").orderBy("block")
    blocks = (
        lines.groupBy("uri_path", "block")
        .agg(
            F.count("*").alias("size"), F.min(F.struct("position", "line")).alias("top")
        )
        .select(
            "uri_path",
            "block",
            (
                F.sum("size").over(file_window) - F.col("size") - F.col("top.position")
            ).alias("shift"),
            F.first("top.line").over(file_window).alias("header"),
        )
    )
    kind = F.coalesce(
        *(
            F.when(~_is_missing_required_column(layout), kind)
            for kind, layout in LAYOUTS.items()
        )
    )
    return _with_header(
        listing.join(blocks, "uri_path", "left"), F.col("header")
    ).withColumn("kind", kind)


def _value_by_kind(build_expr: Callable[[Sequence[Field]], Column]) -> Column:
    """Apply `build_expr` to the layout for each line's kind, returning null for an unknown kind."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, build_expr(layout))
            for kind, layout in LAYOUTS.items()
        )
    )


def _is_missing_required_column(layout: Sequence[Field]) -> Column:
    return F.least(*(_field_index(field) for field in layout if field.required)) < 0


def _count_unparseable(layout: Sequence[Field], dtypes: Collection[str]) -> Column:
    """Count a line's non-null fields of the given types that fail to parse."""
    columns = [
        (F.col(field.name), field.dtype) for field in layout if field.dtype in dtypes
    ]
    return sum(
        (
            (text.isNotNull() & _parse(text, dtype).isNull()).cast("int")
            for text, dtype in columns
        ),
        F.lit(0),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's `status`, `num_records` and, if accepted, `num_bad_numbers` (numbers that parse to null)."""
    is_record = F.col("record_no") > 0
    # In priority order: a file gets the first status whose condition matches any of its lines.
    status_rules = {
        "unknown_kind": F.col("kind").isNotNull()
        & _value_by_kind(lambda _: F.lit(True)).isNull(),
        "empty": F.col("record_no").isNull(),
        "broken_quoting": has_broken_quoting(F.col("line")),
        "missing_column": F.col("kind").isNull()
        | _value_by_kind(_is_missing_required_column),
        "long_line": F.size("fields") > F.col("header.width"),
        "bad_date": is_record
        & (_value_by_kind(partial(_count_unparseable, dtypes=CLOCK_FORMATS)) > 0),
        ACCEPTED: F.lit(True),
    }
    status_rank = F.coalesce(
        *(
            F.when(condition, rank)
            for rank, condition in enumerate(status_rules.values())
        )
    )
    status = F.lit(list(status_rules))[F.min(status_rank)]
    num_bad_numbers = F.when(
        is_record, _value_by_kind(partial(_count_unparseable, dtypes=["double"]))
    ).otherwise(0)
    non_string_fields = [
        field
        for layout in LAYOUTS.values()
        for field in layout
        if field.dtype != "string"
    ]
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumns(
            {field.name: _raw_field_value(field) for field in non_string_fields}
        )
        .groupBy("file_id", "kind")
        .agg(
            status.alias("status"),
            F.count_if(is_record).alias("num_records"),
            F.when(status == ACCEPTED, F.sum(num_bad_numbers)).alias("num_bad_numbers"),
        )
    )


def typed_records(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the data lines of accepted files of one kind into its schema, matching columns by header name."""
    layout = LAYOUTS[kind]
    raw_records = (
        lines.filter((F.col("kind") == kind) & (F.col("record_no") > 0))
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            "file_id",
            "record_no",
            *(_raw_field_value(field).alias(field.name) for field in layout),
        )
    )
    return raw_records.withColumns(
        {field.name: _parse(F.col(field.name), field.dtype) for field in layout}
    )
