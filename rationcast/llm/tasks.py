"""Utilities for running NumPy code on blocks of texts inside Spark tasks."""

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rationcast
from rationcast.llm.arrays import get_bytes_and_offsets, run_offsets
from rationcast.sources import files
from rationcast.sources.workspace import new_work_folder

# Small enough to keep a block's arrays in the CPU cache and to bound per-task memory usage.
BLOCK_BYTES = 1 << 20

_ARCHIVE_NAME = "rationcast-code.zip"
_DISTRIBUTION_LOCK = threading.Lock()

Batches = Iterable[pa.RecordBatch]


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers once, so executors do not need it installed.

    If the package is not a directory, it was loaded from an archive that `spark-submit` has already distributed.
    """
    package_dir = Path(rationcast.__file__).parent
    with _DISTRIBUTION_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            archive_path = f"{new_work_folder(spark, 'code')}/{_ARCHIVE_NAME}"
            files.write_bytes(spark, archive_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(archive_path)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that group consecutive texts into blocks of about `block_bytes`. Texts are never split."""
    text_starts = get_bytes_and_offsets(texts)[1][:-1]
    for start, end in pairwise(run_offsets(text_starts // block_bytes).tolist()):
        yield slice(start, end)


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about `block_bytes` in their `text` column."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], block_bytes):
            yield batch[block_slice]


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Their allocators otherwise hold it until the worker exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def freeze_imports() -> None:
    """Exclude already loaded objects from garbage collection, once per worker, to speed up jobs with many short tasks.

    Workers run the GC after every task, and traversing all pandas, Arrow and PySpark objects takes about 100 ms.
    """
    gc.collect()
    gc.freeze()


def _run_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    yield from function(batches)
    release_memory()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`. Workers are reused, so each task releases unused memory."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, function), schema)


def map_texts(
    text_col: Column, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `function` to blocks of texts as an Arrow UDF. Only the texts and the results are serialized."""
    distribute_package(SparkSession.active())

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[block_slice]) for block_slice in iter_block_slices(texts)]
        )

    return F.arrow_udf(apply_in_blocks, return_type)(text_col)
