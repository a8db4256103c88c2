"""Store a tokenized corpus as Arrow stream files of fixed-length sequences, for random access during training.

    FOLDER/ids/*.arrows   shard files; see `token_shards`
    FOLDER/documents/     Parquet document index (`doc_id`, `shard`, `file`, `offset`, `n_tokens`)
    FOLDER/shards/        Parquet manifest: the shards in order, each with its first token and first sequence

Each task attempt writes uniquely named files. Only files listed in the manifest belong to the corpus, and the
manifest is written last, so a lost executor or aborted job never leaves a partial corpus that appears complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rationcast.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from rationcast.llm.tables import select_id_and_text
from rationcast.llm.tasks import BLOCK_BYTES, Batches, map_batches, iter_text_blocks
from rationcast.llm.token_shards import (
    ShardWriter,
    resolve_filesystem,
    open_shard,
    shard_schema,
)
from rationcast.llm.tokenizing import (
    ENCODING_BLOCK_BYTES,
    read_tokenizer,
    worker_encoder,
)
from rationcast.sources import files

_DOCUMENT_INDEX_SCHEMA = (
    "doc_id long, shard long, file string, offset long, n_tokens long"
)


@dataclass(frozen=True)
class TokenLayout:
    """Sequence and shard settings. A shard is closed at a document boundary once it reaches `shard_tokens`."""

    sequence_length: int = 2048
    batch_sequences: int = 64
    shard_tokens: int = 1 << 28
    end_id: int = 0
    pad_id: int = 0


def _write_shards(
    folder_uri: str, tokenizer: str, layout: TokenLayout, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition of documents, write its shards and yield the document index rows."""
    blocks = iter_text_blocks(batches, ENCODING_BLOCK_BYTES)
    partition_id = TaskContext.get().partitionId()
    for shard_idx, first_block in enumerate(blocks):
        encoder = worker_encoder(tokenizer)
        schema = shard_schema(
            layout.sequence_length,
            max(encoder.n_ids, layout.end_id + 1, layout.pad_id + 1),
        )
        file_name = f"{partition_id:06d}-{shard_idx:04d}-{uuid4().hex}.arrows"
        writer = ShardWriter(
            f"{folder_uri}/ids/{file_name}",
            schema,
            layout.batch_sequences,
            layout.pad_id,
        )
        for block in chain([first_block], blocks):
            ids, offsets = encoder.encode(block["text"], layout.end_id)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": pa.repeat(partition_id << 32 | shard_idx, len(block)),
                    "file": pa.repeat(file_name, len(block)),
                    "offset": writer.n_tokens + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            writer.append(ids)
            if writer.n_tokens >= layout.shard_tokens:
                break
        writer.close()


def _build_shard_manifest(index_df: DataFrame, sequence_length: int) -> DataFrame:
    shards_df = index_df.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shards_df = shards_df.withColumn(
        "n_sequences", F.ceil(F.col("shard_tokens") / sequence_length)
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return shards_df.withColumns(
        {
            "first_token": F.zeroifnull(F.sum("shard_tokens").over(preceding_shards)),
            "first_sequence": F.zeroifnull(F.sum("n_sequences").over(preceding_shards)),
        }
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each text in full, append `layout.end_id`, and write the token ids in ascending `doc_id` order.

    `folder` must not exist yet, and must be on a file system that Arrow can open from every executor. The texts
    are range-partitioned by `doc_id` in a single shuffle. Documents are packed across sequence boundaries, so only
    the last sequence of a shard is padded.

    A null or empty text is encoded as just the end id. Null document ids sort last, ties are broken by a hash of
    the text, and rows are not deduplicated. Other columns are ignored. Empty input produces no shards.
    """
    spark = documents.sparkSession
    files.require_path_absent(spark, folder)
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards,
        files.qualified_uri(spark, folder),
        read_tokenizer(tokenizer_file),
        layout,
    )
    map_batches(sorted_df, write_partition, _DOCUMENT_INDEX_SCHEMA).write.parquet(
        f"{folder}/documents"
    )
    index_df = spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(f"{folder}/documents")
    _build_shard_manifest(index_df, layout.sequence_length).write.parquet(
        f"{folder}/shards"
    )


def _read_ids(folder_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_indices = (
            lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1] // BLOCK_BYTES
        )
        for start, end in pairwise(
            run_offsets(batch["shard"].to_numpy(), block_indices).tolist()
        ):
            block = batch[start:end]
            with open_shard(f"{folder_uri}/ids/{block['file'][0]}") as shard:
                ids = list(
                    map(
                        shard.tokens,
                        block["offset"].to_pylist(),
                        block["n_tokens"].to_pylist(),
                    )
                )
            lengths = np.array([len(doc_tokens) for doc_tokens in ids])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "start": block["start"],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        np.concatenate(ids, dtype="<u4"), lengths_to_offsets(lengths)
                    ),
                }
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents of a tokenized corpus from its shards.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `ids` (token ids packed as
    little-endian unsigned 32-bit integers).
    """
    shards_df = spark.read.parquet(f"{folder}/shards").select("shard", "first_token")
    index_df = (
        spark.read.schema(_DOCUMENT_INDEX_SCHEMA)
        .parquet(f"{folder}/documents")
        .join(shards_df, "shard")
    )
    index_df = index_df.withColumn(
        "start", F.col("first_token") + F.col("offset")
    ).sortWithinPartitions("start")
    read_partition = partial(_read_ids, files.qualified_uri(spark, folder))
    return map_batches(
        index_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequenceDataset:
    """Map-style training dataset of (ids, mask) pairs. Takes an absolute path or URI and needs no Spark session."""

    def __init__(self, folder: str):
        file_system, path = resolve_filesystem(f"{folder}/shards")
        manifest = pq.read_table(path, filesystem=file_system).sort_by("shard")
        self._uris = [
            f"{folder}/ids/{file_name}" for file_name in manifest["file"].to_pylist()
        ]
        self._offsets = lengths_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= number < len(self):
            raise IndexError(f"No sequence {number} among {len(self)}")
        shard_idx = np.searchsorted(self._offsets, number, side="right") - 1
        with open_shard(self._uris[shard_idx]) as shard:
            return shard.sequence(number - int(self._offsets[shard_idx]))
