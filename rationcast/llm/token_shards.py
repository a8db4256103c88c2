"""Read and write token shards: Arrow IPC streams of fixed-length sequences and their attention masks.

Both columns are fixed-size lists, and all record batches except the last have the same row count and therefore
the same byte size. The offset of any sequence can be computed directly, without a footer or a scan.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def shard_schema(sequence_length: int, vocab_size: int) -> pa.Schema:
    """Build the schema: `input_ids` (uint16 if all ids fit, else uint32) and `attention_mask` (false for padding)."""
    id_type = pa.uint16() if vocab_size <= 1 << 16 else pa.uint32()
    return pa.schema(
        [
            ("input_ids", pa.list_(id_type, sequence_length)),
            ("attention_mask", pa.list_(pa.bool_(), sequence_length)),
        ]
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class ShardWriter:
    """Packs a stream of token ids into fixed-length sequences, buffering less than one record batch."""

    def __init__(self, uri: str, schema: pa.Schema, batch_sequences: int, pad_id: int):
        file_system, path = resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        self._file = file_system.open_output_stream(path, compression=None)
        self._stream = pa.ipc.new_stream(self._file, schema)
        self._schema, self._pad_id = schema, pad_id
        self._length = schema.types[0].list_size
        self._batch_tokens = batch_sequences * self._length
        self._pending = np.zeros(0, schema.types[0].value_type.to_pandas_dtype())
        self.n_tokens = 0

    def append(self, ids: np.ndarray) -> None:
        """Buffer token ids and write any complete record batches."""
        self.n_tokens += len(ids)
        pending = np.concatenate([self._pending, ids.astype(self._pending.dtype)])
        n_to_flush = len(pending) - len(pending) % self._batch_tokens
        for batch in pending[:n_to_flush].reshape(-1, self._batch_tokens):
            self._write(batch)
        self._pending = pending[n_to_flush:].copy()

    def close(self) -> None:
        """Flush buffered tokens, padding the last sequence, and close the file."""
        if len(self._pending):
            self._write(self._pending)
        self._stream.close()
        self._file.close()

    def _write(self, ids: np.ndarray) -> None:
        padded = np.pad(
            ids, (0, -len(ids) % self._length), constant_values=self._pad_id
        )
        mask = np.arange(len(padded)) < len(ids)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (padded, mask)
        ]
        self._stream.write_batch(pa.record_batch(columns, self._schema))


class ShardReader:
    """Random-access shard reader. Sequences read from a memory-mapped file are zero-copy views."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(file))
        self._header_bytes = file.tell()
        self._batch_no, self._batch = 0, self._read_batch()
        self._batch_bytes = file.tell() - self._header_bytes
        self._batch_sequences = len(self._batch)
        self.sequence_length = self._schema.types[0].list_size

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at `index`."""
        batch_idx, row_idx = divmod(index, self._batch_sequences)
        ids, mask = (column[row_idx].values for column in self._seek(batch_idx).columns)
        return ids.to_numpy(), mask

    def tokens(self, offset: int, count: int) -> np.ndarray:
        """Return a copy of `count` token ids starting at `offset`, spanning sequences and excluding padding."""
        batch_tokens = self._batch_sequences * self.sequence_length
        chunks = []
        for batch_idx in range(
            offset // batch_tokens, (offset + count - 1) // batch_tokens + 1
        ):
            start = offset - batch_idx * batch_tokens
            ids, mask = (
                column.values[max(start, 0) : start + count]
                for column in self._seek(batch_idx).columns
            )
            chunks.append(ids.to_numpy()[: mask.true_count])
        return np.concatenate(chunks)

    def _seek(self, batch_idx: int) -> pa.RecordBatch:
        if batch_idx != self._batch_no:
            self._file.seek(self._header_bytes + batch_idx * self._batch_bytes)
            self._batch_no, self._batch = batch_idx, self._read_batch()
        return self._batch

    def _read_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


@contextmanager
def open_shard(uri: str) -> Iterator[ShardReader]:
    """Open a shard, memory-mapping it on a locally mounted file system. Arrays stay valid after the context exits."""
    file_system, path = resolve_filesystem(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        yield ShardReader(file)
