"""Exact, incremental token counting that re-encodes only the regions affected by an edit.

`count_tokens` encodes a corpus once and builds a `CountTree` for each document. Its output is meant to be persisted.
`apply_edits` updates that table for the edited texts and preserves its schema, so it can be applied repeatedly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    parent_indices,
    run_offsets,
)
from rationcast.llm.count_trees import CountTree
from rationcast.llm.tables import document_id, select_id_and_text
from rationcast.llm.tasks import Batches, map_batches, iter_text_blocks
from rationcast.llm.tokenizing import (
    ENCODING_BLOCK_BYTES,
    Encoder,
    read_tokenizer,
    worker_encoder,
)
from rationcast.operators.joins import join_lookup

# Smaller leaves make edits cheaper and trees larger.
LEAF_BYTES = 128

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, text string, n_tokens long, n_edits long, added_tokens long, encoded_chars long, "
    "tree_chars array<int>, tree_tokens array<int>"
)
_STATE_COLUMNS = ("doc_id", "text", "n_tokens", "tree_chars", "tree_tokens")

# A leaf starts at whitespace followed by a visible character, so editing either one can invalidate the boundary.
_BOUNDARY_CHARS = 2


def _compute_leaf_counts(
    encoder: Encoder, texts: pa.Array, leaf_bytes: int
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the per-leaf character and token counts for each text."""
    segments = encoder.segments(texts)
    text_indices = parent_indices(segments.text_offsets)
    positions = (
        segments.byte_offsets[:-1]
        - segments.byte_offsets[segments.text_offsets][text_indices]
    )
    leaf_offsets = run_offsets(text_indices, positions // leaf_bytes)
    leaf_texts = to_binary_array(
        get_bytes_and_offsets(texts)[0], segments.byte_offsets[leaf_offsets]
    ).view(pa.string())
    chars = pc.utf8_length(leaf_texts).to_numpy().tolist()
    tokens = np.diff(segments.id_offsets[leaf_offsets]).tolist()
    for start, end in pairwise(
        np.searchsorted(leaf_offsets, segments.text_offsets).tolist()
    ):
        yield chars[start:end], tokens[start:end]


@dataclass
class _Document:
    text: str
    tree: CountTree
    n_edits: int = 0
    encoded_chars: int = 0

    def edit(self, start: int, length: int, replacement: str) -> tuple[int, int, str]:
        """Apply one edit to the text and return the first and last stale leaves and the region to re-encode."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf, region_start = self.tree.leaf_at(max(start - _BOUNDARY_CHARS, 0))
        last_leaf, last_start = self.tree.leaf_at(max(end - 1, 0))
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.tree.chars[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        self.n_edits += 1
        self.encoded_chars += len(region)
        return first_leaf, last_leaf, region


def _to_record_batch(
    doc_ids: pa.Array, documents: list[_Document], tokens_before: np.ndarray | int
) -> pa.RecordBatch:
    n_tokens = np.array([doc.tree.n_tokens for doc in documents])
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": [doc.text for doc in documents],
            "n_tokens": n_tokens,
            "n_edits": [doc.n_edits for doc in documents],
            "added_tokens": n_tokens - tokens_before,
            "encoded_chars": [doc.encoded_chars for doc in documents],
            "tree_chars": pa.array(
                [doc.tree.chars for doc in documents], pa.list_(pa.int32())
            ),
            "tree_tokens": pa.array(
                [doc.tree.tokens for doc in documents], pa.list_(pa.int32())
            ),
        }
    )


def _build_count_trees(
    tokenizer: str, leaf_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
        texts = block["text"]
        trees = (
            CountTree.over(*leaves)
            for leaves in _compute_leaf_counts(
                worker_encoder(tokenizer), texts, leaf_bytes
            )
        )
        documents = [
            _Document(text, tree, encoded_chars=len(text))
            for text, tree in zip(texts.to_pylist(), trees)
        ]
        yield _to_record_batch(block["doc_id"], documents, 0)


def _to_python_lists(column: pa.ListArray) -> list[list[int]]:
    values = column.values.to_numpy()
    return [
        values[start:end].tolist()
        for start, end in pairwise(column.offsets.to_numpy().tolist())
    ]


def _update_count_trees(
    tokenizer: str, leaf_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Apply each block's edits in rounds of one edit per document, batch-encoding each round's changed regions."""
    for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
        trees = map(
            CountTree,
            _to_python_lists(block["tree_chars"]),
            _to_python_lists(block["tree_tokens"]),
        )
        documents = list(map(_Document, block["text"].to_pylist(), trees))
        pending = list(zip(documents, block["edits"].to_pylist()))
        while pending := [
            (doc, edits) for doc, edits in pending if edits and doc.n_edits < len(edits)
        ]:
            first_leaves, last_leaves, regions = zip(
                *(doc.edit(**edits[doc.n_edits]) for doc, edits in pending)
            )
            leaf_counts = _compute_leaf_counts(
                worker_encoder(tokenizer), pa.array(regions), leaf_bytes
            )
            for (doc, _), first_leaf, last_leaf, leaves in zip(
                pending, first_leaves, last_leaves, leaf_counts
            ):
                doc.tree.replace(first_leaf, last_leaf, *leaves)
        yield _to_record_batch(block["doc_id"], documents, block["n_tokens"].to_numpy())


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Count the tokens in each document's full text, excluding special tokens. Requires no shuffle.

    Returns one row per input row with schema `TOKEN_COUNTS_SCHEMA`: the text, `n_tokens`, the count tree, and metrics
    for the latest step (`n_edits`, `added_tokens`, `encoded_chars`). Null text becomes an empty string with 0 tokens.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    return map_batches(
        select_id_and_text(documents),
        partial(_build_count_trees, read_tokenizer(tokenizer_file), leaf_bytes),
        TOKEN_COUNTS_SCHEMA,
    )


def apply_edits(
    token_counts: DataFrame,
    edits: Column,
    tokenizer_file: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply edits to a `count_tokens` table built with the same tokenizer, updating its texts, counts and trees.

    `edits` is an array of (`start`, `length`, `replacement`) structs, applied in order. Each edit replaces `length`
    code points at the zero-based offset `start` in the text produced by the preceding edits. Out-of-range offsets
    are clamped to the text bounds. A null length is treated as 0 and a null replacement as an empty string. Edits
    with a null start are skipped, and a null array is a no-op. Columns not in `TOKEN_COUNTS_SCHEMA` are dropped.
    """

    def normalize_edit(edit: Column) -> Column:
        return F.struct(
            edit["start"].cast("long").alias("start"),
            F.zeroifnull(edit["length"].cast("long")).alias("length"),
            F.make_valid_utf8(
                F.coalesce(edit["replacement"].cast("string"), F.lit(""))
            ).alias("replacement"),
        )

    edits = F.transform(
        F.filter(edits, lambda edit: edit["start"].isNotNull()), normalize_edit
    )
    rows = token_counts.select(*_STATE_COLUMNS, edits.alias("edits"))
    return map_batches(
        rows,
        partial(_update_count_trees, read_tokenizer(tokenizer_file), leaf_bytes),
        TOKEN_COUNTS_SCHEMA,
    )


def apply_edit_log(
    token_counts: DataFrame,
    edit_log: DataFrame,
    tokenizer_file: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Run `apply_edits` from an edit log with columns `doc_id`, `edit_no`, `start`, `length` and `replacement`.

    Each document's edits are sorted by those columns, nulls first, and must fit in a single row once collected.
    Edits are not deduplicated and apply to every row with a matching id. Edits with null or unknown ids are ignored.
    """
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("edit_no", "start", "length", "replacement"))
    )
    edits = (
        edit_log.filter(F.col("doc_id").isNotNull())
        .groupBy(document_id())
        .agg(sorted_edits.alias("edits"))
    )
    rows = join_lookup(token_counts.select(*_STATE_COLUMNS), edits, ["doc_id"])
    return apply_edits(rows, F.col("edits"), tokenizer_file, leaf_bytes)
