import hashlib
from collections import defaultdict

import pytest

from rationcast.llm import queries, queries_sql
from rationcast.llm.exact_dedup import HashIndex, IndexLayout, find_exact_duplicates
from rationcast.llm.hash_directory import HashDirectory, local_depth
from rationcast.sources import files
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import (
    build_corpus_df,
    document,
    lowercase_ascii,
    edge_case_documents,
    prose,
    uses_python_worker,
)

SMALL_BUCKETS = IndexLayout(bucket_bytes=12_000)


def reference_exact_dedup(rows: list[dict]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[lowercase_ascii(row["text"])].append(row["doc_id"])
    results = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return results


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = HashDirectory()
    for bucket, slots in [
        (1, [2, 3]),
        (2, [4, 5, 3, 3]),
        (3, [4, 5, 6, 7]),
        (5, [4, 4, 10, 11, 6, 6, 7, 7]),
    ]:
        directory.split(bucket)
        assert directory.slots == slots == HashDirectory(directory.buckets).slots


def test_deduplicates_edge_cases_and_large_group_despite_hash_collisions(
    spark, tmp_path
):
    rows = edge_case_documents() + [
        document(100 + n, prose(n * (n % 3 > 0))) for n in range(90)
    ]
    rows += [
        document(500, "Same id"),
        document(500, "same ID"),
        document(None, "no id"),
        document(None, "no id"),
    ]
    index = HashIndex(
        spark, str(tmp_path), IndexLayout(bucket_bytes=60_000, max_depth=2, hash_bits=3)
    )
    assert_same_rows(
        index.insert(build_corpus_df(spark, rows), "all").drop("row_key"),
        reference_exact_dedup(rows),
    )

    chains = defaultdict(list)
    for entry in index.entries().collect():
        chains[entry.hash].append(entry.chain_place)
    assert len(chains) == 8 and all(
        sorted(positions) == list(range(1, len(positions) + 1))
        for positions in chains.values()
    )


def test_index_grows_incrementally_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    first_batch = [document(n, prose(n)) for n in range(40)]
    second_batch = [document(100 + n, prose(n)) for n in range(30, 140)]
    third_batch = [document(-1, prose(0))]

    def insert_batch(rows, batch_name):
        index = HashIndex(spark, str(tmp_path), SMALL_BUCKETS)
        return (
            index.insert(build_corpus_df(spark, rows), batch_name).drop("row_key"),
            index,
        )

    initial_depth = insert_batch(first_batch, "first")[1].directory.depth
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        insert_batch(second_batch, "second")
    insert_batch(second_batch, "second")
    result_df, index = insert_batch(second_batch, "second")
    assert_same_rows(
        result_df,
        [
            row
            for row in reference_exact_dedup(first_batch + second_batch)
            if row[0] >= 100
        ],
    )
    assert index.directory.depth > initial_depth > 0
    for bucket in index.directory.buckets:
        entries = index.entries([bucket]).collect()
        assert sum(entry.n_bytes for entry in entries) <= SMALL_BUCKETS.bucket_bytes
        assert {
            (entry.hash | 1 << 63) >> 63 - local_depth(bucket) for entry in entries
        } <= {bucket}

    existing_partitions = set(tmp_path.glob("entries-*/bucket=*"))
    assert_same_rows(
        insert_batch(third_batch, "third")[0].drop("text_sha256"), [(-1, 0, 2, False)]
    )
    assert len(set(tmp_path.glob("entries-*/bucket=*")) - existing_partitions) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(build_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.exact_copies(spark, medium_data)
    assert not uses_python_worker(result_df)
    assert_matches_sql(result_df, medium_data, queries_sql.EXACT_COPIES)
