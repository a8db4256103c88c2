import random

from pyspark.sql import functions as F

from rationcast.llm.count_trees import CountTree
from rationcast.llm.edit_counts import apply_edit_log, apply_edits, count_tokens
from rationcast.sources.workspace import create_small_df, store
from tests.compare import assert_same_rows
from tests.llm.samples import (
    build_corpus_df,
    document,
    edge_case_documents,
    prose,
    token_ids,
)
from tests.llm.test_tokenizing import TEXT_FRAGMENTS

EDIT_LOG_COLUMNS = ("doc_id", "edit_no", "start", "length", "replacement")


def build_edit_log_df(spark, edits):
    rows = [dict(zip(EDIT_LOG_COLUMNS, edit), text="mine") for edit in edits]
    return create_small_df(
        spark,
        rows,
        "doc_id long, edit_no int, start int, length int, replacement string, text string",
    )


def assert_exact_counts(row) -> None:
    """Assert that token and character counts match the full text and each internal node is the sum of its children."""
    assert (row.n_tokens, row.tree_chars[1]) == (
        len(token_ids(row.text)),
        len(row.text),
    )
    for nodes in (row.tree_chars, row.tree_tokens):
        assert all(
            nodes[n] == nodes[2 * n] + nodes[2 * n + 1]
            for n in range(1, len(nodes) // 2)
        )


def test_count_tree_finds_leaves_by_position_and_resizes_when_needed():
    tree = CountTree.over([3, 4, 5], [1, 2, 3])
    assert [tree.leaf_at(position) for position in (0, 2, 3, 11)] == [
        (4, 0),
        (4, 0),
        (5, 3),
        (6, 7),
    ]
    tree.replace(4, 5, [2], [9])
    assert (tree.n_tokens, tree.leaf_at(2), len(tree.chars)) == (12, (6, 2), 8)
    tree.replace(6, 6, [1] * 4, [1] * 4)
    assert (tree.n_tokens, tree.leaf_at(5), len(tree.chars)) == (13, (12, 5), 16)


def test_counts_stay_exact_across_two_random_edit_logs(spark):
    rng = random.Random(4)

    def make_random_text(max_fragments: int) -> str:
        return "".join(
            rng.choices(
                TEXT_FRAGMENTS + [" a", "\nb"] * 5, k=rng.randint(0, max_fragments)
            )
        )

    texts = {doc_id: make_random_text(60) for doc_id in range(400)}
    counts_df = count_tokens(
        build_corpus_df(spark, [document(*item) for item in texts.items()]),
        leaf_bytes=4,
    )
    for _ in range(2):
        edits = []
        for edit_no, doc_id in enumerate(rng.choices(list(texts), k=2500)):
            text = texts[doc_id]
            start = rng.randint(0, len(text))
            length = rng.choice([0, 0, 1, 2, 9, 99])
            replacement = make_random_text(5)
            edits.append((doc_id, edit_no, start, length, replacement))
            texts[doc_id] = text[:start] + replacement + text[start + length :]
        counts_df = store(
            apply_edit_log(
                counts_df, build_edit_log_df(spark, edits[::-1]), leaf_bytes=4
            ),
            "trees",
        )
        rows = counts_df.collect()
        assert {row.doc_id: row.text for row in rows} == texts
        for row in rows:
            assert_exact_counts(row)


def test_editing_edge_case_rows_retokenizes_only_nearby_text(spark):
    rows = [row for row in edge_case_documents() if row["doc_id"] != 17] + [
        document(1, prose(1, 50_000))
    ]
    midpoint_edit = F.expr(
        "array(named_struct('start', length(text) div 2, 'length', 3, 'replacement', ' new'))"
    )
    edited_rows = apply_edits(
        count_tokens(build_corpus_df(spark, rows)), midpoint_edit
    ).collect()
    expected = []
    for doc_id, text in ((row["doc_id"], row["text"] or "") for row in rows):
        edited_text = text[: len(text) // 2] + " new" + text[len(text) // 2 + 3 :]
        expected.append(
            (doc_id, edited_text, len(token_ids(edited_text)) - len(token_ids(text)))
        )
    assert_same_rows(
        [(row.doc_id, row.text, row.added_tokens) for row in edited_rows], expected
    )
    for row in edited_rows:
        assert_exact_counts(row)
        assert row.n_edits == 1 and row.encoded_chars < 300


def test_edge_case_edits_follow_documented_semantics(spark):
    edits = [
        (1, 1, -9, 2, None),
        (1, 2, 99, 99, "!"),
        (1, 2, 99, 99, "!"),
        (1, None, 0, None, ">"),
        (1, 3, None, 1, "skipped"),
        (1, 4, 1, -1, "-"),
        (None, 1, 0, 1, "nobody's"),
        (7, 1, 0, 1, "unknown"),
    ]
    rows = [
        document(1, "abc"),
        document(1, None),
        document(None, "x"),
        document(2, "y"),
    ]
    counts_df = count_tokens(build_corpus_df(spark, rows))
    edited_df = apply_edit_log(
        counts_df.withColumn("edits", F.lit("mine")), build_edit_log_df(spark, edits)
    )
    expected = [(1, "b-c!!", 5), (1, "!-!", 5), (None, "x", 0), (2, "y", 0)]
    assert_same_rows(edited_df.select("doc_id", "text", "n_edits"), expected)


def test_empty_input_returns_no_rows(spark):
    assert apply_edit_log(
        count_tokens(build_corpus_df(spark, [])), build_edit_log_df(spark, [])
    ).isEmpty()
