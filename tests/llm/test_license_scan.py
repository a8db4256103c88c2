"""The copyright lines and the `Invented` license in this module are synthetic test data."""

import random
import re

import pyarrow as pa
import pytest

from rationcast.llm import queries
from rationcast.llm.license_scan import (
    LicenseScanSettings,
    TemplateIndex,
    scan_licenses,
)
from rationcast.llm.license_templates import STANDARD_TEMPLATES
from tests.compare import assert_same_rows
from tests.llm.samples import (
    build_corpus_df,
    document,
    read_generated_rows,
    edge_case_documents,
    prose,
)


@pytest.fixture(scope="module")
def search():
    index = TemplateIndex(STANDARD_TEMPLATES, LicenseScanSettings())
    return lambda *texts: index.search(pa.array(texts)).to_pylist()


def normalize_words(text: str) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def test_each_template_matches_only_itself_at_any_offset(search):
    for template_id, (name, template_text) in enumerate(STANDARD_TEMPLATES):
        texts = [
            f"{prose(offset, offset)}\n{template_text}\n{prose(1, offset % 3 * 50)}"
            for offset in range(0, 270, 7)
        ]
        for text, matches in zip(texts, search(*texts)):
            assert [
                (m["license"], m["template"], m["containment"]) for m in matches
            ] == [(name, template_id, 1)]
            assert normalize_words(
                text[matches[0]["start"] : matches[0]["end"]]
            ) == normalize_words(template_text)


def test_lsh_search_matches_exact_containment():
    rng = random.Random(2)
    words = [f"w{n}" for n in range(90)]
    index = TemplateIndex([("Invented", " ".join(words))], LicenseScanSettings())
    texts, containments = [], []
    for seed in range(300):
        mutated = [word if rng.random() > 0.07 else "other" for word in words]
        texts.append(f"{prose(seed, seed)} {' '.join(mutated)} {prose(seed, 200)}")
        containments.append(
            sum(mutated[n : n + 3] == words[n : n + 3] for n in range(88)) / 88
        )
    actual = [
        [match["containment"] for match in matches]
        for matches in index.search(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        [containment] if containment >= 0.8 else [] for containment in containments
    ]
    assert 100 < sum(map(len, actual)) < 200


def test_band_count_is_minimum_needed_for_miss_probability():
    settings = LicenseScanSettings()
    similarity = settings.least_similarity(n_shingles=10, window=32)
    n_bands = settings.bands(similarity)
    assert similarity == 8 / 34
    assert (
        (1 - similarity**2) ** n_bands
        <= settings.miss_probability
        < (1 - similarity**2) ** (n_bands - 1)
    )


def test_search_ignores_comment_markers_and_case_but_rejects_scattered_words(search):
    header = "# (C) Somebody. ALL RIGHTS\n# RESERVED. Licensed under the *Apache*\n# License, version 2.0"
    scattered = f"under the MIT {prose(1)} the MIT License; all rights"
    header_matches, *other_matches = search(header, scattered, "reserved")
    assert [match["license"] for match in header_matches] == [
        "LicenseRef-All-Rights-Reserved",
        "Apache-2.0",
    ]
    assert other_matches == [[], []]


def test_returns_all_edge_case_rows_and_scans_long_texts_in_full(spark):
    licensed_rows = [
        document(None, f"{prose(1, 200_000)} Released under the MIT License")
    ] * 2
    result_df = scan_licenses(
        build_corpus_df(spark, edge_case_documents() + licensed_rows)
    ).select("doc_id", "licenses")
    assert_same_rows(
        result_df,
        [(row["doc_id"], []) for row in edge_case_documents()] + [(None, ["MIT"])] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(build_corpus_df(spark, [])).isEmpty()


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="Invented"):
        TemplateIndex([("Invented", "Free use")], LicenseScanSettings())


def test_query_matches_reference_substring_search(spark, medium_data):
    templates = [
        (name, normalize_words(template_text))
        for name, template_text in STANDARD_TEMPLATES
    ]
    texts = [
        (row["doc_id"], normalize_words(row["text"]))
        for row in read_generated_rows(medium_data)
    ]
    expected = [
        (
            doc_id,
            sorted(
                {name for name, template_text in templates if template_text in text}
            ),
        )
        for doc_id, text in texts
    ]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(
        queries.license_scan(spark, medium_data).select("doc_id", "licenses"), expected
    )
