"""Segment-based encoding and word hashing must exactly match the naive reference implementations."""

import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rationcast.llm import tokenizing
from rationcast.llm.tokenizing import Encoder, read_tokenizer
from rationcast.llm.words import Words
from tests.llm.samples import (
    lowercase_ascii,
    edge_case_documents,
    prose,
    token_ids,
    split_words,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u3000",
    "\ufeff",
    "a",
    "The",
    "the",
    "'s",
    "'ll",
    "'",
    "12",
    ".",
    "é",
    "字",
    "\U0001f600",
    "\0",
    "<|endoftext|>",
    "<",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)

# A memory pool must outlive every array allocated from it.
TRACKING_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def encode_texts(
    encoder: Encoder, texts: list[str], text_type: pa.DataType = pa.string()
) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array(["sliced off", *texts], text_type)[1:], end_id=7
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_segment_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) + [7] for text in texts]


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(monkeypatch, text_type):
    for name, value in {
        "REMEMBERED_BYTES": 2000,
        "_SLOTS": 64,
        "_SEGMENTS_WORTH_A_COPY": 1,
    }.items():
        monkeypatch.setattr(tokenizing, name, value)
    small_cache_encoder = Encoder(read_tokenizer())
    for texts in [[prose(seed)] for seed in range(5)] + [
        [row["text"] or "" for row in edge_case_documents()]
    ]:
        assert encode_texts(small_cache_encoder, texts, text_type) == [
            token_ids(text) + [7] for text in texts
        ]


def test_cache_miss_does_not_copy_cached_segments():
    fresh_encoder = Encoder(read_tokenizer())
    text = " ".join(map(str, range(199_000, 201_000)))
    encode_texts(fresh_encoder, [" ".join(map(str, range(200_000)))])
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKING_MEMORY_POOL)
    try:
        assert encode_texts(fresh_encoder, [text]) == [token_ids(text) + [7]]
    finally:
        pa.set_memory_pool(default_pool)
    assert TRACKING_MEMORY_POOL.max_memory() < 1 << 20


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(1), "", "A  b\n"]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert encode_texts(Encoder(read_tokenizer(path)), texts) == expected


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_tokenizer()


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = []
    for words in (split_words(lowercase_ascii(text)) for text in texts):
        expected.append(
            [
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            ]
        )
    shingles = Words.of(pa.array(texts)).shingles(width)
    assert [end - start for start, end in pairwise(shingles.offsets)] == list(
        map(len, expected)
    )
    word_shingles = sum(expected, [])
    hashes = shingles.hashes.tolist()
    assert (
        len(set(zip(word_shingles, hashes)))
        == len(set(word_shingles))
        == len(set(hashes))
    )
