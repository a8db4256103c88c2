"""Per-document quality statistics that distinguish prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from rationcast.llm.arrays import parent_indices, run_offsets, sums
from rationcast.llm.words import NON_ASCII, Words, byte_class, hash_spans, in_class

_PROSE_PUNCTUATION = b".,;:'\"()-"
_BYTE_SHARES = {
    "upper_share": byte_class(string.ascii_uppercase.encode()),
    "digit_share": byte_class(string.digits.encode()),
    "punctuation_share": byte_class(_PROSE_PUNCTUATION),
    "symbol_share": byte_class(
        string.punctuation.encode().translate(None, _PROSE_PUNCTUATION)
    ),
    "non_ascii_share": byte_class(NON_ASCII),
}
_LETTER = byte_class(string.ascii_letters.encode() + NON_ASCII)
_SENTENCE_END = byte_class(b".!?")

# The distinct-word ratio falls as a text gets longer, so distinct words are counted in fixed-size windows.
# Otherwise a book would look as repetitive as a page that repeats a single word.
_WINDOW_WORDS = 100

STATISTIC_NAMES = (
    "n_bytes",
    "n_words",
    "n_lines",
    *_BYTE_SHARES,
    "mean_word_bytes",
    "word_bytes_deviation",
    "short_word_share",
    "letter_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "word_entropy",
    "stutter_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def _count_occurrences(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each distinct hash within each list. Return the counts and each list's offset into them."""
    index_bits = np.uint64(len(offsets).bit_length())
    keys = np.sort(
        parent_indices(offsets).view(np.uint64) << (np.uint64(64) - index_bits)
        | hashes >> index_bits
    )
    key_offsets = run_offsets(keys)
    return np.diff(key_offsets), np.searchsorted(key_offsets, offsets)


def _compute_word_statistics(
    words: Words, ends_sentence: np.ndarray
) -> dict[str, np.ndarray]:
    n_words = np.maximum(np.diff(words.offsets), 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return sums(values, words.offsets) / n_words

    lengths = words.ends - words.starts
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts].tobytes()
    counts, count_offsets = _count_occurrences(words.hashes, words.offsets)
    text_idx = parent_indices(words.offsets)
    windows = run_offsets(
        text_idx, (np.arange(len(text_idx)) - words.offsets[text_idx]) // _WINDOW_WORDS
    )
    distinct_offsets = _count_occurrences(words.hashes, windows)[1][
        np.searchsorted(windows, words.offsets)
    ]
    n_runs = np.diff(
        np.searchsorted(run_offsets(words.hashes, text_idx), words.offsets)
    )
    trigrams = words.shingles(3)
    n_distinct_trigrams = np.diff(
        _count_occurrences(trigrams.hashes, trigrams.offsets)[1]
    )
    return {
        "n_words": np.diff(words.offsets),
        "mean_word_bytes": mean(lengths),
        "word_bytes_deviation": np.sqrt(
            np.maximum(mean(lengths**2) - mean(lengths) ** 2, 0)
        ),
        "short_word_share": mean(lengths <= 3),
        "letter_word_share": mean(in_class(first_bytes, _LETTER)),
        "sentence_end_share": mean(ends_sentence),
        "distinct_word_share": np.diff(distinct_offsets) / n_words,
        "word_entropy": np.log2(n_words)
        - sums(counts * np.log2(counts), count_offsets) / n_words,
        "stutter_share": (np.diff(words.offsets) - n_runs) / n_words,
        "distinct_trigram_share": n_distinct_trigrams
        / np.maximum(np.diff(trigrams.offsets), 1),
    }


def _compute_line_statistics(
    words: Words, ends_sentence: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute line statistics for each text, ignoring blank lines."""
    newline_positions = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_boundaries = np.union1d([0], np.searchsorted(words.starts, newline_positions))
    first_words = line_boundaries[:-1]
    last_words = line_boundaries[1:] - 1
    offsets = np.searchsorted(line_boundaries, words.offsets)
    line_hashes = hash_spans(
        words.data, words.starts[first_words], words.ends[last_words]
    )
    n_lines = np.maximum(np.diff(offsets), 1)
    return {
        "n_lines": np.diff(offsets),
        "words_per_line": np.diff(words.offsets) / n_lines,
        "distinct_line_share": np.diff(_count_occurrences(line_hashes, offsets)[1])
        / n_lines,
        "finished_line_share": sums(ends_sentence[last_words], offsets) / n_lines,
    }


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and columns in `STATISTIC_NAMES` order. Empty texts get all zeros."""
    words = Words.of(texts)
    n_bytes = np.diff(words.text_offsets) - 1
    ends_sentence = in_class(
        np.frombuffer(words.data, np.uint8)[words.ends - 1].tobytes(), _SENTENCE_END
    )
    columns = (
        {"n_bytes": n_bytes}
        | _compute_word_statistics(words, ends_sentence)
        | _compute_line_statistics(words, ends_sentence)
    )
    for name, lookup_table in _BYTE_SHARES.items():
        match_positions = np.flatnonzero(in_class(words.data, lookup_table))
        columns[name] = np.diff(
            np.searchsorted(match_positions, words.text_offsets)
        ) / np.maximum(n_bytes, 1)
    return np.column_stack([columns[name] for name in STATISTIC_NAMES]).astype(
        np.float32
    )
