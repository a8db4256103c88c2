"""License detection using MinHash LSH over sliding windows, with candidates verified by exact containment.

Templates are grouped by length. A group with stride `s` scans windows of `2s` shingles starting every `s` shingles,
so any passage of up to `s` shingles falls entirely within some window. The containment threshold implies a lower
bound on the Jaccard similarity between a template and a matching window. Each group uses enough LSH bands for a
pair at that lower bound to collide with the required probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.llm.arrays import HashLookup, splitmix64_finalize
from rationcast.llm.license_templates import STANDARD_TEMPLATES
from rationcast.llm.tables import document_id, document_text
from rationcast.llm.tasks import map_texts
from rationcast.llm.words import (
    ALPHANUMERIC,
    CHARACTER_START,
    Shingles,
    Words,
    in_class,
)

# A passage may be longer than its template by this factor, to allow for filled-in names and dates.
WINDOW_SIZE_FACTOR = 1.25

_MATCH_FIELDS = {
    "license": pa.string(),
    "template": pa.int64(),
    "containment": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_MATCHES_TYPE = "array<struct<license: string, template: long, containment: double, start: long, end: long>>"


@dataclass(frozen=True)
class LicenseScanSettings:
    """Match criteria and LSH parameters, including the allowed false negative probability.

    A window matches a template if it contains at least the fraction `containment` of the template's distinct shingles.
    """

    shingle_words: int = 3
    containment: float = 0.8
    miss_probability: float = 1e-6
    rows_per_band: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "containment must lie in (0, 1] and miss_probability in (0, 1)"
            )

    def needed(self, n_shingles: int) -> int:
        """Return the minimum number of template shingles a window must contain to match."""
        return math.ceil(round(self.containment * n_shingles, 9))

    def least_similarity(self, n_shingles: int, window: int) -> float:
        """Return the minimum Jaccard similarity between a template and a matching window."""
        min_overlap = self.needed(n_shingles)
        return min_overlap / (window + n_shingles - min_overlap)

    def bands(self, similarity: float) -> int:
        """Return the fewest bands that keep the false negative rate within `miss_probability` at this similarity."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(similarity**self.rows_per_band))
        )


class _Match(NamedTuple):
    """A template match in one window: counts of distinct shingles found and missing, and the matched positions."""

    template: int
    found: int
    missing: int
    positions: np.ndarray


class _BandTable:
    """LSH band table for the templates that share a window size."""

    def __init__(
        self,
        stride: int,
        templates: dict[int, np.ndarray],
        settings: LicenseScanSettings,
    ):
        self._stride = stride
        self._templates = templates
        self._scan = settings
        n_bands = settings.bands(
            min(
                settings.least_similarity(len(template), 2 * stride)
                for template in templates.values()
            )
        )
        rng = np.random.default_rng([settings.seed, stride])
        self._salts = rng.integers(
            0, 1 << 64, (n_bands, settings.rows_per_band, 1), np.uint64
        )
        self._vocabulary = HashLookup(
            np.unique(np.concatenate(list(templates.values())))
        )

        buckets = defaultdict(list)
        for template_id, shingles in templates.items():
            for key in self._band_keys(shingles).tolist():
                buckets[key].append(template_id)
        self._bucket_keys = HashLookup(np.array(sorted(buckets), np.uint64))
        self._buckets = [buckets[key] for key in sorted(buckets)]

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        return splitmix64_finalize(self._salts ^ shingles).min(axis=2).sum(axis=1)

    def _windows(self, shingles: Shingles) -> list[tuple[int, int]]:
        """Return (text index, first shingle index) for each window to hash.

        Windows that share no shingle with any template cannot collide and are skipped.
        """
        hit_positions, _ = self._vocabulary.find(shingles.hashes)
        text_indices = (
            np.searchsorted(shingles.offsets, hit_positions, side="right") - 1
        )
        starts = (
            hit_positions
            - (hit_positions - shingles.offsets[text_indices]) % self._stride
        )
        prev_starts = np.maximum(starts - self._stride, shingles.offsets[text_indices])
        return sorted(
            {
                *zip(text_indices.tolist(), prev_starts.tolist()),
                *zip(text_indices.tolist(), starts.tolist()),
            }
        )

    def matches(self, shingles: Shingles) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) for each LSH candidate pair that passes the exact containment check."""
        for text_index, start in self._windows(shingles):
            window = shingles.hashes[
                start : min(start + 2 * self._stride, shingles.offsets[text_index + 1])
            ]
            _, collisions = self._bucket_keys.find(self._band_keys(window))
            for template_id in {
                template_id
                for bucket in collisions.tolist()
                for template_id in self._buckets[bucket]
            }:
                template = self._templates[template_id]
                shingle_indices = np.searchsorted(template, window)
                hit_positions = np.flatnonzero(
                    template.take(shingle_indices, mode="clip") == window
                )
                n_found = len(set(shingle_indices[hit_positions].tolist()))
                if n_found >= self._scan.needed(len(template)):
                    yield text_index, _Match(
                        template_id,
                        n_found,
                        len(template) - n_found,
                        start + hit_positions,
                    )


def _suppress_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Drop matches that have at least half of their shingle positions covered by better matches.

    These come from similar licenses or from the same passage matching in a second window.
    """
    selected, covered = [], set()
    for match in sorted(
        matches,
        key=lambda m: (
            m.missing - m.found,
            m.template,
            m.positions[0],
            -len(m.positions),
        ),
    ):
        positions = set(match.positions.tolist())
        if 2 * len(positions & covered) < len(positions):
            selected.append(match)
            covered |= positions
    return sorted(selected, key=lambda match: match.positions[0])


class TemplateIndex:
    """Index for finding license templates in texts. Its size depends only on the templates."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], settings: LicenseScanSettings
    ):
        self._licenses = [name for name, _ in templates]
        self._width = settings.shingle_words
        by_stride = defaultdict(dict)
        for template_id, (name, text) in enumerate(templates):
            words = Words.of(pa.array([text]), ALPHANUMERIC)
            if len(words.hashes) < self._width:
                raise ValueError(
                    f"A template of {name} has fewer than {self._width} words"
                )
            shingles = words.shingles(self._width).hashes
            by_stride[1 << math.ceil(math.log2(WINDOW_SIZE_FACTOR * len(shingles)))][
                template_id
            ] = np.unique(shingles)
        self._classes = [
            _BandTable(stride, group, settings) for stride, group in by_stride.items()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = Words.of(texts, ALPHANUMERIC)
        shingles = words.shingles(self._width)
        matches_by_text = defaultdict(list)
        for band_table in self._classes:
            for text_index, match in band_table.matches(shingles):
                matches_by_text[text_index].append(match)

        results = [[] for _ in range(len(texts))]
        for text_index, matches in matches_by_text.items():
            start, end = words.text_offsets[text_index : text_index + 2]
            character_starts = start + np.flatnonzero(
                in_class(words.data[start:end], CHARACTER_START)
            )
            for (
                template_id,
                n_found,
                n_missing,
                positions,
            ) in _suppress_overlapping_matches(matches):
                span = (
                    words.starts[shingles.first_words[positions[0]]],
                    words.ends[shingles.last_words[positions[-1]]],
                )
                span = np.searchsorted(character_starts, span).tolist()
                results[text_index].append(
                    (
                        self._licenses[template_id],
                        template_id,
                        n_found / (n_found + n_missing),
                        *span,
                    )
                )
        return pa.array(results, pa.list_(pa.struct(_MATCH_FIELDS)))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    settings: LicenseScanSettings = LicenseScanSettings(),
) -> DataFrame:
    """Detect licenses declared anywhere in each document using (license, text) `templates`. Requires no shuffle.

    Returns one row per input row: `doc_id`, its distinct `licenses` in alphabetical order, and its `matches` in
    text order. Each match has the license, the template index, the exact containment, and the passage's `start`
    and `end` as zero-based code point offsets. Matching ignores ASCII punctuation, line breaks and ASCII case.
    Templates that match the same passage are scored by shingles found minus shingles missing. The highest-scoring
    one is reported, with ties broken by template order.

    Null or empty text produces empty lists. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    matches = map_texts(
        document_text(), TemplateIndex(templates, settings).search, _MATCHES_TYPE
    )
    licenses = F.sort_array(F.array_distinct("matches.license"))
    scanned = documents.select(document_id(), matches.alias("matches"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")
