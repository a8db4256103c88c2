"""A quality classifier: gradient-boosted trees over text statistics, fitted on a bounded sample of labelled texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.llm.arrays import to_binary_array
from rationcast.llm.boosted_trees import FlatTrees, TreeSettings, fit_trees
from rationcast.llm.tables import document_id, document_text, select_id_and_text
from rationcast.llm.tasks import map_texts
from rationcast.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from rationcast.sources import files

MAX_TRAINING_ROWS = 50_000

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5 to favour recall.
THRESHOLD = 0.3

_TREE_ARRAY_FIELDS = ("features", "thresholds", "leaves")


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a row is in the held-out test fold: the CRC-32 of its id string is divisible by `n_folds`."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(False),
    )


def _compute_packed_statistics(texts: pa.Array) -> pa.Array:
    return to_binary_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTIC_NAMES),
    )


def _sample_labels(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `max_rows` labelled ids with the lowest hashes, prefiltering by hash to keep the sort small."""
    valid_labels = labels.filter(F.col("quality").cast("double").between(0, 1))
    mean_labels = valid_labels.groupBy(document_id()).agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    matched_labels = mean_labels.join(
        documents.select(document_id()).distinct(), "doc_id", "left_semi"
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    oversample_fraction = (2 * max_rows + 100) / max(matched_labels.count(), 1)
    return (
        matched_labels.filter(sample_key < oversample_fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality from 0 to 1, using the full text as the only input."""

    trees: FlatTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        settings: TreeSettings = TreeSettings(),
    ) -> "QualityClassifier":
        """Train on at most `max_training_rows` examples from `labels` (`doc_id`, `quality` 0 or 1).

        Features of the sampled texts are computed on the executors, and only those are collected to the driver.
        Sampling is by id hash, so it is deterministic.

        Null labels and labels with null or unknown ids are ignored. Multiple labels for an id are averaged, and only
        one text is used per id. If there are no labels, every score is 0.5.
        """
        sample = F.broadcast(_sample_labels(documents, labels, max_training_rows))
        statistics = map_texts(F.col("text"), _compute_packed_statistics, "binary")
        examples = (
            select_id_and_text(documents)
            .join(sample, "doc_id")
            .select("doc_id", "label", statistics.alias("row"))
        )
        examples = (
            examples.groupBy("doc_id", "label")
            .agg(F.min("row").alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.frombuffer(
            b"".join(examples["row"].to_pylist()), np.float32
        ).reshape(-1, len(STATISTIC_NAMES))
        return cls(fit_trees(features, examples["label"].to_numpy(), settings))

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.trees.probabilities(compute_text_statistics(texts)))

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for every row, without a shuffle.

        Null text is scored as an empty string. Null ids and duplicate rows are preserved, other columns are
        ignored, and empty input produces empty output.
        """
        scored = documents.select(
            document_id(),
            map_texts(document_text(), self._score_texts, "double").alias("score"),
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving all columns."""
        return documents.filter(
            map_texts(document_text(), self._score_texts, "double") >= threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        arrays = {
            name: getattr(self.trees, name).tolist() for name in _TREE_ARRAY_FIELDS
        }
        files.write_json(
            spark,
            path,
            {
                "statistics": STATISTIC_NAMES,
                "base_score": self.trees.base_score,
                **arrays,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Read a saved model."""
        saved = files.read_json(spark, path)
        if tuple(saved["statistics"]) != STATISTIC_NAMES:
            raise ValueError(
                f"{path} was fitted on other statistics than this version computes"
            )
        return cls(
            FlatTrees(
                saved["base_score"],
                *(np.array(saved[name]) for name in _TREE_ARRAY_FIELDS),
            )
        )
