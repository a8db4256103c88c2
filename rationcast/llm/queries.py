"""Queries that apply the operators to a data folder's `documents` and `labels` tables. Each takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.llm.adaptive_rules import evaluate_quality_rules
from rationcast.llm.exact_dedup import find_exact_duplicates
from rationcast.llm.license_scan import scan_licenses
from rationcast.llm.pareto_mixing import SourceMix, assign_cyclic_weights
from rationcast.llm.prefix_join import find_near_duplicates
from rationcast.llm.quality_classifier import QualityClassifier, is_held_out
from rationcast.llm.shingle_sets import Similarity
from rationcast.llm.token_files import read_documents, write_token_files
from rationcast.sources.tables import read_table
from rationcast.sources.workspace import new_work_folder

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, percent=90)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def arrow_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, and read back each document's offset, token count and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    write_token_files(_documents(spark, data_dir), output_dir)
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-known licences declared in each document, with their positions."""
    return scan_licenses(_documents(spark, data_dir))


def pareto_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the size of the corpus."""
    documents = _documents(spark, data_dir)
    return SourceMix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).allocations()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using boosted trees trained without the held-out fold."""
    documents = _documents(spark, data_dir)
    scores = QualityClassifier.fit(
        documents, load_training_labels(spark, data_dir)
    ).score(documents)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicates(_documents(spark, data_dir)).drop("row_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count, at 90% Jaccard similarity on three-word shingles."""
    results = find_near_duplicates(
        _documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )
    return results.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality_rules(_documents(spark, data_dir))
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "broken_rules", "scope"
    )
