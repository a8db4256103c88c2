"""Quality rules with thresholds fitted per language and source. Runs entirely in the JVM.

Each task builds a quantile sketch of every signal, Spark merges the sketches (Greenwald-Khanna summaries), and each
group's thresholds are Tukey fences around its quartiles. Unlike a fixed percentile cutoff, a fence removes nothing
from a clean group and all outliers from a noisy one, provided each kind of outlier is under 25% of the group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.llm.tables import WORD_PATTERN, document_id, document_text
from rationcast.sources.workspace import store

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_echo_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPER_WORD_PATTERN = r"\p{Lu}{2}[^\x20\x09-\x0D]*"

# Quantiles used to estimate a group's spread when its interquartile range (IQR) is zero.
_TAIL_QUANTILES = (0.8, 0.85, 0.9, 0.95)

# Enough bits for any array index.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRule:
    """Flags documents whose per-word metric is far above the group's quartiles, or also far below if `two_sided`.

    Most groups have no symbols or repeats at all, so `least_spread` sets a minimum for the IQR. If the IQR is zero,
    the spread extends to the highest quantile, up to 95%, that would pass using `least_spread` alone. Higher
    quantiles may be outliers, which must not inflate their own threshold.
    """

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class AdaptiveRules:
    """Settings for the fixed base checks that every document must pass and for fitting per-group thresholds.

    Thresholds are `fence` times the spread beyond the quartiles, whose relative rank error is at most `1 / accuracy`.
    A source with fewer than `min_group_rows` documents in a language falls back to that language's thresholds, and
    a language with too few documents falls back to the corpus thresholds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    rules: Sequence[QualityRule] = (
        QualityRule("word_length", "word_chars", least_spread=0.5, two_sided=True),
        QualityRule("symbols", "n_symbols", least_spread=0.03),
        QualityRule("duplicate_lines", "n_dup_lines", least_spread=0.02),
        QualityRule("repeated_words", "n_repeat_words", least_spread=0.09),
        QualityRule("shouting", "n_upper_words", least_spread=0.05),
        QualityRule("echoed_words", "n_echo_words", least_spread=0.08),
    )
    fence: float = 3.0
    min_group_rows: int = 50
    accuracy: int = 2000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. The optimiser may otherwise inline it into a lambda body."""
    return F.transform(F.array(value), body)[0]


def _split_words(text: Column) -> Column:
    """Split text into the matches of `WORD_PATTERN`. Splitting on a literal character is faster than the regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Items must sort by `key` so that duplicates are adjacent."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), filter_sorted)


def _candidate_repeat_starts(words: Column, n: int) -> Column:
    """Return the 0-based start indices of n-grams that share their first, middle and last words with another.

    The result includes every repeated n-gram and possibly a few false positives. A checksum of the three words and
    the start index are packed into one integer, which sorts much faster than the n-gram text.
    """

    def pack_key(first_word: Column, start: Column) -> Column:
        sampled_words = F.concat(
            first_word, F.get(words, start + n // 2), F.get(words, start + (n - 1))
        )
        return F.shiftleft(
            F.crc32(sampled_words.cast("binary")), _START_BITS
        ).bitwiseOR(start)

    packed_keys = F.transform(F.slice(words, 1, F.size(words) - n + 1), pack_key)
    candidates = _filter_duplicated_items(
        packed_keys, lambda key: F.shiftright(key, _START_BITS)
    )
    return F.transform(
        candidates, lambda key: key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
    )


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(n)))
        return F.struct(text.cast("binary").alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(F.lit(n), start - F.get(starts, index - 1)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    repeated = _filter_duplicated_items(
        F.transform(_candidate_repeat_starts(words, n), build_ngram),
        lambda x: x["text"],
    )
    return F.when(
        F.size(words) > n, _let(F.sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def compute_text_metrics(
    documents_df: DataFrame, settings: AdaptiveRules = AdaptiveRules()
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the `METRIC_COLUMNS` and `base_failed` per document, without a shuffle."""
    text = F.col("text")
    group_cols = (F.col(name).cast("string") for name in ("lang", "source"))
    text_df = documents_df.select(
        document_id(), *group_cols, document_text().alias("text")
    )

    def build_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
            _count_repeated_words(words, settings.repeat_window),
            F.regexp_count(text, F.lit(_UPPER_WORD_PATTERN)),
            F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(METRIC_COLUMNS, counts)
            )
        )

    metrics_df = text_df.select(
        "doc_id",
        "lang",
        "source",
        F.inline(F.transform(F.array(_split_words(text)), build_metrics)),
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < settings.min_words) | too_repetitive
    )


def _per_word_ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.measure, "n_words")


def fit_thresholds(
    metrics_df: DataFrame, settings: AdaptiveRules = AdaptiveRules()
) -> DataFrame:
    """Fit thresholds for each sufficiently large group from the `compute_text_metrics` rows that pass the base checks.

    `limits` holds the thresholds, and `scope` gives the grouping level: `source` (within a language), `lang` or
    `corpus`.
    """

    def compute_bounds(rule: QualityRule) -> Column:
        quantiles = F.percentile_approx(
            _per_word_ratio(rule), [0.25, 0.75, *_TAIL_QUANTILES], settings.accuracy
        )
        q1, q3 = quantiles[0], quantiles[1]
        inlier_quantiles = F.filter(
            quantiles, lambda value: value <= q3 + settings.fence * rule.least_spread
        )
        spread = F.when(q3 > q1, q3).otherwise(F.array_max(inlier_quantiles)) - q1
        margin = settings.fence * F.greatest(spread, F.lit(rule.least_spread))
        lower_bound = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            rule.name
        )

    scope = (
        F.when(F.grouping("lang") == 1, "corpus")
        .when(F.grouping("source") == 1, "lang")
        .otherwise("source")
    )
    groups = metrics_df.filter(~F.col("base_failed")).rollup("lang", "source")
    thresholds = F.struct(*map(compute_bounds, settings.rules))
    groups = groups.agg(
        scope.alias("scope"), F.count("*").alias("n_rows"), thresholds.alias("limits")
    )
    return groups.filter(
        (F.col("n_rows") >= settings.min_group_rows) | (F.col("scope") == "corpus")
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    settings: AdaptiveRules = AdaptiveRules(),
) -> DataFrame:
    """Join each row to the most specific group with thresholds. Adds `kept`, `broken_rules` and the group's `scope`."""
    join_keys_by_scope = {"source": ("lang", "source"), "lang": ("lang",)}
    scoped_thresholds = F.struct("scope", "limits")
    joined_df = metrics_df
    for scope, key_cols in join_keys_by_scope.items():
        join_key = F.struct(*key_cols).alias("group")
        scope_df = thresholds_df.filter(F.col("scope") == scope).select(
            join_key, scoped_thresholds.alias(f"of_{scope}")
        )
        joined_df = (
            joined_df.select("*", join_key)
            .join(scope_df, "group", "left")
            .drop("group")
        )
    corpus_thresholds = (
        thresholds_df.filter(F.col("scope") == "corpus")
        .select(scoped_thresholds)
        .scalar()
    )
    joined_df = joined_df.withColumn(
        "found", F.coalesce("of_source", "of_lang", corpus_thresholds)
    )

    def name_if_violated(rule: QualityRule) -> Column:
        bounds = F.col("found.limits")[rule.name]
        return F.when(
            ~_per_word_ratio(rule).between(bounds["low"], bounds["high"]), rule.name
        )

    violations = F.array_compact(F.array(*map(name_if_violated, settings.rules)))
    is_valid = ~F.col("base_failed") & (F.size(violations) == 0)
    return joined_df.select(
        *metrics_df.columns,
        is_valid.alias("kept"),
        violations.alias("broken_rules"),
        "found.scope",
    )


def evaluate_quality_rules(
    documents_df: DataFrame, settings: AdaptiveRules = AdaptiveRules()
) -> DataFrame:
    """Compute metrics for `documents_df` (`doc_id`, `text`, `lang`, `source`), then fit and apply thresholds.

    Returns one row per input row, with the columns from `compute_text_metrics` and `apply_thresholds`. The text is
    read once and never shuffled; each task sends one sketch per group to the reducer, regardless of group size.

    Null or blank text has no words and fails the base checks. A null language or source forms its own group.
    Thresholds are inclusive. Null IDs and duplicate rows are counted and returned as is. Other columns are ignored,
    and empty input produces empty output.
    """
    metrics_df = store(compute_text_metrics(documents_df, settings), "quality-measures")
    return apply_thresholds(
        metrics_df,
        store(fit_thresholds(metrics_df, settings), "quality-limits"),
        settings,
    )
