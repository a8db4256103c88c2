"""Mix sources to target weights using Pareto order sampling (Rosén, 1997). Runs entirely in the JVM.

Each source is first replicated in full as many times as its target allows. The remainder of the target is sampled
without replacement, with an inclusion probability `p` that increases with document size. Documents with `p = 1` are
always selected, and the rest are ranked by `(u / (1 - u)) / (p / (1 - p))` for a uniform random `u`. The first `n`
are selected, where the sample size `n` is fixed in advance as the sum of their inclusion probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.llm.tables import (
    WORD_PATTERN,
    document_id,
    document_text,
    row_key,
    with_running_totals,
)
from rationcast.sources.workspace import store


@dataclass(frozen=True)
class MixSettings:
    """Budget and sampling settings for a source mix.

    `budget` is the output size as a multiple of the corpus size, and `max_copies` caps the copies per document.

    Inclusion probabilities are proportional to `size ** size_power`: 0 samples uniformly, and 1 samples in
    proportion to size. The word count of a fixed-size sample is random, so `draws` candidate samples are drawn
    per source and the one closest to the target is used.
    """

    budget: float = 1.5
    max_copies: int = 2
    size_power: float = 0.5
    draws: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.budget, self.size_power) < 0
            or min(self.max_copies, self.draws) < 1
        ):
            raise ValueError(
                "budget and size_power may not be negative; max_copies and draws must be positive"
            )


def _stratum_key() -> Column:
    """Wrap `source` in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _sampling_unit_columns() -> list[Column]:
    word_count = F.regexp_count(document_text(), F.lit(WORD_PATTERN)).cast("long")
    return [
        _stratum_key(),
        word_count.alias("size"),
        F.xxhash64(row_key()).alias("unit"),
    ]


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (`source`, `weight`) rows, assigning weights round-robin to sources in code point order, nulls last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    numbered = with_running_totals(
        sources, [F.asc_nulls_last("source")], {"number": F.lit(1)}
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(weight_cycle)].alias("weight")
    )


def _allocate_source_targets(
    units: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by water-filling and return each source's `source_size` and `target`.

    Each target is `min(cap, level * weight)`, with `level` chosen to exhaust the budget. Sources reach their caps
    in order of `cap / weight`. Capping any prefix of that order gives a lower bound on the level, and the bound is
    exact for one prefix, so the level is the maximum of these bounds.
    """
    weights = weights.groupBy(_stratum_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        units.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "stratum", "left")
    )
    sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    cap = settings.max_copies * F.col("source_size")
    weight = F.col("weight")
    reverse_cap_order = [F.try_divide(cap, weight).desc_nulls_first(), "stratum"]
    effective_cap = F.when(weight > 0, cap).otherwise(0)
    sources = with_running_totals(
        sources, reverse_cap_order, {"open_caps": effective_cap, "open_weight": weight}
    )

    budget_surplus = sources.select(
        settings.budget * F.sum("source_size") - F.sum(effective_cap)
    ).scalar()
    levels = sources.select(
        F.try_divide(budget_surplus + F.col("open_caps"), "open_weight").alias("level")
    )
    level = levels.select(F.zeroifnull(F.max("level"))).scalar()
    return sources.select(
        "stratum",
        "source_size",
        F.least(cap.cast("double"), level * weight).alias("target"),
    )


def _sampling_weight(settings: MixSettings) -> Column:
    return F.when(F.col("size") > 0, F.pow("size", settings.size_power)).otherwise(0.0)


def _inclusion_probability(settings: MixSettings) -> Column:
    return F.least(F.col("scale") * _sampling_weight(settings), F.lit(1.0))


def _compute_sampling_designs(
    units: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `whole_copies`, inclusion probability `scale` and `sample_size`.

    The scale makes the expected sampled word count equal the remaining target. It is found by water-filling over
    the source's distinct document sizes, as in `_allocate_source_targets`: the largest reach probability 1 first.
    A source with `w` words has fewer than `sqrt(2 * w) + 1` distinct sizes, regardless of its document count.
    """
    whole_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sizes = (
        units.groupBy("stratum", "size")
        .count()
        .join(targets.withColumn("whole_copies", whole_copies), "stratum")
    )

    words = F.col("count") * F.col("size")
    cumulative_window = Window.partitionBy("stratum").orderBy("size")
    take_all_words = F.col("source_size") - F.sum(words).over(cumulative_window)
    remainder = F.col("target") - F.col("whole_copies") * F.col("source_size")
    scale = F.try_divide(
        remainder - take_all_words,
        F.sum(words * _sampling_weight(settings)).over(cumulative_window),
    )
    sizes = sizes.withColumn("scale", scale)
    sizes = sizes.withColumn(
        "scale",
        F.greatest(F.max("scale").over(Window.partitionBy("stratum")), F.lit(0.0)),
    )

    expected_count = F.sum(
        F.when(
            _inclusion_probability(settings) < 1,
            F.col("count") * _inclusion_probability(settings),
        ).otherwise(0.0)
    )
    designs = sizes.groupBy("stratum", "source_size", "target", "whole_copies", "scale")
    return designs.agg(
        F.round(expected_count).cast("long").alias("sample_size"),
        (
            remainder
            - F.sum(F.when(_inclusion_probability(settings) == 1, words).otherwise(0))
        ).alias("sample_words"),
    )


def _ranking_key(settings: MixSettings) -> Column:
    """Return the Pareto ranking key: the odds of a uniform random value divided by the inclusion odds.

    The random value is a hash of the row, draw number and seed, so reruns are deterministic.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("unit", "draw", F.lit(settings.seed)), 12) + 0.5
    ) / float(1 << 52)
    probability = _inclusion_probability(settings)
    return F.try_divide(uniform * (1 - probability), (1 - uniform) * probability)


def _compute_cutoffs(
    units: DataFrame, designs: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the `draw` closest to each source's target and its `cutoff`, the largest ranking key in that sample."""
    candidates = units.join(designs.filter(F.col("sample_size") > 0), "stratum")
    candidates = candidates.filter(
        (_inclusion_probability(settings) > 0) & (_inclusion_probability(settings) < 1)
    )
    draws = candidates.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(settings.draws)))
    )
    ranking_keys = draws.select(
        "stratum",
        "draw",
        "sample_size",
        "sample_words",
        "size",
        _ranking_key(settings).alias("key"),
    )

    totals = {"rank": F.lit(1), "words": F.col("size")}
    ranked = with_running_totals(ranking_keys, ["key"], totals, per=["stratum", "draw"])
    samples = ranked.filter(F.col("rank") == F.col("sample_size"))
    abs_error = F.abs(F.col("words") - F.col("sample_words"))
    best_draws = samples.groupBy("stratum").agg(
        F.min(F.struct(abs_error.alias("miss"), "draw", "key")).alias("best")
    )
    return best_draws.select("stratum", "best.draw", F.col("best.key").alias("cutoff"))


class SourceMix:
    """A mix of `documents` (`doc_id`, `text`, `source`) sampled according to `weights` (`source`, `weight`).

    Sizes are measured in words. A budget of `settings.budget` times the total word count is allocated to sources by
    weight. Each target is capped at `settings.max_copies` times the source's size, and the excess is redistributed
    to the other sources by weight.

    Planning shuffles only a few numeric values per document and distributes the ranking of large sources across
    tasks. The resulting plan has one row per source and determines each document's copy count, so the texts are
    not shuffled as long as the plan is small enough to broadcast.

    A null source is treated as its own source. Sources without a positive weight get no allocation. Null or blank
    text has size 0 and receives only its source's whole copies. Null ids are allowed. Duplicate rows all count
    towards the sizes and are sampled together or not at all. Other columns do not affect sampling, and empty input
    produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
    ):
        self._documents = documents
        self._mixing = settings
        self._units = store(
            documents.select(document_id(), *_sampling_unit_columns()), "mix-sizes"
        )
        designs = store(
            _compute_sampling_designs(
                self._units,
                _allocate_source_targets(self._units, weights, settings),
                settings,
            ),
            "mix-designs",
        )
        self._plan = store(
            designs.join(
                _compute_cutoffs(self._units, designs, settings), "stratum", "left"
            ),
            "mix-plan",
        )

    def _with_copies(self, units: DataFrame) -> DataFrame:
        is_sampled = (_inclusion_probability(self._mixing) == 1) | (
            _ranking_key(self._mixing) <= F.col("cutoff")
        )
        copies = F.col("whole_copies") + F.when(is_sampled, 1).otherwise(0)
        return units.join(self._plan, "stratum").withColumn("copies", copies)

    def allocations(self) -> DataFrame:
        """Return one row per input row with its source's size and target, `copies` and words contributed (`taken`).

        `inclusion_probability` is the probability of receiving one copy in addition to the source's whole copies.
        """
        return self._with_copies(self._units).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "stratum.source",
            "copies",
            _inclusion_probability(self._mixing).alias("inclusion_probability"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, repeated once per allocated copy."""
        rows = self._with_copies(
            self._documents.select(
                F.struct("*").alias("row"), *_sampling_unit_columns()
            )
        )
        return rows.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select("row.*")
