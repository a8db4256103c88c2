"""Per-card tables that are updated incrementally, without rescanning the transaction history.

A line can arrive any number of months late, so no month is ever final. Each batch is reduced to partial aggregates,
and only the affected rows are recomputed and upserted. Merges are idempotent: each batch is merged in one named
commit, and merging the same name again is a no-op.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import (
    CARD,
    COMMODITY,
    DORMANT_AFTER_MONTHS,
    MONTH,
    QUANTITY,
    SHOP,
)
from rationcast.functions.months import MonthSpan, calendar_months_between
from rationcast.functions.numbers import net_sum
from rationcast.operators.joins import join_lookup
from rationcast.operators.lifecycle import last_active_month
from rationcast.operators.panel import (
    MEASURES,
    merge_partial_aggregates,
    finalize_aggregates,
    filter_dated_rows,
    filter_entity_rows,
    month_grid,
    fill_unknown_shop,
    preaggregate_transactions,
)
from rationcast.operators.shops import latest_visit_time, latest_visit
from rationcast.sources.commits import Commit, CommitLog

CARD_MONTH_KEYS = (CARD, MONTH)


def read_committed_span(log: CommitLog) -> MonthSpan:
    """Return the span of the `months` recorded in the latest commit's metadata."""
    return MonthSpan.covering(map(date.fromisoformat, log.note().get("months", ())))


class IncrementalTable(ABC):
    """A table keyed by `KEYS` and built incrementally from the `READS` columns of typed transaction lines."""

    KEYS: tuple[str, ...]
    READS: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._log = CommitLog(spark, path)

    def read(self) -> DataFrame:
        """Return the current table."""
        return self._log.merged("rows", self.KEYS)

    def span(self) -> MonthSpan:
        """Return the span of months covering all lines merged so far."""
        return read_committed_span(self._log)

    def merge(self, batch_name: str, lines: DataFrame) -> bool:
        """Merge a named batch of typed lines, reading it once. Return False if it was already merged."""
        if batch_name in self._log:
            return False
        with self._log.commit(batch_name) as commit:
            partials_df = self._store_partials(lines, commit)
            affected_months = [
                month
                for (month,) in filter_dated_rows(partials_df)
                .select(MONTH)
                .distinct()
                .collect()
            ]
            commit.note = {"months": self._months_with(affected_months)}
            commit.upsert(
                "rows",
                self._changed_rows(
                    filter_entity_rows(partials_df, [CARD]), affected_months, commit
                ),
                self.KEYS,
            )
        return True

    def _months_with(self, affected_months: list[date]) -> list[date]:
        return MonthSpan.covering([*self.span().months(), *affected_months]).months()

    @abstractmethod
    def _store_partials(self, lines: DataFrame, commit: Commit) -> DataFrame:
        """Write a batch's partial aggregates, including lines with a null card or month."""

    @abstractmethod
    def _changed_rows(
        self, partials_df: DataFrame, affected_months: list[date], commit: Commit
    ) -> DataFrame:
        """Return the rows to upsert, given a batch's partial aggregates and the months they cover."""


class ConsumptionTable(IncrementalTable):
    """Kilograms and exact distinct transaction and commodity counts per card and observed month."""

    KEYS = CARD_MONTH_KEYS
    READS = (*CARD_MONTH_KEYS, "txn_no", COMMODITY, "qty")

    def _store_partials(self, lines: DataFrame, commit: Commit) -> DataFrame:
        # Exact counts need every transaction in a month, so the partial aggregates of all batches are retained.
        return commit.extend(
            "partials", preaggregate_transactions(lines, [CARD]), sort_by=MONTH
        )

    def _changed_rows(
        self, partials_df: DataFrame, affected_months: list[date], commit: Commit
    ) -> DataFrame:
        aggregates_df = filter_dated_rows(partials_df)
        if self._log.has_table("partials"):
            existing_df = self._log.appended("partials").filter(
                F.col(MONTH).isin(affected_months)
            )
            matched_df = join_lookup(
                existing_df,
                aggregates_df.select(*CARD_MONTH_KEYS).distinct(),
                CARD_MONTH_KEYS,
                "left_semi",
            )
            aggregates_df = merge_partial_aggregates(
                matched_df.unionByName(aggregates_df), [CARD]
            )
        return finalize_aggregates(aggregates_df, [CARD])


class PanelTable(ConsumptionTable):
    """The dense card-by-month panel: a `ConsumptionTable` that adds zero-filled rows for new cards and months."""

    def _changed_rows(
        self, partials_df: DataFrame, affected_months: list[date], commit: Commit
    ) -> DataFrame:
        batch_cards = partials_df.select(CARD).distinct()
        existing_cards = (
            self._log.appended("cards")
            if self._log.has_table("cards")
            else batch_cards.filter(F.lit(False))
        )
        new_cards = commit.extend(
            "cards", batch_cards.join(existing_cards, CARD, "left_anti"), sort_by=CARD
        )
        months = self._months_with(affected_months)
        new_months = sorted(set(months) - set(self.span().months()))
        new_keys_df = month_grid(new_cards, months).union(
            month_grid(existing_cards, new_months)
        )
        aggregates_df = super()._changed_rows(partials_df, affected_months, commit)
        return aggregates_df.join(new_keys_df, list(CARD_MONTH_KEYS), "full").fillna(
            0, list(MEASURES)
        )


class CardStatusTable(IncrementalTable):
    """Each card's current shop and dormancy status.

    A late-arriving negative quantity can make an active month inactive, so each card's row stores its monthly
    totals. A merge looks up only the cards in the batch and never reprocesses earlier batches.
    """

    KEYS = (CARD,)
    READS = (*CARD_MONTH_KEYS, "allotment_date", "txn_ts", SHOP, "qty")

    def read(self, threshold: int = DORMANT_AFTER_MONTHS) -> DataFrame:
        """Return the current table. Dormancy is computed on read, so a new month does not rewrite inactive cards."""
        months_inactive = calendar_months_between(
            self.span().from_last(), "last_active_month"
        )
        is_inactive = F.coalesce(months_inactive >= threshold, F.lit(False))
        status_df = fill_unknown_shop(
            super().read().select(CARD, f"visit.{SHOP}", "last_active_month")
        )
        return status_df.withColumns(
            {"months_inactive": months_inactive, "is_inactive": is_inactive}
        )

    def _store_partials(self, lines: DataFrame, commit: Commit) -> DataFrame:
        return commit.replace(
            "partials",
            lines.groupBy(*CARD_MONTH_KEYS, SHOP).agg(
                net_sum("qty").alias(QUANTITY), latest_visit_time()
            ),
        )

    def _changed_rows(
        self, partials_df: DataFrame, affected_months: list[date], commit: Commit
    ) -> DataFrame:
        if self._log.has_table("rows"):
            existing_df = self._log.merged("rows", self.KEYS).join(
                partials_df.select(CARD), CARD, "left_semi"
            )
            partials_df = partials_df.unionByName(
                existing_df.select(CARD, "visit.*", F.inline("months"))
            )
        monthly_df = partials_df.groupBy(*CARD_MONTH_KEYS).agg(
            net_sum(QUANTITY).alias(QUANTITY), latest_visit().alias("visit")
        )
        return monthly_df.groupBy(CARD).agg(
            F.max("visit").alias("visit"),
            last_active_month().alias("last_active_month"),
            F.collect_list(F.struct(MONTH, QUANTITY)).alias("months"),
        )
