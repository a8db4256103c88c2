"""Per-shop tables republished from running totals after each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rationcast.domain import COMMODITY, MONTH, PREDICTED, PREDICTION_MONTH, SHOP
from rationcast.functions.months import MonthSpan, format_month
from rationcast.functions.numbers import ABSOLUTE_TOLERANCE, net_sum
from rationcast.operators.baselines import ROLLING_MONTHS, trailing_mean
from rationcast.operators.panel import (
    filter_dated_rows,
    filter_entity_rows,
    month_span,
    fill_unknown_shop,
    filter_month_range,
)
from rationcast.plans.incremental import read_committed_span
from rationcast.sources.commits import CommitLog
from rationcast.sources.schemas import typed_transactions
from rationcast.streaming.base import start_job


class OfftakeTracker:
    """Track each shop's month-to-date offtake against its forecast, to detect shops running out of stock.

    Only the forecast's months are aggregated. Each month range has its own folder, so a new one starts with no state.
    """

    def __init__(self, shop_forecast: DataFrame, path: str) -> None:
        self._forecast = shop_forecast.select(SHOP, PREDICTION_MONTH, PREDICTED)
        self._span = month_span(
            shop_forecast.select(F.col(PREDICTION_MONTH).try_cast("date").alias(MONTH))
        )
        self._log = CommitLog(
            shop_forecast.sparkSession,
            f"{path}/{self._span.first}_to_{self._span.last}",
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the offtake query."""
        lines = filter_month_range(
            filter_dated_rows(typed_transactions(stream_df)),
            self._span.first,
            self._span.last,
        )
        totals = (
            fill_unknown_shop(lines)
            .groupBy(SHOP, MONTH)
            .agg(F.sum("qty").alias("collected_kg"))
        )
        return start_job(totals, self._publish, self._log.path, interval, "complete")

    def read(self) -> DataFrame:
        """Return the latest offtake table, with one row per shop in the forecast."""
        return self._log.latest("offtake")

    def _publish(self, batch_name: str, totals: DataFrame) -> None:
        shop_totals = totals.select(
            SHOP, format_month(MONTH).alias(PREDICTION_MONTH), "collected_kg"
        )
        remaining_kg = F.col(PREDICTED) - F.col("collected_kg")
        with self._log.commit(batch_name) as commit:
            # Writing the totals consumes every state partition exactly once, which makes Spark commit the state.
            offtake = (
                self._forecast.join(
                    commit.replace("totals", shop_totals),
                    [SHOP, PREDICTION_MONTH],
                    "left",
                )
                .fillna({"collected_kg": 0.0})
                .withColumns(
                    {
                        "remaining_kg": remaining_kg,
                        "is_over": remaining_kg < -ABSOLUTE_TOLERANCE,
                    }
                )
            )
            commit.replace("offtake", offtake)


class StreamingBaseline:
    """Maintain a three-month rolling mean per shop and commodity over a static history plus all streamed lines.

    The window only moves forward, so expired months can be dropped. Each shop-commodity row stores the totals of
    the four months that can still affect the mean, so the cost of a batch is independent of the history's length.
    """

    KEYS = (SHOP, COMMODITY)

    def __init__(self, history: DataFrame, path: str) -> None:
        self._history = history
        self._log = CommitLog(history.sparkSession, path)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the forecast query. The history is read only on the first start."""
        self.merge("history", typed_transactions(self._history))
        lines = typed_transactions(stream_df).select(*self.KEYS, MONTH, "qty")
        return start_job(lines, self.merge, self._log.path, interval)

    def read(self) -> DataFrame:
        """Return the latest published forecast."""
        return (
            self._log.latest("forecast")
            .filter(F.col(PREDICTION_MONTH).isNotNull())
            .drop("recent")
        )

    def merge(self, batch_name: str, lines: DataFrame) -> bool:
        """Merge a batch of typed lines and republish the full forecast. Return False if it was already committed."""
        if batch_name in self._log:
            return False
        with self._log.commit(batch_name) as commit:
            # Keep null keys: lines without a shop or commodity still count towards the history's month range.
            batch_totals = commit.replace(
                "arrived",
                lines.groupBy(*self.KEYS, MONTH).agg(net_sum("qty").alias("qty")),
            )
            span = MonthSpan.covering(
                [
                    *read_committed_span(self._log).months(),
                    *month_span(batch_totals).months(),
                ]
            )
            commit.note = {"months": span.months()}
            commit.replace(
                "forecast",
                self._forecast(filter_entity_rows(batch_totals, self.KEYS), span),
            )
        return True

    def _forecast(self, totals: DataFrame, span: MonthSpan) -> DataFrame:
        if self._log.has_table("forecast"):
            totals = totals.unionByName(
                self._log.latest("forecast").select(
                    *self.KEYS, F.inline_outer("recent")
                )
            )
        is_recent = F.col(MONTH) >= span.from_last(-ROLLING_MONTHS)
        recent_totals = F.collect_list(F.when(is_recent, F.struct(MONTH, "qty")))
        return (
            totals.groupBy(*self.KEYS, F.when(is_recent, F.col(MONTH)).alias(MONTH))
            .agg(net_sum("qty").alias("qty"))
            .groupBy(*self.KEYS)
            .agg(
                trailing_mean("qty", span).alias(PREDICTED),
                recent_totals.alias("recent"),
            )
            .withColumn(PREDICTION_MONTH, format_month(span.from_last(1)))
        )
