"""Streaming deduplication of resent transaction lines against the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rationcast.sources.commits import CommitLog
from rationcast.sources.schemas import DELIVERED_LINES_SCHEMA
from rationcast.sources.workspace import scratch_table
from rationcast.streaming.base import start_job


class LineDeduplicator:
    """Emit distinct incoming lines that are not in the history, comparing raw values with null-safe equality."""

    def __init__(self, history: DataFrame, path: str) -> None:
        self._columns = StructType.fromDDL(DELIVERED_LINES_SCHEMA).names
        self._history = history.select(self._columns)
        self._log = CommitLog(history.sparkSession, path)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the deduplication query."""
        return start_job(
            stream_df.select(self._columns), self._pass_on, self._log.path, interval
        )

    def read(self) -> DataFrame:
        """Return all deduplicated lines committed so far."""
        return self._log.appended("lines")

    def _pass_on(self, batch_name: str, batch_df: DataFrame) -> None:
        if batch_name in self._log:
            return
        seen_df = (
            self._history.union(self.read())
            if self._log.has_table("lines")
            else self._history
        )
        row_hash = F.xxhash64(*self._columns)
        date_col = F.col("allotment_date")
        with scratch_table(
            batch_df.distinct().withColumn("fingerprint", row_hash)
        ) as staged_df:
            # Duplicates share an allotment date, so the history is scanned only for the batch's dates. A semi join
            # on the row hash then finds the few candidates, without shuffling the history unless the hashes are
            # too large to broadcast. Only the final exact comparison drops rows, so hash collisions are harmless.
            dates = [
                value
                for (value,) in staged_df.filter(date_col.isNotNull())
                .select(date_col)
                .distinct()
                .collect()
            ]
            candidates = seen_df.filter(date_col.isin(dates) | date_col.isNull()).join(
                staged_df.select("fingerprint"),
                row_hash == F.col("fingerprint"),
                "left_semi",
            )
            with self._log.commit(batch_name) as commit:
                commit.write(
                    "lines",
                    staged_df.select(self._columns).subtract(candidates.distinct()),
                )
