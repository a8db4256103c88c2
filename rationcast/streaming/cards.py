"""Per-card tables updated incrementally from the transaction stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rationcast.plans.incremental import IncrementalTable
from rationcast.sources.schemas import typed_transactions
from rationcast.streaming.base import start_job


def start_merge_stream(
    table: IncrementalTable, stream_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of raw transaction lines into a consumption, panel or card status table."""
    return start_job(
        typed_transactions(stream_df).select(*table.READS),
        table.merge,
        table.path,
        interval,
    )
