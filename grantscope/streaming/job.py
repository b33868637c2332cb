"""Shared abstraction for streaming jobs.

No job sets a watermark, because dropping a late event could make a used permission look unused.
Per-key state is held in Spark's state store; per-event state is persisted in tables.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantscope.session import STATE_STORE_SETTINGS, preferring


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``updates`` with a micro-batch handler (``apply``) and a reader for the current ``result``.

    The checkpoint and tables are stored under ``folder``, so a job recreated with the same folder
    resumes where it stopped. ``apply`` must be idempotent, as an interrupted batch is replayed.
    """

    folder: str
    updates: DataFrame
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, triggering every minute by default; see ``DataStreamWriter.trigger``."""
        with preferring(self.updates.sparkSession, STATE_STORE_SETTINGS):
            return (
                self.updates.writeStream.outputMode("update")
                .foreachBatch(self.apply)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**(trigger or {"processingTime": "1 minute"}))
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all input available since the last checkpoint, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
