"""Last-use timestamps persisted across runs for incremental audits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import timestamp_literal
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.usage import last_activity
from grantscope.sinks.upserts import UpsertTable
from grantscope.streaming.job import StreamJob

_USES_SCHEMA = "account_id string, entity_arn string, service_namespace string, event_time timestamp, settled boolean"


def track_last_use(activity: DataFrame, folder: str, as_of: datetime) -> StreamJob:
    """Merge new activity into the usage table; the job's result is each service's last use at ``as_of``.

    Events up to ``as_of`` are compacted to the latest per grant and marked ``settled``. Later events
    are retained individually, because their files will not be reread and future audit times are
    unknown. An ``as_of`` earlier than a settled event cannot be computed and raises ``ValueError``.
    """
    table = UpsertTable(
        activity.sparkSession,
        f"{folder}/last_use",
        _USES_SCHEMA,
        [*GRANT_KEY, "event_time"],
        GRANT_KEY,
    )
    is_after_cutoff = F.col("event_time") > timestamp_literal(as_of)
    if not table.read().where(is_after_cutoff & F.col("settled")).isEmpty():
        raise ValueError(
            f"The state in {folder} has moved past {as_of}; audit that time from the full log"
        )

    def compact_events(events: DataFrame) -> DataFrame:
        return (
            events.groupBy(
                *GRANT_KEY,
                F.when(is_after_cutoff, F.col("event_time")).alias("upcoming"),
            )
            .agg(F.max("event_time").alias("event_time"))
            .select(*GRANT_KEY, "event_time", F.isnull("upcoming").alias("settled"))
        )

    return StreamJob(
        folder,
        activity.where("entity_arn IS NOT NULL").select(*GRANT_KEY, "event_time"),
        lambda batch, batch_id: table.merge(
            batch_id, compact_events(batch), compact_events
        ),
        lambda: last_activity(table.read(), as_of),
    )
