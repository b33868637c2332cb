"""Core audit logic: classify each granted service as used, unused or never accessed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import (
    DAY,
    TimestampLike,
    subtract_days,
    iso_text,
    elapsed_units,
)
from grantscope.operators.accounts import DEFAULT_THRESHOLD_DAYS
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.primitives.planning import large

GRANT_KEY = (*PRINCIPAL_KEY, "service_namespace")
"""Key columns identifying a principal's permission to use a service."""

USED = "USED"
UNUSED = "UNUSED"
NEVER_ACCESSED = "NEVER_ACCESSED"

# An audit record's service list columns and their struct fields, in output schema order.
SERVICE_LISTS = {
    "unused_services": UNUSED,
    "used_services": USED,
    "never_accessed_services": NEVER_ACCESSED,
}
SERVICE_FIELDS = (
    "service_name",
    "service_namespace",
    "total_authenticated_entities",
    "last_accessed",
    "days_since_access",
    "status",
)

_ENTITY_COLUMNS = (*PRINCIPAL_KEY, "entity_name", "entity_type", "list_pos")


def attach_service_access(
    principals: DataFrame, jobs: DataFrame | None, services: DataFrame
) -> DataFrame:
    """Join each principal to its job ``error`` and its services, returning one row per service.

    A principal with a failed job, no response or no services keeps a single row with null service
    columns. A null namespace identifies these placeholder rows, so ``services`` must not contain any.
    """
    if jobs is None:
        with_errors = principals.withColumn("error", F.lit(None).cast("string"))
    else:
        with_errors = principals.join(
            large(jobs.select(*PRINCIPAL_KEY, "error")), list(PRINCIPAL_KEY), "left"
        )
    grants = services.withColumnsRenamed(
        {"account_id": "_account_id", "entity_arn": "_entity_arn"}
    )
    join_condition = F.expr(
        "account_id = _account_id AND entity_arn = _entity_arn AND error IS NULL"
    )
    return with_errors.join(large(grants), join_condition, "left").drop(
        "_account_id", "_entity_arn"
    )


def filter_granted_services(service_access: DataFrame) -> DataFrame:
    """Drop the placeholder rows for principals without services."""
    return service_access.where("service_namespace IS NOT NULL")


def access_status(
    last_used_col: str, as_of: TimestampLike, threshold_days: Column | int
) -> Column:
    """Return the status for a last-used timestamp. Access exactly ``threshold_days`` ago counts as used."""
    is_stale = F.col(last_used_col) < subtract_days(as_of, threshold_days)
    return (
        F.when(F.isnull(last_used_col), NEVER_ACCESSED)
        .when(is_stale, UNUSED)
        .otherwise(USED)
    )


def has_status(status: str) -> Column:
    """Return a predicate matching classified rows with the given status."""
    return F.col("status") == status


def status_counts(suffix: str = "") -> list[Column]:
    """Return aggregate expressions counting ``used``, ``unused`` and ``never_accessed`` rows."""
    statuses = (USED, UNUSED, NEVER_ACCESSED)
    return [
        F.count_if(has_status(status)).alias(status.lower() + suffix)
        for status in statuses
    ]


def classify_access(
    services: DataFrame,
    as_of: datetime,
    threshold_days: Column | int = DEFAULT_THRESHOLD_DAYS,
) -> DataFrame:
    """Add ``status`` by ``last_authenticated``; rows without a service get null."""
    status = access_status("last_authenticated", as_of, threshold_days)
    return services.withColumn(
        "status", F.when(F.isnotnull("service_namespace"), status)
    )


def access_age(services: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``last_accessed`` as an ISO string and ``days_since_access``; both are null if never accessed."""
    return services.withColumns(
        {
            "last_accessed": iso_text("last_authenticated"),
            "days_since_access": elapsed_units("last_authenticated", as_of, DAY),
        }
    )


def entity_audit(classified: DataFrame, as_of: datetime) -> DataFrame:
    """Build one audit record per principal with its error, granted count and three service lists in report order."""
    entry = F.when(
        F.isnotnull("status"),
        F.struct("service_pos", F.struct(*SERVICE_FIELDS).alias("service")),
    )

    def filter_by_status(status: str) -> Column:
        return F.filter("services", lambda service: service["status"] == status)

    return (
        classified.groupBy(*_ENTITY_COLUMNS, "threshold_days", "error")
        .agg(F.sort_array(F.collect_list(entry))["service"].alias("services"))
        .select(
            *_ENTITY_COLUMNS,
            iso_text(as_of).alias("analysis_timestamp"),
            "threshold_days",
            F.array_size("services").cast("long").alias("total_services_granted"),
            *(
                filter_by_status(status).alias(name)
                for name, status in SERVICE_LISTS.items()
            ),
            "error",
        )
    )


def entity_unused_counts(classified: DataFrame) -> DataFrame:
    """Count services by status for each principal.

    ``unused_count`` covers only the ``UNUSED`` status. ``unused_permissions`` also includes services
    that were never accessed, and is the metric that summaries and rankings report as "unused".
    """
    return _with_unused_total(
        classified.groupBy(*_ENTITY_COLUMNS, "error").agg(*status_counts("_count"))
    )


def unused_counts_from_records(records: DataFrame) -> DataFrame:
    """Compute the same counts as :func:`entity_unused_counts` from stored :func:`entity_audit` records."""
    count_columns = [
        F.array_size(f"{name}.status").cast("long").alias(f"{status.lower()}_count")
        for name, status in SERVICE_LISTS.items()
    ]
    return _with_unused_total(records.select(*_ENTITY_COLUMNS, "error", *count_columns))


def _with_unused_total(counts: DataFrame) -> DataFrame:
    unused_total = F.col("unused_count") + F.col("never_accessed_count")
    return counts.withColumns(
        {"unused_permissions": unused_total, "has_unused": unused_total > 0}
    )
