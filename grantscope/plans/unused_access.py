"""Unused access audit jobs based on provider exports, from inventory to report publishing."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import access, inventory
from grantscope.operators.reports import notification_messages
from grantscope.plans.audit import Audit, AuditRequest
from grantscope.plans.estate import Estate
from grantscope.sinks.reports import (
    publish_reports,
    read_publication,
    write_full_report,
)
from grantscope.sinks.stores import Store
from grantscope.sinks.tables import quarantine, write_table

BUCKETS_FOLDER = "buckets"
DOCUMENTS_FOLDER = "documents"

_log = logging.getLogger(__name__)


def unused_access_audit(
    estate: Estate,
    output: str,
    request: AuditRequest = AuditRequest(),
    buckets: Store | None = None,
) -> DataFrame:
    """Audit all accounts, publish their reports and write the notification outbox.

    In addition to the outputs of :func:`publish_audit`, writes invalid entries to ``quarantine/listing_entries``.
    """
    _quarantine_entries(estate, output)
    return publish_audit(estate.audit(request), output, buckets)


def publish_audit(audit: Audit, output: str, buckets: Store | None = None) -> DataFrame:
    """Write ``entity_audit`` and ``account_reports``, then the JSON reports under ``buckets/``, then ``outbox``.

    If ``buckets`` is given, reports are written to that store instead. A report failure aborts the run; an
    outbox failure is only logged, since the audit itself is complete by then. Returns ``account_reports``.
    """
    records, reports = _write_audit(audit, output)
    publish_reports(reports, records, buckets or f"{output}/{BUCKETS_FOLDER}")
    try:
        write_table(notification_messages(reports), output, "outbox", audit.as_of)
    except (PySparkException, Py4JJavaError, OSError):
        _log.warning(
            "The reports are published, but the notification outbox could not be written",
            exc_info=True,
        )
    return reports


def on_demand_audit(estate: Estate, output: str, request: AuditRequest) -> DataFrame:
    """Write ``entity_audit`` and ``account_reports`` for an audit scoped by ``request``, without publishing.

    Returns each selected principal's counts by status.
    """
    records, _ = _write_audit(estate.audit(request), output)
    return access.unused_counts_from_records(records)


def publish_audit_reports(
    estate: Estate, output: str, buckets: Store | None = None
) -> DataFrame:
    """Audit and publish, taking archived pointers into account. Returns the contents of the published files."""
    root = buckets or f"{output}/{BUCKETS_FOLDER}"
    records, reports = _write_audit(estate.audit(), output)
    publish_reports(reports, records, root, estate.tables.report_objects)
    return read_publication(reports, root)


def write_report_documents(
    estate: Estate, output: str, request: AuditRequest = AuditRequest()
) -> DataFrame:
    """Write every account's full report under ``documents/``, including accounts without a bucket.

    Pointers are not updated. Returns ``account_reports``.
    """
    records, reports = _write_audit(estate.audit(request), output)
    write_full_report(
        reports.withColumn("reports_bucket", F.lit(DOCUMENTS_FOLDER)), records, output
    )
    return reports


def write_notifications(estate: Estate, output: str) -> DataFrame:
    """Write this run's notifications to the ``outbox`` table without sending them."""
    return write_table(estate.audit().notifications, output, "outbox", estate.as_of)


def write_inventory(estate: Estate, output: str) -> DataFrame:
    """Write the ``principals`` table and quarantine listing entries without a name or ARN."""
    _quarantine_entries(estate, output)
    return write_table(estate.principals, output, "principals", estate.as_of)


def write_entity_audit(estate: Estate, output: str) -> DataFrame:
    """Write only the ``entity_audit`` table, one record per principal."""
    return write_table(estate.audit().records, output, "entity_audit", estate.as_of)


def _quarantine_entries(estate: Estate, output: str) -> None:
    quarantine(
        inventory.rejected_entries(estate.entries),
        output,
        "listing_entries",
        estate.as_of,
    )


def _write_audit(audit: Audit, output: str) -> tuple[DataFrame, DataFrame]:
    """Write ``entity_audit``, then build and write ``account_reports`` from it so the inputs are joined only once."""
    records = write_table(audit.records, output, "entity_audit", audit.as_of)
    return records, write_table(
        audit.reports(records), output, "account_reports", audit.as_of
    )
