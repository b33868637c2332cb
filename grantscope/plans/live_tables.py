"""Streaming jobs over the input tables. Each stores its tables and checkpoints in ``folder``."""

from grantscope.plans.estate import Estate
from grantscope.streaming import event_counts, latest_state, spans
from grantscope.streaming.job import StreamJob


def last_activity(estate: Estate, folder: str) -> StreamJob:
    """Track when each caller last used each service."""
    return latest_state.stream_last_activity(
        estate.tables.stream("activity_log"), folder
    )


def daily_usage(estate: Estate, folder: str) -> StreamJob:
    """Deduplicate events and count calls per day."""
    return event_counts.stream_daily_usage(estate.tables.stream("activity_log"), folder)


def denied_bursts(estate: Estate, folder: str) -> StreamJob:
    """Alert on bursts of denied calls within a ten-minute window."""
    return event_counts.stream_denied_bursts(
        estate.tables.stream("activity_log"), folder
    )


def sessions(estate: Estate, folder: str) -> StreamJob:
    """Sessionize each caller's activity."""
    return spans.stream_activity_sessions(estate.tables.stream("activity_log"), folder)


def reactivations(estate: Estate, folder: str) -> StreamJob:
    """Alert when dormant permissions are used again."""
    return spans.stream_dormant_reactivation(
        estate.tables.stream("activity_log"), estate.tables.accounts, folder
    )


def resources(estate: Estate, folder: str) -> StreamJob:
    """Upsert the latest state of each resource."""
    return latest_state.stream_config_upsert(
        estate.tables.stream("config_items"), folder
    )


def violations(estate: Estate, folder: str) -> StreamJob:
    """Track current rule violations."""
    return latest_state.stream_compliance_status(
        estate.tables.stream("config_items"), folder
    )


def violations_at_audit_time(estate: Estate, folder: str) -> StreamJob:
    """Track rule violations as of the estate's audit time."""
    return latest_state.stream_compliance_status(
        estate.tables.stream("config_items"), folder, estate.as_of
    )


def log_integrity(estate: Estate, folder: str) -> StreamJob:
    """Validate each log file against the manifest."""
    files = estate.tables.stream("log_files")
    manifest = estate.tables.stream("log_manifest")
    return latest_state.stream_log_validation(files, manifest, folder)
