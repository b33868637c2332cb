"""Run a single job from the command line or a scheduler."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantscope.functions.times import to_utc
from grantscope.operators.compliance import MAX_KEY_AGE_DAYS, PasswordRequirements
from grantscope.operators.custody import RECHECK_DAYS
from grantscope.operators.deliveries import ACTIVITY_FEED, CONFIG_FEED
from grantscope.operators.exposure import ACCOUNT_SCOPE, SCOPES
from grantscope.operators.retention import RetentionLimits
from grantscope.plans import (
    conformance,
    delivered,
    live_tables,
    log_audit,
    log_store,
    policy_review,
    report_buckets,
    unused_access,
)
from grantscope.plans.audit import AuditRequest
from grantscope.plans.estate import Estate
from grantscope.queries.index import QUERIES
from grantscope.session import build_session
from grantscope.sinks.stores import Store, resolve_store
from grantscope.sinks.tables import write_table
from grantscope.sources import exports, file_trees
from grantscope.sources.file_trees import FileTree
from grantscope.sources.tables import Tables
from grantscope.streaming.job import StreamJob


def run_stream(estate: Estate, output: str, name: str, every: str | None) -> DataFrame:
    """Refresh a live table and export it as ``result``, or run continuously with --every."""
    job = STREAMING_JOBS[name](estate, output)
    if every:
        job.start(processingTime=every).awaitTermination()
    return write_table(job.catch_up(), output, "result", estate.as_of)


def run_query(estate: Estate, output: str, name: str, folder: str) -> DataFrame:
    """Run a predefined query on Parquet tables and write the result to ``queries/NAME``."""
    query = QUERIES[name]
    query_kwargs = (
        {"as_of": estate.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    return write_table(
        query(estate.tables.spark, folder, **query_kwargs),
        output,
        f"queries/{name}",
        estate.as_of,
    )


BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    "audit": unused_access.unused_access_audit,
    "audit-on-demand": unused_access.on_demand_audit,
    "report-documents": unused_access.write_report_documents,
    "audit-from-logs": log_audit.incremental_audit,
    "audit-deliveries": delivered.delivered_log_audit,
    "backfill": log_audit.backfill_audit_history,
    "publish": unused_access.publish_audit_reports,
    "conformance": conformance.run_conformance_pack,
    "conformance-deliveries": delivered.delivered_config_conformance,
    "config-intervals": conformance.write_config_intervals,
    "parse-policies": policy_review.write_policy_statements,
    "least-privilege": policy_review.propose_least_privilege,
    "scan-exposure": policy_review.external_access_scan,
    "track-exposures": policy_review.track_exposures,
    "ingest-activity": log_store.ingest_activity_files,
    "merge-activity": log_store.merge_activity_deliveries,
    "ingest-config": log_store.ingest_config_files,
    "validate-logs": log_store.validate_log_files,
    "watch-logs": log_store.watch_log_files,
    "tamper-impact": log_store.log_tamper_impact,
    "load-summaries": report_buckets.load_archived_summaries,
    "load-reports": report_buckets.load_archived_details,
    "verify-reports": report_buckets.verify_report_archive,
    "repair-pointers": report_buckets.repair_latest_pointers,
    "plan-lifecycle": report_buckets.plan_bucket_lifecycle,
    "stream": run_stream,
    "query": run_query,
}
# These jobs list the log directory themselves so they can read only new files.
DELIVERY_JOBS = ("audit-deliveries", "conformance-deliveries")
# These jobs need only one feed from the log directory, or only the file hashes.
FILE_TREE_READERS = {
    "ingest-activity": partial(file_trees.read_log_files, feed=ACTIVITY_FEED),
    "merge-activity": partial(file_trees.read_log_files, feed=ACTIVITY_FEED),
    "ingest-config": partial(file_trees.read_log_files, feed=CONFIG_FEED),
    "validate-logs": file_trees.hash_log_files,
}
PUBLISHING_JOBS = ("audit", "audit-deliveries", "publish", "repair-pointers")
EXPORTS = {
    "role_pages": exports.scan_roles,
    "user_pages": exports.scan_users,
    "access_reports": exports.scan_access_reports,
}
STREAMING_JOBS: dict[str, Callable[[Estate, str], StreamJob]] = {
    "last-activity": live_tables.last_activity,
    "daily-usage": live_tables.daily_usage,
    "denied-bursts": live_tables.denied_bursts,
    "sessions": live_tables.sessions,
    "reactivations": live_tables.reactivations,
    "resources": live_tables.resources,
    "violations": live_tables.violations,
    "log-integrity": live_tables.log_integrity,
}


def zoned_time(text: str) -> datetime:
    """Parse a timezone-aware ISO-8601 timestamp and convert it to UTC."""
    return to_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of the input tables")
    common.add_argument(
        "--output", required=True, help="folder for this job's tables, files and state"
    )
    common.add_argument(
        "--as-of",
        type=zoned_time,
        help="audit time, such as 2026-06-01T06:00:00Z (default: now)",
    )
    common.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="format of the input tables",
    )
    common.add_argument(
        "--log-tree",
        help="folder of delivered log files, read in place of the log_files table",
    )
    common.add_argument(
        "--report-tree",
        help="folder of report buckets, read in place of the report_objects table",
    )
    common.add_argument(
        "--within",
        default="",
        help="glob that narrows either tree, such as one day's folders",
    )
    for table in EXPORTS:
        flag = f"--raw-{table.replace('_', '-')}"
        common.add_argument(
            flag,
            dest=table,
            metavar="PATH",
            help=f"API responses, read in place of the {table} table",
        )
    common.set_defaults(options=lambda arguments: {})

    parser = argparse.ArgumentParser(prog="grantscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    job_parsers = {
        name: subparsers.add_parser(
            name, parents=[common], help=job.__doc__.splitlines()[0].replace("``", "")
        )
        for name, job in BATCH_JOBS.items()
    }
    for name in ("audit", "audit-on-demand", "report-documents"):
        _add_request_options(job_parsers[name])
    for name in DELIVERY_JOBS:
        _add_delivery_options(job_parsers[name])
    for name in ("load-reports", "verify-reports"):
        job_parsers[name].set_defaults(options=_get_report_tree_options)
    for name in PUBLISHING_JOBS:
        _add_store_options(job_parsers[name])
    _add_watch_options(job_parsers["watch-logs"])
    _add_rule_options(job_parsers["conformance"])
    _add_scope_option(job_parsers["scan-exposure"])
    _add_retention_options(job_parsers["plan-lifecycle"])
    _add_stream_options(job_parsers["stream"])
    _add_query_options(job_parsers["query"])
    return parser


def _dataclass_from_args(config_cls: type, arguments: argparse.Namespace) -> object:
    """Instantiate the dataclass ``config_cls`` from the arguments matching its field names."""
    return config_cls(
        **{field.name: getattr(arguments, field.name) for field in fields(config_cls)}
    )


def _add_request_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--role-filter", help="audit only roles whose name starts with this"
    )
    parser.add_argument(
        "--user-filter", help="audit only users whose name starts with this"
    )
    parser.add_argument("--roles-only", dest="audit_users", action="store_false")
    parser.add_argument("--users-only", dest="audit_roles", action="store_false")
    parser.add_argument(
        "--threshold-days",
        type=int,
        help="idle days, in place of each account's setting",
    )
    parser.add_argument(
        "--request-id", default=AuditRequest.request_id, help="recorded in the reports"
    )
    parser.set_defaults(
        options=lambda arguments: {
            "request": _dataclass_from_args(AuditRequest, arguments)
        }
    )


def _add_watch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--recheck-days",
        type=int,
        default=RECHECK_DAYS,
        help="reread unchanged files this often",
    )
    parser.add_argument(
        "--retention-days",
        type=int,
        help="files may be removed this long after they were listed",
    )
    parser.set_defaults(
        options=lambda arguments: {
            "tree": _get_log_tree(arguments),
            "recheck_days": arguments.recheck_days,
            "retention_days": arguments.retention_days,
        }
    )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--max-key-age-days", type=int, default=MAX_KEY_AGE_DAYS)
    parser.add_argument(
        "--strict-passwords", action="store_const", const=PasswordRequirements()
    )
    parser.set_defaults(
        options=lambda arguments: {
            "max_key_age_days": arguments.max_key_age_days,
            "password_requirements": arguments.strict_passwords,
        }
    )


def _add_scope_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--scope", choices=SCOPES, default=ACCOUNT_SCOPE, help="the zone of trust"
    )
    parser.set_defaults(options=lambda arguments: {"scope": arguments.scope})


def _add_retention_options(parser: argparse.ArgumentParser) -> None:
    for limit in fields(RetentionLimits):
        parser.add_argument(
            f"--{limit.name.replace('_', '-')}", type=int, default=limit.default
        )
    parser.set_defaults(
        options=lambda arguments: {
            "limits": _dataclass_from_args(RetentionLimits, arguments)
        }
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMING_JOBS)
    parser.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "1 minute"',
    )
    parser.set_defaults(
        options=lambda arguments: {"name": arguments.name, "every": arguments.every}
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    parser.set_defaults(
        options=lambda arguments: {"name": arguments.name, "folder": arguments.input}
    )


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--buckets",
        help="where reports go (default: OUTPUT/buckets); s3:// for each account's own",
    )
    parser.add_argument(
        "--require-encryption",
        action="store_true",
        help="stop unless the store confirms AES256",
    )


def _add_delivery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--verified-only",
        action="store_true",
        help="withhold files that lack their listed hash",
    )
    parser.set_defaults(
        options=lambda arguments: {
            "files": _get_log_tree(arguments),
            "verified_only": arguments.verified_only,
        }
    )


def _get_log_tree(arguments: argparse.Namespace) -> FileTree | None:
    return (
        FileTree(arguments.log_tree, arguments.within) if arguments.log_tree else None
    )


def _get_report_tree_options(arguments: argparse.Namespace) -> dict[str, FileTree]:
    return (
        {"tree": FileTree(arguments.report_tree, arguments.within)}
        if arguments.report_tree
        else {}
    )


def _get_report_store_options(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, Store]:
    if arguments.job not in PUBLISHING_JOBS:
        return {}
    root = arguments.buckets or f"{arguments.output}/{unused_access.BUCKETS_FOLDER}"
    return {"buckets": resolve_store(spark, root, arguments.require_encryption)}


def _open_tables(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    overrides = {
        table: scan(spark, path)
        for table, scan in EXPORTS.items()
        if (path := getattr(arguments, table))
    }
    if arguments.log_tree and arguments.job not in (*DELIVERY_JOBS, "watch-logs"):
        read_tree = FILE_TREE_READERS.get(arguments.job, file_trees.read_log_files)
        overrides["log_files"] = read_tree(spark, arguments.log_tree, arguments.within)
    if arguments.log_tree and arguments.job in ("validate-logs", "tamper-impact"):
        manifest_df = Tables(spark, arguments.input, arguments.format).log_manifest
        overrides["log_manifest"] = FileTree(
            arguments.log_tree, arguments.within
        ).narrowed(manifest_df)
    if arguments.report_tree:
        overrides["report_objects"] = file_trees.read_report_objects(
            spark, arguments.report_tree, arguments.within
        )
    return Tables(spark, arguments.input, arguments.format, **overrides)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"grantscope {arguments.job}"
    )
    estate = Estate(
        _open_tables(spark, arguments), arguments.as_of or datetime.now(timezone.utc)
    )
    BATCH_JOBS[arguments.job](
        estate,
        arguments.output,
        **arguments.options(arguments),
        **_get_report_store_options(spark, arguments),
    )
