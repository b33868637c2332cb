"""Incremental jobs that ingest and evaluate delivered files, reusing the same state folder across runs.

``files`` is a :class:`FileTree` or a stream of the ``log_files`` table, and defaults to the estate's stream.
Each run reads only new files and merges them into a small persisted state. It then re-evaluates
everything from that state, because results also change over time. With ``verified_only``, files that
cannot be verified against ``log_manifest`` are withheld.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import admission, compliance, usage
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.deliveries import ACTIVITY_FEED, CONFIG_FEED, unreadable_files
from grantscope.operators.summary import SUMMARY_COUNTERS
from grantscope.plans.conformance import evaluations_of
from grantscope.plans.estate import Estate
from grantscope.plans.unused_access import publish_audit
from grantscope.primitives.joins import union_by_name, total
from grantscope.sinks.stores import Store
from grantscope.sinks.tables import quarantine, write_table
from grantscope.sources.file_trees import FileTree
from grantscope.streaming.carried_state import LAST_USES, LATEST_ITEMS
from grantscope.streaming.central_store import CentralStore
from grantscope.workspace import cached, checkpoint


def delivered_log_audit(
    estate: Estate,
    state_folder: str,
    files: DataFrame | FileTree | None = None,
    buckets: Store | None = None,
    verified_only: bool = False,
) -> DataFrame:
    """Ingest new activity files into ``central_log``, audit every grant against it, and publish the reports.

    Also writes and returns ``account_summary``: each account's summary counts, the ``loaded_events``
    ingested from files, the ``unreadable_files``, and the ``cleared_permissions`` that count as used only
    because of those events. With ``verified_only``, it also includes ``withheld_files``.
    """
    tables, as_of = estate.tables, estate.as_of
    manifest = tables.log_manifest if verified_only else None
    log_store = CentralStore(
        f"{state_folder}/central_log", ACTIVITY_FEED, tables.accounts, manifest
    )
    log_store.catch_up(
        tables.activity_log, tables.stream("log_files") if files is None else files
    )

    uses_by_origin = checkpoint(
        usage.last_activity(
            LAST_USES.at(log_store, as_of), as_of, per=[*GRANT_KEY, "gained"]
        )
    )
    last_uses = uses_by_origin.groupBy(*GRANT_KEY).agg(
        F.max("last_event_time").alias("last_event_time")
    )
    extra_counters = [
        "never_accessed_permissions",
        "loaded_events",
        "unreadable_files",
        "cleared_permissions",
    ]
    rejected = quarantine(log_store.quarantined(), state_folder, "log_records", as_of)
    with cached(estate.granted_services) as grants:
        counts = [
            publish_audit(estate.log_audit(last_uses), state_folder, buckets),
            log_store.gained_counts().withColumnRenamed("gained", "loaded_events"),
            unreadable_files(rejected),
            usage.cleared_permissions(
                usage.join_principal_grants(estate.audited, grants),
                uses_by_origin,
                as_of,
            ),
        ]
        if verified_only:
            counts.append(admission.withheld_files(rejected))
            extra_counters.append("withheld_files")
        summary = (
            union_by_name(counts)
            .groupBy("account_id")
            .agg(*map(total, [*SUMMARY_COUNTERS, *extra_counters]))
        )
        return write_table(summary, state_folder, "account_summary", as_of)


def delivered_config_conformance(
    estate: Estate,
    state_folder: str,
    files: DataFrame | FileTree | None = None,
    verified_only: bool = False,
) -> DataFrame:
    """Ingest new configuration files into ``config_history``, and write the resulting ``evaluations`` and ``verdicts``.

    Also writes and returns ``evaluation_changes``, which compares each evaluation with that of the initial history.
    """
    tables, as_of = estate.tables, estate.as_of
    manifest = tables.log_manifest if verified_only else None
    config_store = CentralStore(
        f"{state_folder}/config_history", CONFIG_FEED, tables.accounts, manifest
    )
    config_store.catch_up(
        tables.config_items, tables.stream("log_files") if files is None else files
    )

    quarantine(config_store.quarantined(), state_folder, "config_records", as_of)
    items = LATEST_ITEMS.at(config_store, as_of)
    with evaluations_of(estate, items) as evaluations:
        current = write_table(evaluations, state_folder, "evaluations", as_of)
    write_table(
        compliance.conformance_pack(current, tables.accounts),
        state_folder,
        "verdicts",
        as_of,
    )
    with evaluations_of(estate, items.where("NOT gained")) as baseline:
        return write_table(
            compliance.evaluation_changes(baseline, current),
            state_folder,
            "evaluation_changes",
            as_of,
        )
