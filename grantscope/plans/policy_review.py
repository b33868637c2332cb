"""Policy document jobs: parsing, least-privilege proposals and external access tracking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import findings, least_privilege
from grantscope.operators.accounts import filter_registered_accounts
from grantscope.operators.actions import called_masks
from grantscope.operators.exposure import ACCOUNT_SCOPE, SHARING_POLICY_KINDS
from grantscope.operators.statements import (
    parse_policies,
    policy_statements,
    rejected_policies,
)
from grantscope.plans.estate import Estate
from grantscope.sinks.tables import quarantine, write_table
from grantscope.sinks.upserts import UpsertTable
from grantscope.workspace import cached

_EXPOSURE_SCHEMA = """
    account_id string, resource_arn string, principal_type string, principal string,
    finding_state string, finding_ids array<bigint>, last_seen_at timestamp
"""


def write_policy_statements(estate: Estate, output: str) -> DataFrame:
    """Write the ``policy_statements`` table and quarantine policies that yield no statements."""
    with cached(parse_policies(estate.policies)) as parsed:
        quarantine(rejected_policies(parsed), output, "policies", estate.as_of)
        return write_table(
            policy_statements(parsed), output, "policy_statements", estate.as_of
        )


def statement_proposals(estate: Estate) -> DataFrame:
    """Return a least-privilege proposal for each statement, based on its owner's successful calls."""
    tables = estate.tables
    successful_calls = tables.activity_log.where("error_code IS NULL")
    action_masks = called_masks(
        successful_calls, tables.service_catalog, tables.accounts, estate.as_of
    )
    return least_privilege.statement_proposals(
        estate.statements, action_masks, estate.audited, tables.service_catalog
    )


def propose_least_privilege(estate: Estate, output: str) -> DataFrame:
    """Write and return ``statement_proposals``, and write the changed documents to ``proposed_policies``."""
    proposals = write_table(
        statement_proposals(estate), output, "statement_proposals", estate.as_of
    )
    documents = least_privilege.proposed_documents(proposals, estate.tables.policies)
    write_table(documents, output, "proposed_policies", estate.as_of)
    return proposals


def external_access_scan(
    estate: Estate, output: str, scope: str = ACCOUNT_SCOPE
) -> DataFrame:
    """Write the ``findings`` table for the zone of trust ``scope`` and quarantine invalid policies."""
    with cached(
        parse_policies(
            estate.policies.where(F.col("policy_kind").isin(*SHARING_POLICY_KINDS))
        )
    ) as parsed:
        scan_findings = estate.findings(scope, policy_statements(parsed))
        quarantine(rejected_policies(parsed), output, "sharing_policies", estate.as_of)
        return write_table(scan_findings, output, "findings", estate.as_of)


def exposure_table(estate: Estate, output: str) -> UpsertTable:
    """Return the ``exposures`` table maintained by :func:`track_exposures`."""
    return UpsertTable(
        estate.tables.spark,
        f"{output}/exposures",
        _EXPOSURE_SCHEMA,
        findings.EXPOSURE_KEY,
    )


def track_exposures(estate: Estate, output: str) -> DataFrame:
    """Upsert findings from a new scan and from the analyzers into ``exposures``, retaining resolved exposures."""
    tables = estate.tables
    target_table = exposure_table(estate, output)
    tracked = target_table.read()
    merged = findings.merge_findings(
        fresh=estate.findings(),
        exported=filter_registered_accounts(
            findings.current_findings(tables.analyzer_findings), tables.accounts
        ),
        tracked=tracked,
        unreadable_policies=rejected_policies(estate.policies).where("NOT readable"),
        as_of=estate.as_of,
    )
    target_table.replace(target_table.next_version(), tracked, merged)
    return target_table.read()
