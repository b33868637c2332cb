"""The unused-access audit, composed from the operators. This module does not write any output."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import access, inventory, reports, responses, summary
from grantscope.operators.accounts import attach_account_settings
from grantscope.primitives.planning import large
from grantscope.workspace import checkpoint


@dataclass(frozen=True)
class AuditRequest:
    """The scope of an audit. If set, ``threshold_days`` overrides every account's own setting."""

    role_filter: str | None = None
    user_filter: str | None = None
    audit_roles: bool = True
    audit_users: bool = True
    threshold_days: int | None = None
    request_id: str = "local"

    def select(self, principals: DataFrame) -> DataFrame:
        """Filter to the principals in scope, always excluding service-linked roles."""
        return (
            inventory.exclude_service_linked(principals)
            .transform(
                inventory.select_entity_types, self.audit_roles, self.audit_users
            )
            .transform(inventory.filter_by_prefix, self.role_filter, self.user_filter)
        )


@dataclass(frozen=True)
class Audit:
    """The results of an audit, exposed as lazy DataFrames."""

    classified: DataFrame
    """One row per principal and service, and one for each principal without services."""
    accounts: DataFrame
    as_of: datetime
    request_id: str

    @cached_property
    def granted(self) -> DataFrame:
        """One row per principal and service, with its status and age."""
        return access.filter_granted_services(self.classified)

    @cached_property
    def records(self) -> DataFrame:
        """One row per principal, with its three service lists."""
        return access.entity_audit(self.classified, self.as_of)

    @cached_property
    def counts(self) -> DataFrame:
        """One row per principal, with service counts by status."""
        return access.entity_unused_counts(self.classified)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per account, with its summary counts."""
        return summary.audit_summary(self.counts, self.accounts)

    @cached_property
    def metadata(self) -> DataFrame:
        """One row per account, with its settings and this run's ID and object keys."""
        return reports.report_paths(
            reports.report_metadata(self.accounts, self.as_of, self.request_id)
        )

    @cached_property
    def notifications(self) -> DataFrame:
        """One message per account that has notifications enabled."""
        return reports.notification_messages(
            self.summary.join(large(self.metadata), "account_id")
        )

    def reports(self, stored_records: DataFrame | None = None) -> DataFrame:
        """Build one complete report row per account, derived from stored :attr:`records` if provided."""
        counts = (
            checkpoint(self.counts)
            if stored_records is None
            else access.unused_counts_from_records(stored_records)
        )
        return reports.account_reports(
            self.metadata, summary.full_summary(counts, self.accounts)
        )


def audited_principals(
    principals: DataFrame, accounts: DataFrame, request: AuditRequest = AuditRequest()
) -> DataFrame:
    """The requested principals of registered accounts, with their account's threshold and environment."""
    return attach_account_settings(
        request.select(principals), accounts, "threshold_days", "environment"
    )


def run_audit(
    principals: DataFrame,
    service_access: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    access_jobs: DataFrame | None = None,
    request: AuditRequest = AuditRequest(),
) -> Audit:
    """Audit all accounts at ``as_of``, using last-accessed data from the provider or derived from logs."""
    job_errors = None if access_jobs is None else responses.job_errors(access_jobs)
    attach = partial(
        access.attach_service_access,
        jobs=job_errors,
        services=responses.normalize_services(service_access),
    )
    return _build_audit(principals, attach, accounts, as_of, request)


def audit_responses(
    principals: DataFrame,
    access_reports: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    request: AuditRequest = AuditRequest(),
) -> Audit:
    """Run the same audit as :func:`run_audit` directly on the provider's response pages, reading them only once."""
    attach = partial(responses.attach_responses, access_reports=access_reports)
    return _build_audit(principals, attach, accounts, as_of, request)


def _build_audit(
    principals: DataFrame,
    attach_services: Callable[[DataFrame], DataFrame],
    accounts: DataFrame,
    as_of: datetime,
    request: AuditRequest,
) -> Audit:
    if request.threshold_days is not None:
        accounts = accounts.withColumn("threshold_days", F.lit(request.threshold_days))
    classified = (
        attach_services(audited_principals(principals, accounts, request))
        .transform(access.access_age, as_of)
        .transform(access.classify_access, as_of, F.col("threshold_days"))
    )
    return Audit(classified, accounts, as_of, request.request_id)
