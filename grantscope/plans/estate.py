"""Input tables and shared views for all accounts at a given audit time."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from grantscope.operators import (
    configuration,
    grants,
    inventory,
    responses,
    trust,
    usage,
)
from grantscope.operators.exposure import ACCOUNT_SCOPE, external_access_findings
from grantscope.operators.findings import archive_findings
from grantscope.operators.resource_settings import USER, with_settings
from grantscope.operators.statements import policy_statements
from grantscope.plans.audit import (
    Audit,
    AuditRequest,
    audit_responses,
    audited_principals,
    run_audit,
)
from grantscope.primitives.planning import ensure_parallelism
from grantscope.sources.tables import Tables


@dataclass(frozen=True)
class Estate:
    """The input to every job. All views are lazy, and a table is loaded only when a view needs it."""

    tables: Tables
    as_of: datetime

    @cached_property
    def entries(self) -> DataFrame:
        """All entries from the role and user listings."""
        roles = inventory.role_entries(self.tables.role_pages)
        users = inventory.user_entries(self.tables.user_pages)
        return inventory.union_entities(roles, users)

    @cached_property
    def principals(self) -> DataFrame:
        """All listed roles and users, deduplicated."""
        return inventory.principal_inventory(self.entries)

    @cached_property
    def audited(self) -> DataFrame:
        """The principals in scope for a full audit, with their account's threshold."""
        return audited_principals(self.principals, self.tables.accounts)

    @cached_property
    def access_jobs(self) -> DataFrame:
        """The last-accessed job for each principal."""
        return responses.access_jobs(self.tables.access_reports)

    @cached_property
    def reported_services(self) -> DataFrame:
        """The services in the provider's last-accessed responses."""
        return responses.service_access(self.tables.access_reports)

    @cached_property
    def policies(self) -> DataFrame:
        """The policy documents, partitioned for parallel parsing."""
        return ensure_parallelism(self.tables.policies, "policy_id")

    @cached_property
    def policies_with_perimeter(self) -> DataFrame:
        """The policies plus the separately exported perimeter policies, which take precedence by ``policy_id``."""
        perimeter = self.tables.perimeter_policies
        non_perimeter = self.policies.join(
            perimeter.select("policy_id"), "policy_id", "left_anti"
        )
        return non_perimeter.unionByName(ensure_parallelism(perimeter, "policy_id"))

    @cached_property
    def statements(self) -> DataFrame:
        """The statements of all parseable policies."""
        return policy_statements(self.policies)

    @cached_property
    def all_statements(self) -> DataFrame:
        """All statements, including those of perimeter policies, with their negated fields."""
        return policy_statements(self.policies_with_perimeter, with_negations=True)

    @cached_property
    def granted_services(self) -> DataFrame:
        """The services granted to each role, user or group by its own policies."""
        return grants.granted_services(self.statements, self.tables.service_catalog)

    @cached_property
    def trust_edges(self) -> DataFrame:
        """The trust graph edges, linking each role to the sources that can assume it."""
        return trust.trust_edges(self.statements)

    @cached_property
    def last_uses(self) -> DataFrame:
        """The latest event time per caller and service in the activity log."""
        return usage.last_activity(self.tables.activity_log, self.as_of)

    @cached_property
    def current_config(self) -> DataFrame:
        """The latest configuration item for each existing resource."""
        return configuration.current_config_items(self.tables.config_items, self.as_of)

    @cached_property
    def inherited_services(self) -> DataFrame:
        """The service grants that users inherit from their groups."""
        return grants.inherited_services(
            with_settings(self.current_config, USER), self.granted_services
        )

    def findings(
        self, scope: str = ACCOUNT_SCOPE, statements: DataFrame | None = None
    ) -> DataFrame:
        """Return public and external access findings for resource and trust policies, with known noise archived."""
        statements = self.statements if statements is None else statements
        raw_findings = external_access_findings(statements, self.tables.accounts, scope)
        return archive_findings(raw_findings).drop("rule_name")

    def audit(self, request: AuditRequest = AuditRequest()) -> Audit:
        """Build the audit from the provider's last-accessed responses."""
        return audit_responses(
            self.principals,
            self.tables.access_reports,
            self.tables.accounts,
            self.as_of,
            request,
        )

    def log_audit(self, last_uses: DataFrame | None = None) -> Audit:
        """Build the audit from policies and activity only, using ``last_uses`` if given, otherwise the full log."""
        uses = self.last_uses if last_uses is None else last_uses
        services = usage.service_last_accessed(self.granted_services, uses)
        return run_audit(self.principals, services, self.tables.accounts, self.as_of)
