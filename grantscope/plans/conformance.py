"""Jobs on recorded configuration: conformance pack evaluation and resource history."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import compliance, configuration
from grantscope.operators.compliance import MAX_KEY_AGE_DAYS, PasswordRequirements
from grantscope.plans.estate import Estate
from grantscope.sinks.tables import write_table
from grantscope.workspace import cached


def run_conformance_pack(
    estate: Estate,
    output: str,
    max_key_age_days: int = MAX_KEY_AGE_DAYS,
    password_requirements: PasswordRequirements | None = None,
) -> DataFrame:
    """Write every rule result to ``evaluations``, then write and return the ``verdicts`` per account."""
    with evaluations_of(
        estate, estate.tables.config_items, max_key_age_days, password_requirements
    ) as evaluations:
        results = write_table(evaluations, output, "evaluations", estate.as_of)
    return write_table(
        compliance.conformance_pack(results, estate.tables.accounts),
        output,
        "verdicts",
        estate.as_of,
    )


@contextmanager
def evaluations_of(
    estate: Estate,
    items: DataFrame,
    max_key_age_days: int = MAX_KEY_AGE_DAYS,
    password_requirements: PasswordRequirements | None = None,
) -> Iterator[DataFrame]:
    """Yield all rule results for the ``items`` history. Current items stay cached in the block, so rules share one scan."""
    in_scope_items = items.where(
        F.col("resource_type").isin(*compliance.RULE_RESOURCE_TYPES.values())
    )
    with cached(
        configuration.current_config_items(in_scope_items, estate.as_of)
    ) as current_items:
        yield compliance.evaluate_rules(
            estate.tables.accounts,
            current_items,
            estate.principals,
            estate.as_of,
            max_key_age_days,
            password_requirements,
        )


def write_config_intervals(estate: Estate, output: str) -> DataFrame:
    """Write ``config_intervals`` for point-in-time lookups of resource state."""
    intervals = configuration.history_intervals(estate.tables.config_items)
    return write_table(intervals, output, "config_intervals", estate.as_of)
