"""Measure the completeness of an audit's input exports, so missing data is not mistaken for a clean result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators import inventory, responses
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.primitives.joins import union_by_name, total

_COUNTERS = (
    "repeated_pages",
    "rejected_entries",
    "relisted_entries",
    "missing_responses",
    "orphan_responses",
    "failed_jobs",
)


def export_quality(
    accounts: DataFrame,
    role_pages: DataFrame,
    user_pages: DataFrame,
    access_reports: DataFrame,
) -> DataFrame:
    """Count export defects by type, returning one row per account found in any input."""
    entries = inventory.union_entities(
        inventory.role_entries(role_pages), inventory.user_entries(user_pages)
    )
    metrics = [
        accounts.select("account_id", F.lit(True).alias("registered")),
        _count_duplicate_pages(role_pages, "page_no"),
        _count_duplicate_pages(user_pages, "page_no"),
        _count_duplicate_pages(access_reports, "entity_arn", "page_no"),
        _count_entry_defects(entries),
        _count_response_defects(inventory.principal_inventory(entries), access_reports),
    ]
    is_registered = (F.count("registered") > 0).alias("registered")
    return (
        union_by_name(metrics)
        .groupBy("account_id")
        .agg(is_registered, *map(total, _COUNTERS))
    )


def _count_duplicate_pages(pages: DataFrame, *page_key: str) -> DataFrame:
    duplicate_counts = pages.groupBy("account_id", *page_key).agg(
        (F.count("*") - 1).alias("repeated_pages")
    )
    return duplicate_counts.drop(*page_key)


def _count_entry_defects(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(
            *PRINCIPAL_KEY, F.isnotnull(inventory.rejection_reason()).alias("rejected")
        )
        .agg(F.count_distinct("entity_type", "list_pos").alias("listings"))
        .selectExpr(
            "account_id",
            "if(rejected, listings, 0) AS rejected_entries",
            "if(rejected, 0, listings - 1) AS relisted_entries",
        )
    )


def _count_response_defects(
    principals: DataFrame, access_reports: DataFrame
) -> DataFrame:
    jobs = responses.job_errors(responses.access_jobs(access_reports))
    job_statuses = jobs.selectExpr(*PRINCIPAL_KEY, "error IS NOT NULL AS failed")
    return principals.join(job_statuses, list(PRINCIPAL_KEY), "full").selectExpr(
        "account_id",
        "int(NOT service_linked AND failed IS NULL) AS missing_responses",
        "int(service_linked IS NULL) AS orphan_responses",
        "int(failed) AS failed_jobs",
    )
