"""Flatten paginated last-accessed responses into one job outcome per principal and one row per service."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.primitives.joins import deduplicate
from grantscope.primitives.planning import large

# Error messages, matching the wording in published reports.
FETCH_FAILED = "Failed to get report: %s"
JOB_FAILED = "Report generation failed: %s"
JOB_TIMED_OUT = "Report generation timed out after %d attempts"
UNKNOWN_ERROR = "Unknown error"

# Placeholders used in published reports for a missing service name or namespace.
UNKNOWN_SERVICE_NAME = "Unknown"
UNKNOWN_NAMESPACE = "unknown"
_SERVICE_DEFAULTS = {
    "service_name": UNKNOWN_SERVICE_NAME,
    "service_namespace": UNKNOWN_NAMESPACE,
    "total_authenticated_entities": 0,
}


def _deduplicate_pages(access_reports: DataFrame) -> DataFrame:
    return deduplicate(access_reports, [*PRINCIPAL_KEY, "page_no"])


def _job_struct() -> Column:
    return F.struct(
        "job_id",
        "failed_stage",
        "job_status",
        F.col("job_error.message").alias("error_message"),
    )


def _first_page_job() -> Column:
    return F.min_by(_job_struct(), "page_no").alias("job")


def _page_length() -> Column:
    return F.zeroifnull(F.array_size("services_last_accessed"))


def access_jobs(access_reports: DataFrame) -> DataFrame:
    """Return the job ID, failed stage, status and error message from each principal's first page."""
    return (
        access_reports.groupBy(*PRINCIPAL_KEY)
        .agg(_first_page_job())
        .select(*PRINCIPAL_KEY, "job.*")
    )


def job_errors(jobs: DataFrame, max_attempts: int = 30) -> DataFrame:
    """Add an ``error`` column: null for a completed job, otherwise the error message.

    ``max_attempts`` is the number of times the exporter polls an unfinished job before timing out.
    """
    message = F.coalesce("error_message", F.lit(UNKNOWN_ERROR))
    stage = F.col("failed_stage")
    status = F.col("job_status")
    return jobs.withColumn(
        "error",
        F.when(stage == "submit", message)
        .when(stage == "fetch", F.format_string(FETCH_FAILED, message))
        .when(status == "COMPLETED", None)
        .when(status == "FAILED", F.format_string(JOB_FAILED, message))
        .otherwise(JOB_TIMED_OUT % max_attempts),
    )


def job_outcomes(access_reports: DataFrame) -> DataFrame:
    """Return each principal's job ID, error, page count and service count (zero if the job has an error)."""
    jobs = (
        _deduplicate_pages(access_reports.withColumn("services", _page_length()))
        .groupBy(*PRINCIPAL_KEY)
        .agg(
            _first_page_job(),
            F.count("*").alias("page_count"),
            F.sum("services").alias("services"),
        )
        .select(*PRINCIPAL_KEY, "job.*", "page_count", "services")
    )
    service_count = F.when(F.isnull("error"), F.col("services")).otherwise(0)
    return job_errors(jobs).select(
        *PRINCIPAL_KEY,
        "job_id",
        "error",
        "page_count",
        service_count.alias("service_count")
    )


def service_access(access_reports: DataFrame) -> DataFrame:
    """Return one row per reported service, with ``service_pos`` as its index across the principal's pages.

    Pages are deduplicated and repartitioned by principal before being exploded. Downstream
    per-principal joins and aggregations reuse that partitioning.
    """
    preceding_pages = (
        Window.partitionBy(*PRINCIPAL_KEY)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _deduplicate_pages(access_reports)
        .repartition(*PRINCIPAL_KEY)
        .withColumn(
            "first_pos", F.zeroifnull(F.sum(_page_length()).over(preceding_pages))
        )
        .selectExpr(
            *PRINCIPAL_KEY,
            "first_pos",
            "posexplode(services_last_accessed) AS (pos, service)"
        )
        .selectExpr(*PRINCIPAL_KEY, "int(first_pos + pos) AS service_pos", "service.*")
    )


def normalize_services(services: DataFrame) -> DataFrame:
    """Fill null service names, namespaces and authenticated entity counts with defaults."""
    return services.fillna(_SERVICE_DEFAULTS)


def attach_responses(principals: DataFrame, access_reports: DataFrame) -> DataFrame:
    """Left join principals to their job ``error`` and normalized services.

    Returns one row per service, or a single row with null service fields for a principal that has none.
    Equivalent to joining :func:`access_jobs` and :func:`service_access`, but scans and shuffles
    the pages only once. Duplicate pages are dropped before the shuffle.
    """
    page = F.struct(
        "page_no",
        _job_struct().alias("job"),
        F.coalesce("services_last_accessed", F.array()).alias("services"),
    )
    responses = (
        access_reports.groupBy(*PRINCIPAL_KEY)
        .agg(F.sort_array(F.collect_set(page)).alias("pages"))
        .selectExpr(
            *PRINCIPAL_KEY, "pages[0].job AS job", "flatten(pages.services) AS services"
        )
        .select(*PRINCIPAL_KEY, "job.*", "services")
        .transform(job_errors)
        .selectExpr(
            *PRINCIPAL_KEY, "error", "if(error IS NULL, services, NULL) AS services"
        )
    )
    services = (
        principals.join(large(responses), list(PRINCIPAL_KEY), "left")
        .selectExpr("*", "posexplode_outer(services) AS (service_pos, service)")
        .select(*principals.columns, "error", "service_pos", "service.*")
    )
    has_service = F.isnotnull("service_pos")
    return normalize_services(services).withColumns(
        {name: F.when(has_service, F.col(name)) for name in _SERVICE_DEFAULTS}
    )
