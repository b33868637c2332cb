"""Schema definitions for all input tables."""

SCHEMAS = {
    "accounts": """
        account_id string, account_name string, environment string, threshold_days int,
        reports_bucket string, notifications_enabled boolean, topic_arn string
    """,
    "service_catalog": """
        service_namespace string, service_name string,
        actions array<struct<action_name: string, access_level: string>>
    """,
    "role_pages": """
        account_id string, page_no bigint,
        role_list array<struct<role_name: string, arn: string, role_path: string, create_date: timestamp>>
    """,
    "user_pages": """
        account_id string, page_no bigint,
        user_list array<struct<user_name: string, arn: string, user_path: string, create_date: timestamp>>
    """,
    "access_reports": """
        account_id string, entity_arn string, page_no bigint, job_id string, failed_stage string,
        job_status string, job_error struct<message: string>,
        services_last_accessed array<struct<
            service_name: string, service_namespace: string, last_authenticated: timestamp,
            total_authenticated_entities: bigint>>
    """,
    "activity_log": """
        event_id bigint, event_time timestamp, delivered_at timestamp, account_id string,
        event_region string, entity_arn string, service_namespace string, action_name string,
        resource_arn string, access_key_id string, issued_key_id string, source_ip string, error_code string
    """,
    "config_items": """
        account_id string, resource_type string, resource_id string, item_seq bigint,
        captured_at timestamp, deleted boolean, config_text string
    """,
    "policies": """
        policy_id bigint, account_id string, owner_arn string, policy_name string, policy_kind string,
        policy_text string
    """,
    "analyzer_findings": """
        finding_id bigint, updated_at timestamp, account_id string, analyzer_region string,
        resource_arn string, sid string, principal_type string, principal string, is_public boolean,
        has_condition boolean, actions array<string>, review_label string
    """,
    "report_objects": """
        version_id bigint, bucket_name string, object_key string, created_at timestamp, size_bytes bigint,
        object_text string
    """,
    "log_files": "file_path string, delivered_at timestamp, file_text string",
    "log_manifest": """
        file_path string, sha256 string, listed_at timestamp, previous_path string, previous_sha256 string
    """,
}
SCHEMAS["perimeter_policies"] = SCHEMAS["policies"]
