"""Random input tables drawn from small value sets, so that ties, boundary values and malformed data are common.

All data is synthetic, including the key IDs and the deliberately malformed JSON.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta, timezone

from tests.builders import HOME, OUTSIDER, SIBLING, ago, arn

REGISTERED_ACCOUNTS = [
    HOME,
    SIBLING,
    "000000000003",
    "000000000004",
    "000000000005",
    "000000000006",
]
ACCOUNTS = [
    HOME,
    HOME,
    HOME,
    SIBLING,
    SIBLING,
    "000000000003",
    "000000000004",
    OUTSIDER,
]
NAMES = ["test-a", "test_b", "Test-c", "admin-d", "app", "zürich", "\U0001f512"]
SERVICES = ["s3", "s3-edge", "iam", "sts", "kms"]
ACTIONS = ["GetObject", "Get_Object", "PutObject", "PutPolicy", "AssumeRole"]
PATTERNS = [
    *(
        "*",
        "s3:*",
        "S3:get*",
        "s3:GetObject",
        "s3:Get_Object",
        "s3:Get?Object",
        "s3:*Object",
        "s3:G**t*",
        "s3:%",
    ),
    *(
        "s3:Get.*",
        "s3",
        "",
        " s3:*",
        "*:*",
        "s*:Get*",
        "s3:",
        "s3-edge:Put*",
        "IAM:*",
        "iam:PutPolicy",
        "kms:*",
    ),
    *("sts:AssumeRole", "STS:*", "s3:Get\\Object", "nowhere:*", "**", "s3:*:*"),
]
KEYS = [f"KEY-{number}" for number in range(12)]
BUCKETS = ["arn:demo:s3:::one", "arn:demo:s3:::two"]
WRONG_TYPE_VALUES = [
    None,
    "true",
    "1",
    1,
    1.5,
    False,
    [],
    {},
    ["x"],
    "2026-01-01T00:00:00",
    "2026-02-30T00:00:00Z",
]


class EdgeCaseTables:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        files = self.log_files()
        return {
            "accounts": self.accounts(),
            "service_catalog": self.service_catalog(),
            "role_pages": self.with_copies(self.pages("role")),
            "user_pages": self.with_copies(self.pages("user")),
            "access_reports": self.with_copies(self.access_reports()),
            "activity_log": self.with_copies(self.activity_log()),
            "config_items": self.with_copies(
                [self.config_item(seq) for seq in range(400)]
            ),
            "policies": [self.policy(policy_id) for policy_id in range(400)],
            "analyzer_findings": self.with_copies(self.analyzer_findings()),
            "report_objects": [
                self.report_object(version_id) for version_id in range(150)
            ],
            "log_files": files,
            "log_manifest": self.with_copies(self.log_manifest(files)),
            "perimeter_policies": [
                self.perimeter_policy(policy_id) for policy_id in range(390, 480)
            ],
        }

    def pick(self, *values):
        return self.random.choice(values)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, *alternatives):
        return default if self.chance(0.88) else self.pick(*(alternatives or [None]))

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def one_or_some(self, factory):
        return self.mostly(
            factory() if self.chance(0.5) else self.some(factory, 3),
            7,
            None,
            [factory(), None, 7],
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def time(self) -> datetime:
        days = self.pick(-1, 0, 0, 7, 8, 16, 23, 30, 83, 90, 180, 365, 400)
        return ago(
            days=days,
            minutes=self.pick(0, 0, 0, 10, 15, 30, 60, 75),
            microseconds=self.pick(0, 0, 0, 1, -1),
        )

    def time_text(self, time: datetime) -> str:
        return (
            self.pick(time, time.astimezone(timezone(timedelta(minutes=-210))))
            .isoformat()
            .replace("+00:00", "Z")
        )

    def identity(self, account_id: str) -> str:
        return arn(
            f"{self.pick('role', 'role', 'user')}/{self.pick(*NAMES)}", account_id
        )

    def damaged_fields(self, fields: dict, probability: float = 0.06) -> dict:
        """Return the fields in random order, with some dropped or replaced by values of the wrong type."""
        names = [
            name
            for name in self.random.sample(list(fields), len(fields))
            if not self.chance(probability / 2)
        ]
        return {
            name: (
                self.pick(*WRONG_TYPE_VALUES)
                if self.chance(probability)
                else fields[name]
            )
            for name in names
        }

    def text(self, document: dict) -> str | None:
        text = json.dumps(
            document, indent=self.pick(None, 1), ensure_ascii=self.chance(0.5)
        )
        return self.mostly(
            text,
            None,
            "",
            "{}",
            "null",
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            f" {text}\n",
        )

    def accounts(self) -> list[dict]:
        return [
            {
                "account_id": account_id,
                "account_name": name,
                "environment": self.pick(None, "production", "staging"),
                "threshold_days": threshold,
                "reports_bucket": bucket,
                "notifications_enabled": self.mostly(True, None, False),
                "topic_arn": self.mostly("topic", None, ""),
            }
            for account_id, name, threshold, bucket in zip(
                REGISTERED_ACCOUNTS,
                ["home", "zürich labs", "_a%20b:c+*", "d", "e", "f"],
                [None, 30, 0, 90, 180, 7],
                ["reports", "reports", "other", "", "reports", None],
            )
        ]

    def service_catalog(self) -> list[dict]:
        def make_action() -> dict:
            level = self.pick("Read", "Write", "Write", "Permissions", None)
            return self.mostly(
                {"action_name": self.mostly(self.pick(*ACTIONS)), "access_level": level}
            )

        def make_actions(namespace: str) -> list[dict] | None:
            return None if namespace == "kms" else [make_action() for _ in range(9)]

        return [
            {
                "service_namespace": name,
                "service_name": name,
                "actions": make_actions(name),
            }
            for name in SERVICES
        ]

    def pages(self, kind: str) -> list[dict]:
        def make_entry(account_id: str) -> dict:
            name = self.pick(*NAMES)
            fields = {
                f"{kind}_name": self.mostly(name),
                "arn": self.mostly(
                    arn(f"{kind}/{name}", account_id), None, self.identity(account_id)
                ),
                f"{kind}_path": self.mostly(
                    "/", None, "/aws-service-role/x/", "/aws-service-role"
                ),
                "create_date": self.mostly(self.time()),
            }
            return self.mostly(fields)

        return [
            {
                "account_id": account_id,
                "page_no": page_no,
                f"{kind}_list": self.mostly(
                    [make_entry(account_id) for _ in range(self.pick(0, 4, 6))]
                ),
            }
            for account_id in sorted(set(ACCOUNTS))
            for page_no in (0, 1, 5000)
        ]

    def access_reports(self) -> list[dict]:
        def make_service() -> dict:
            fields = {
                "service_name": self.mostly("Service"),
                "service_namespace": self.mostly(
                    self.pick(*SERVICES), None, "unknown", "S3"
                ),
                "last_authenticated": self.mostly(self.time()),
                "total_authenticated_entities": self.mostly(2),
            }
            return self.mostly(fields)

        page_keys = {
            (owner, self.identity(owner), self.pick(0, 1, 3)) for owner in ACCOUNTS * 20
        }
        return [
            {
                "account_id": account_id,
                "entity_arn": entity_arn,
                "page_no": page_no,
                "job_id": self.mostly(f"job-{page_no}"),
                "failed_stage": self.mostly(None, "submit", "fetch", "Fetch"),
                "job_status": self.mostly(
                    "COMPLETED", "FAILED", "IN_PROGRESS", "completed", None
                ),
                "job_error": self.pick(
                    None, {"message": None}, {"message": ""}, {"message": "100%s wrong"}
                ),
                "services_last_accessed": self.mostly(self.some(make_service, 6)),
            }
            for account_id, entity_arn, page_no in sorted(page_keys)
        ]

    def event(self, event_id: int) -> dict:
        account_id = self.pick(*ACCOUNTS)
        event_time = self.time()
        caller_arn = self.identity(
            self.pick(account_id, account_id, account_id, self.pick(*ACCOUNTS))
        )
        return {
            "event_id": event_id,
            "event_time": event_time,
            "delivered_at": event_time
            + timedelta(hours=1, microseconds=self.pick(0, 1)),
            "account_id": account_id,
            "event_region": self.mostly("north-1", "south-1"),
            "entity_arn": self.mostly(
                caller_arn,
                None,
                "root",
                arn("root", account_id),
                arn("root"),
                arn("x", "12"),
            ),
            "service_namespace": self.mostly(self.pick(*SERVICES), "S3"),
            "action_name": self.mostly(self.pick(*ACTIONS), "getobject"),
            "resource_arn": self.pick(None, self.identity(account_id), *BUCKETS),
            "access_key_id": self.mostly(self.pick(*KEYS)),
            "issued_key_id": self.mostly(None, *KEYS[2:]),
            "source_ip": self.pick(None, "", "192.0.2.1", "2001:db8::1"),
            "error_code": self.mostly(None, "AccessDenied", ""),
        }

    def activity_log(self) -> list[dict]:
        burst_fields = {
            "account_id": HOME,
            "entity_arn": arn("role/app"),
            "error_code": "AccessDenied",
        }
        denied_events = [
            {
                **self.event(event_id),
                **burst_fields,
                "event_time": ago(minutes=self.pick(0, 1, 10, 11)),
            }
            for event_id in range(2000, 2030)
        ]
        return [self.event(event_id) for event_id in range(1500)] + denied_events

    def config_item(self, item_seq: int) -> dict:
        account_id = self.pick(*ACCOUNTS)
        password_policy = {
            "minimum_length": self.pick(13, 14),
            "require_symbols": self.chance(0.8),
            "require_numbers": self.chance(0.8),
            "max_age_days": self.pick(90, 91),
        }
        flags = (
            "block_public_acls",
            "block_public_policy",
            "ignore_public_acls",
            "restrict_public_buckets",
        )
        account_security = {
            "root_mfa_enabled": self.chance(0.5),
            "root_access_key_count": self.pick(-1, 0, 1),
            "password_policy": self.mostly(self.damaged_fields(password_policy)),
        }
        user = {
            "policies": self.some(
                lambda: self.damaged_fields(
                    {"attachment": self.pick("inline", "group")}
                ),
                2,
            ),
            "groups": self.some(
                lambda: self.mostly(arn(f"group/{self.pick('a', 'b')}", account_id)), 3
            ),
        }
        access_key = {
            "entity_arn": self.identity(account_id),
            "active": self.chance(0.7),
            "created_at": self.time_text(self.time()),
        }
        bucket = {
            "versioning": self.mostly("Enabled", "enabled"),
            "sse_algorithm": self.mostly("AES256", ""),
            "public_access_block": self.damaged_fields(dict.fromkeys(flags, True)),
        }
        queue = {
            "capacity": self.pick(1, 1.0, 1e16, 10**16),
            "tags": self.damaged_fields({"é": 'a"1.0', "b": [1, 2]}),
        }
        resource_type, resource_id, settings = self.pick(
            ("AccountSecurity", self.mostly(account_id, HOME), account_security),
            ("User", arn(f"user/{self.pick(*NAMES)}", account_id), user),
            ("AccessKey", self.pick(*KEYS), access_key),
            ("Bucket", self.pick(*BUCKETS), bucket),
            ("Queue", BUCKETS[0], self.pick(queue, queue, {})),
        )
        return {
            "account_id": account_id,
            "resource_type": resource_type,
            "resource_id": resource_id,
            "item_seq": item_seq,
            "captured_at": self.time(),
            "deleted": self.chance(0.1),
            "config_text": self.text(self.damaged_fields(settings)),
        }

    def principal(self) -> str:
        account_id = self.pick(*ACCOUNTS)
        edge_cases = (
            "*",
            account_id,
            arn("root", account_id),
            arn(f"role/{HOME}", OUTSIDER),
            "nobody",
        )
        return self.identity(account_id) if self.chance(0.7) else self.pick(*edge_cases)

    def policy(self, policy_id: int) -> dict:
        account_id = self.pick(*ACCOUNTS)
        kind = self.pick("identity", "identity", "trust", "resource")

        def make_statement() -> dict:
            actions = {
                "identity": PATTERNS,
                "trust": ["sts:AssumeRole"],
                "resource": ["S3:*", "s3:GetObject"],
            }[kind]
            fields = {
                "Sid": "One",
                "Effect": self.mostly("Allow", "Deny", "Deny", "allow"),
                "Action": self.one_or_some(
                    lambda: self.mostly(self.pick(*actions), *PATTERNS)
                ),
                "Resource": self.one_or_some(lambda: self.mostly("*", *BUCKETS)),
            }
            if kind != "identity":
                principals_by_type = {
                    self.mostly("AWS", "Service", "Federated"): self.one_or_some(
                        self.principal
                    )
                }
                fields["Principal"] = self.mostly(principals_by_type, "*", "*", HOME)
            if self.chance(0.2):
                transport_condition = {
                    "aws:SecureTransport": self.pick("false", False, "true")
                }
                fields["Condition"] = self.mostly({"Bool": transport_condition}, {})
                if kind == "resource" and self.chance(0.4):
                    fields.update(Effect="Deny", Principal="*")
            if self.chance(0.05):
                fields[self.pick("NotAction", "NotPrincipal", "sid")] = self.pick(
                    "iam:*", None
                )
            return self.damaged_fields(fields, 0.02)

        group_arn = arn(f"group/{self.pick('a', 'b')}", account_id)
        owner_arn = (
            self.pick(*BUCKETS)
            if kind == "resource"
            else self.mostly(self.identity(account_id), group_arn)
        )
        return {
            "policy_id": policy_id,
            "account_id": account_id,
            "owner_arn": owner_arn,
            "policy_kind": kind,
            "policy_text": self.text({"Statement": self.one_or_some(make_statement)}),
        }

    def perimeter_policy(self, policy_id: int) -> dict:
        def make_statement() -> dict:
            condition_keys = [
                "aws:PrincipalAccount",
                "aws:SourceAccount",
                "aws:SecureTransport",
                "aws:sourceaccount",
            ]
            conditions = {
                self.pick("StringEquals", "StringNotEquals", "Bool", "stringequals"): {
                    self.mostly(*condition_keys): self.one_or_some(
                        lambda: self.pick(*ACCOUNTS)
                    )
                }
                for _ in range(self.pick(0, 1, 1, 2))
            }
            principals = self.mostly(
                {self.mostly("AWS", "Federated"): self.one_or_some(self.principal)},
                "*",
                "*",
                None,
                {},
            )
            principal_key = self.pick("Principal", "Principal", "NotPrincipal")
            return {
                "Effect": self.pick("Allow", "Deny", "Deny", "deny"),
                principal_key: principals,
                "Action": "*",
                "Condition": conditions,
            }

        owner = {
            "account_id": self.pick(*ACCOUNTS),
            "owner_arn": self.pick(*BUCKETS),
            "policy_kind": "resource",
        }
        return {
            "policy_id": policy_id,
            **owner,
            "policy_text": self.text({"Statement": self.some(make_statement, 4)}),
        }

    def analyzer_findings(self) -> list[dict]:
        return [
            {
                "finding_id": finding_id,
                "updated_at": updated_at,
                "account_id": self.pick(*ACCOUNTS),
                "analyzer_region": "north-1",
                "resource_arn": self.mostly(self.pick(*BUCKETS), "gone"),
                "principal_type": self.mostly("AWS", "Federated", None),
                "principal": self.mostly(self.principal()),
                "is_public": self.mostly(False, True, None),
                "has_condition": self.pick(True, False, None),
                "actions": self.pick(None, [], ["s3:*", None]),
                "review_label": self.pick(None, "intended", "unintended", "Intended"),
            }
            for finding_id, updated_at in sorted(
                {(self.random.randrange(120), self.time()) for _ in range(200)}
            )
        ]

    def report_object(self, version_id: int) -> dict:
        def make_service() -> dict:
            fields = {
                "service_namespace": self.pick(*SERVICES),
                "last_accessed": self.time_text(self.time()),
            }
            return self.mostly(self.damaged_fields({**fields, "days_since_access": 3}))

        def make_entity() -> dict:
            services = {
                f"{status}_services": self.some(make_service, 2)
                for status in ("used", "unused", "never_accessed")
            }
            return self.mostly(
                self.damaged_fields(
                    {"entity_arn": self.identity(account_id), **services}
                )
            )

        account_id = self.pick(*ACCOUNTS)
        generated_at = self.time_text(self.time())
        account_prefix = "iam-audit-reports/" + self.mostly(
            self.pick("home", "zürich labs", "e"), "", "a/b"
        )
        run_prefix = f"{account_prefix}/{self.pick('2026-05-25_06-00-00', '2026-05-25_06-00-00-b', 'a', 'b', 'c')}"
        metadata = {
            "report_id": "r",
            "account_id": account_id,
            "generated_at": generated_at,
            "threshold_days": 90,
        }
        report = {
            "report_metadata": self.damaged_fields(metadata),
            "summary": self.damaged_fields(
                {
                    "total_roles_audited": 1,
                    "total_unused_service_permissions": version_id,
                }
            ),
            "role_details": self.some(make_entity, 4),
            "user_details": self.some(make_entity, 1),
        }
        latest_pointer = {
            "latest_report": f"{run_prefix}/full-report.json",
            "generated_at": self.pick(generated_at, "2027-01-01T00:00:00Z"),
        }
        key, content = self.pick(
            *[
                (f"{run_prefix}/summary.json", report),
                (f"{run_prefix}/full-report.json", report),
            ]
            * 3,
            (f"{account_prefix}/latest.json", latest_pointer),
        )
        return {
            "version_id": version_id,
            "bucket_name": self.pick("reports", "reports", "other"),
            "object_key": self.mostly(key, key.upper(), key + "\n"),
            "created_at": self.time(),
            "size_bytes": version_id,
            "object_text": self.text(self.damaged_fields(content)),
        }

    def log_files(self) -> list[dict]:
        def make_record(row: dict) -> dict:
            timestamps = {
                name: self.time_text(value)
                for name, value in row.items()
                if isinstance(value, datetime)
            }
            return self.mostly(
                self.damaged_fields({**row, **timestamps}, 0.03), None, 7
            )

        def make_cloudtrail_payload() -> dict:
            return {
                "Records": self.some(
                    lambda: make_record(self.event(self.random.randrange(1480, 1560))),
                    8,
                )
            }

        def make_config_payload() -> dict:
            return {
                "configurationItems": self.some(
                    lambda: make_record(self.config_item(self.pick(1, 2, 500))), 8
                )
            }

        files = []
        for index in range(100):
            feed, make_payload = self.pick(
                ("CloudTrail", make_cloudtrail_payload), ("Config", make_config_payload)
            )
            path = f"AWSLogs/{self.pick(*ACCOUNTS)}/{feed}/north-1/{index}.json"
            files.append(
                {
                    "file_path": self.mostly(
                        path, path.lower(), f"x/{path}", f"AWSLogs/{HOME}/{index}.json"
                    ),
                    "delivered_at": ago(days=self.pick(0, 1)),
                    "file_text": self.text(self.damaged_fields(make_payload())),
                }
            )
        return files

    def log_manifest(self, files: list[dict]) -> list[dict]:
        hashes = {
            file["file_path"]: hashlib.sha256(
                (file["file_text"] or "").encode()
            ).hexdigest()
            for file in files
        }
        entries = []
        for path in self.random.sample(list(hashes), 85):
            previous_path = self.mostly(self.pick(*hashes))
            entries.append(
                {
                    "file_path": self.mostly(path, path + ".gone"),
                    "sha256": self.mostly(hashes[path], hashes[path].upper(), "0" * 64),
                    "listed_at": self.time(),
                    "previous_path": previous_path,
                    "previous_sha256": self.mostly(hashes.get(previous_path)),
                }
            )
        return entries
