"""DuckDB SQL reference implementations of the queries, used to validate the Spark results.

Each ``<name>.sql`` is one ``SELECT`` over the input tables, which must be registered under their
names. A query may also reference another file by name; that file is then prepended as a CTE.
"""

import re
from importlib import resources
from string import Template

from grantscope.functions.times import DAY
from grantscope.queries import AUDIT_TIME

_FILES = {
    file.name.removesuffix(".sql"): file
    for file in resources.files(__name__).iterdir()
    if file.name.endswith(".sql")
}
_PARAMETERS = {
    "as_of": f"TIMESTAMPTZ '{AUDIT_TIME.isoformat()}'",
    "day": f"{DAY}::BIGINT",
    "iso_time": r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'",
}


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    return sorted(_FILES)


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    return expand(f"SELECT * FROM {name}")


def expand(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    cte_bodies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _FILES and name not in cte_bodies:
                body = Template(
                    _FILES[name].read_text(encoding="utf-8")
                ).safe_substitute(_PARAMETERS)
                resolve_dependencies(body)
                cte_bodies[name] = body

    resolve_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\n{query}" if cte_bodies else query
