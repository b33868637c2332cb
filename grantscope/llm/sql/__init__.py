"""DuckDB reference queries for validating the Spark corpus queries, as far as plain SQL can express them."""

from importlib import resources


def statement(name: str) -> str:
    """Load the ``SELECT`` statement in ``<name>.sql``. The tables it reads must be registered by name."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
