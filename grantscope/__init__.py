"""PySpark jobs for auditing identity and access across cloud accounts."""

__version__ = "0.1.0"
