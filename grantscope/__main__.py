"""Entry point for ``python -m grantscope`` and ``spark-submit``."""

from grantscope.cli import main

main()
