"""CLI entry point for ``python -m surgeline`` and ``spark-submit``."""

from surgeline.cli import main

main()
