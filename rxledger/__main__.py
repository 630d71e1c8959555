"""Entry point for ``python -m rxledger`` and ``spark-submit``."""

from rxledger.cli import main

main()
