"""CLI entry point for ``python -m fraudmart`` and spark-submit."""

from fraudmart.cli import main

raise SystemExit(main())
