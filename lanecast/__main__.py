"""CLI entry point for `python -m lanecast` and spark-submit."""

from lanecast.cli import main

raise SystemExit(main())
