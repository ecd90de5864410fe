"""CLI entry point for `python -m pinwatch`."""

from pinwatch.cli import main

raise SystemExit(main())
