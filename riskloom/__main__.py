"""Entry point for ``python -m riskloom`` and for spark-submit."""

from riskloom.cli import main

raise SystemExit(main())
