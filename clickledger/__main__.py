"""Entry point for ``python -m clickledger`` and spark-submit."""

from clickledger.cli import main

raise SystemExit(main())
