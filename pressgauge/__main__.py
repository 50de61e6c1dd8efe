"""CLI entry point for `python -m pressgauge` and spark-submit."""

import sys

from pressgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
