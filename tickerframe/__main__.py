"""CLI entry point for ``python -m tickerframe``."""

import sys

from tickerframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
