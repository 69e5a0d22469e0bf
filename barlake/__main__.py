"""CLI entry point for ``python -m barlake`` and ``spark-submit``."""

import sys

from barlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
