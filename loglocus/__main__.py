"""Entry point for ``python -m loglocus`` and ``spark-submit``."""

import sys

from loglocus.cli import main

if __name__ == "__main__":
    sys.exit(main())
