"""Entry point for ``python -m shelfward`` and ``spark-submit``."""

import sys

from shelfward.cli import main

if __name__ == "__main__":
    sys.exit(main())
