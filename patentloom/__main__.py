"""Entry point for ``python -m patentloom`` and ``spark-submit``."""

import sys

from patentloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
