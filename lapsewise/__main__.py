"""Entry point for ``python -m lapsewise`` and ``spark-submit``."""

import sys

from lapsewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
