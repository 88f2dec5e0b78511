"""Entry point for ``python -m ballotlink`` and for ``spark-submit``."""

import sys

from ballotlink.cli import main

if __name__ == "__main__":
    sys.exit(main())
