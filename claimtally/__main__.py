"""Entry point for ``python -m claimtally`` and ``spark-submit claimtally/__main__.py``."""

import sys

from claimtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
