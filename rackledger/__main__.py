"""CLI entry point. Run with ``python -m rackledger``, or pass this file to spark-submit."""

import sys

from rackledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
