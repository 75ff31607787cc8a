"""CLI entry point for ``python -m hooplake`` and spark-submit."""

import sys

from hooplake.cli.parser import main

if __name__ == "__main__":
    sys.exit(main())
