"""CLI entry point for ``python -m stageloom``."""

import sys

from stageloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
