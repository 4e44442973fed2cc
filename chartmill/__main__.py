"""Run the CLI with ``python -m chartmill``."""

import sys

from chartmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
