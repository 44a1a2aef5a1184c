"""CLI entry point. Run with ``python -m vintagelake`` or pass this file to ``spark-submit``."""

import sys

from vintagelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
