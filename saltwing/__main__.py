"""CLI entry point. Run with `python -m saltwing`, or pass this file to spark-submit."""

import sys

from saltwing.cli import main

if __name__ == "__main__":
    sys.exit(main())
