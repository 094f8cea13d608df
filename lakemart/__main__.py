"""CLI entry point: run `python -m lakemart`, or pass this file to `spark-submit`."""

import sys

from lakemart.cli import main

sys.exit(main())
