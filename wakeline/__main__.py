"""CLI entry point. Run with `python -m wakeline`, or pass this file to `spark-submit`."""

import sys

from wakeline.cli import main

sys.exit(main())
