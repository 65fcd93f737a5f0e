"""CLI entry point for `python -m churnworks` and `spark-submit`."""

import sys

from churnworks.cli import main

sys.exit(main())
