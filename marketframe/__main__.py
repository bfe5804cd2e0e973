"""CLI entry point for ``python -m marketframe`` and ``spark-submit``."""

import sys

from marketframe.cli import main

sys.exit(main())
