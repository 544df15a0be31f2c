"""Run as ``python -m showshelf``, or pass this file to ``spark-submit``."""

import sys

from showshelf.cli import main

sys.exit(main())
