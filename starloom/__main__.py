"""Entry point for ``python -m starloom`` and for ``spark-submit``."""

import sys

from starloom.cli import main

sys.exit(main())
