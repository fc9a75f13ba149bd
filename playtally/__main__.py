"""Entry point for ``python -m playtally`` and for ``spark-submit``."""

import sys

from playtally.cli import main

sys.exit(main())
