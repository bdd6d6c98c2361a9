"""Entry point for ``python -m terrace`` and ``spark-submit``."""

import sys

from terrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
