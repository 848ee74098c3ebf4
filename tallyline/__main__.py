"""Entry point for ``python -m tallyline`` and for ``spark-submit``."""

import sys

from tallyline.cli import main

if __name__ == "__main__":
    sys.exit(main())
