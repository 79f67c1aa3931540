"""Entry point for ``python -m dayfold`` and for ``spark-submit``."""

import sys

from dayfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
