"""Entry point for ``python -m mailroster`` and ``spark-submit``."""

import sys

from mailroster.cli import main

if __name__ == "__main__":
    sys.exit(main())
