"""Entry point for ``python -m stowcast`` and for ``spark-submit``."""

import sys

from stowcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
