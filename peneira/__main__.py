"""Entry point for ``python -m peneira``. This file can also be passed to ``spark-submit``."""

import sys

from peneira.cli import main

if __name__ == "__main__":
    sys.exit(main())
