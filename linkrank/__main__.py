"""Entry point for ``python -m linkrank`` and for ``spark-submit``."""

import sys

from linkrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
