"""Entry point for `python -m viewcrest` and `spark-submit`."""

import sys

from viewcrest.cli import main

if __name__ == "__main__":
    sys.exit(main())
