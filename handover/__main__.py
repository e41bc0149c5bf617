"""Entry point for `python -m handover` and for `spark-submit`."""

import sys

from handover.cli import main

if __name__ == "__main__":
    sys.exit(main())
