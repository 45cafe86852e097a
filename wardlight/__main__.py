"""Entry point for `spark-submit` and `python -m wardlight`."""

import sys

from wardlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
