"""Entry point for `python -m emberline`."""

import sys

from emberline.cli import main

if __name__ == "__main__":
    sys.exit(main())
