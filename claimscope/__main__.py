"""Entry point for ``python -m claimscope``. This file can also be passed to ``spark-submit``."""

from claimscope.cli import main

if __name__ == "__main__":
    main()
