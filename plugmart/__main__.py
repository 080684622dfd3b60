"""CLI entry point for ``python -m plugmart`` and ``spark-submit``."""

from plugmart.cli import main

if __name__ == "__main__":
    main()
