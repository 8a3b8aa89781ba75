"""CLI entry point for ``python -m termwatch`` and ``spark-submit``."""

from termwatch.cli import main

if __name__ == "__main__":
    main()
