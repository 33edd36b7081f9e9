"""CLI entry point: run ``python -m tagtide --help``, or pass this file to spark-submit."""

from tagtide.cli import main

if __name__ == "__main__":
    main()
