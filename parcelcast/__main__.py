"""CLI entry point for `python -m parcelcast` and spark-submit."""

from parcelcast.cli import main

if __name__ == "__main__":
    main()
