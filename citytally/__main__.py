"""CLI entry point for `python -m citytally` and `spark-submit`."""

from citytally.cli import main

if __name__ == "__main__":
    main()
