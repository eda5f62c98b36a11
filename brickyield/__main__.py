"""CLI entry point for `python -m brickyield` and `spark-submit`."""

from brickyield.cli import main

if __name__ == "__main__":
    main()
