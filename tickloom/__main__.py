"""CLI entry point for `python -m tickloom` and `spark-submit tickloom/__main__.py`."""

from tickloom.cli import main

if __name__ == "__main__":
    main()
