"""CLI entry point for `python -m duecast` and `spark-submit duecast/__main__.py`."""

from duecast.cli import main

if __name__ == "__main__":
    main()
