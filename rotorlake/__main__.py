"""CLI entry point for `python -m rotorlake` and `spark-submit`."""

from rotorlake.cli import main

if __name__ == "__main__":
    main()
