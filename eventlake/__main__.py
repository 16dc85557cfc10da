"""CLI entry point, also usable as the ``spark-submit`` application file."""

from eventlake.cli import main

if __name__ == "__main__":
    main()
