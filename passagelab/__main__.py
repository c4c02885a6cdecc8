"""CLI entry point for ``python -m passagelab`` and ``spark-submit``."""

from passagelab.cli import main

if __name__ == "__main__":
    main()
