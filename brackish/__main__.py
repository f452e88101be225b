"""CLI entry point for ``python -m brackish`` and spark-submit."""

from brackish.cli import main

if __name__ == "__main__":
    main()
