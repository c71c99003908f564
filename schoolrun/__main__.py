"""CLI entry point for ``python -m schoolrun`` and spark-submit."""

from schoolrun.cli import main

if __name__ == "__main__":
    main()
