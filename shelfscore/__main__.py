"""CLI entry point: run `python -m shelfscore`, or pass this file to spark-submit."""

from shelfscore.cli import main

if __name__ == "__main__":
    main()
