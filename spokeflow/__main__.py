"""Run with ``python -m spokeflow``, or pass this file to ``spark-submit``."""

from spokeflow.cli import main

if __name__ == "__main__":
    main()
