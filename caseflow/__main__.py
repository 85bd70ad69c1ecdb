"""CLI entry point. Run ``python -m caseflow`` or pass this file to ``spark-submit``."""

from caseflow.cli import main

if __name__ == "__main__":
    main()
