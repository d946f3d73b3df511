"""Entry point for running the corpus operators with ``python -m`` or ``spark-submit``."""

from orderloom.llm.cli import main

if __name__ == "__main__":
    main()
