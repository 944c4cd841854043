"""Entry point for ``python -m tallywatch`` and ``spark-submit``."""

from tallywatch.cli import main

if __name__ == "__main__":
    main()
