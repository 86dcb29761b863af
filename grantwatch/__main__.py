"""Entry point for ``python -m grantwatch`` and ``spark-submit``."""

from grantwatch.cli import main

if __name__ == "__main__":
    main()
