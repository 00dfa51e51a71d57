"""Entry point for ``python -m aerotally``; can also be passed to ``spark-submit``."""

from aerotally.cli import main

if __name__ == "__main__":
    main()
