"""Entry point for ``python -m titlemill`` and for ``spark-submit``."""

from titlemill.cli import main

if __name__ == "__main__":
    main()
