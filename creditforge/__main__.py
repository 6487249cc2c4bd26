"""Entry point for ``python -m creditforge`` and ``spark-submit``."""

from creditforge.cli import main

if __name__ == "__main__":
    main()
