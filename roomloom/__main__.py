"""Entry point for ``python -m roomloom`` and ``spark-submit``."""

from roomloom.cli import main

if __name__ == "__main__":
    main()
