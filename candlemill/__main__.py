"""Entry point for ``python -m candlemill`` and ``spark-submit``."""

from candlemill.cli import main

if __name__ == "__main__":
    main()
