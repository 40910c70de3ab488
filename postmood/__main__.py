"""Entry point for ``python -m postmood`` and ``spark-submit``."""

from postmood.cli import main

if __name__ == "__main__":
    main()
