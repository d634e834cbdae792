"""Entry point for ``python -m kerbsight`` and ``spark-submit``."""

from kerbsight.cli import main

if __name__ == "__main__":
    main()
