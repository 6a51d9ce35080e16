"""Entry point for ``python -m candlelake`` and for ``spark-submit``."""

from candlelake.cli import run

if __name__ == "__main__":
    run()
