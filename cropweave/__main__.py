"""Entry point for ``python -m cropweave`` and ``spark-submit``."""

from cropweave.cli import main

if __name__ == "__main__":
    main()
