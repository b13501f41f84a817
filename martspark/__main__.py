"""Entry point for ``python -m martspark`` and ``spark-submit``."""

from martspark.cli import main

if __name__ == "__main__":
    main()
