"""Entry point for ``python -m clubstats`` and spark-submit."""

from clubstats.cli import main

if __name__ == "__main__":
    main()
