"""``python -m clubstats.llm``: the command line of the training-data jobs."""

from clubstats.catalog import get_area_jobs
from clubstats.cli import main

if __name__ == "__main__":
    main(jobs=get_area_jobs("llm"))
