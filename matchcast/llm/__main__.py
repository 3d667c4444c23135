"""Command-line interface: `python -m matchcast.llm QUERY --input FOLDER [--output FOLDER] ...`."""

from matchcast.catalog import discover_jobs
from matchcast.cli import main
from matchcast.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
