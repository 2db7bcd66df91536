"""Command-line interface for the corpus jobs: ``python -m streetflux.llm JOB --data-dir DIR [options]``."""

from streetflux.cli import main
from streetflux.jobs import discover_jobs
from streetflux.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
