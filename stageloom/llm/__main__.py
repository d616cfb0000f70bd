"""CLI entry point for corpus jobs: ``python -m stageloom.llm JOB INPUT``."""

import sys

from stageloom.cli import discover_jobs, main
from stageloom.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs([jobs])))
