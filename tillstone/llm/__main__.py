"""CLI entry point for the corpus jobs: ``python -m tillstone.llm JOB --data-dir ...``."""

import sys

from tillstone.cli import main

if __name__ == "__main__":
    sys.exit(main(modules=["llm.jobs"]))
