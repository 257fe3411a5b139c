"""Command-line interface for the corpus jobs: `python -m arpent.llm JOB DATA_DIR [options]`."""

import sys

from arpent.cli import main
from arpent.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(offered={job.__name__: job for job in JOBS}))
