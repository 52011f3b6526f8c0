"""Command-line interface: ``python -m tracklake.llm <job> --source <corpus folder> [options]``."""

from tracklake.cli import main
from tracklake.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
