"""Command-line entry point for the corpus reports: ``python -m siltworks.llm JOB DATA_DIR``."""

from siltworks.cli import main
from siltworks.jobs import get_module_jobs
from siltworks.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
