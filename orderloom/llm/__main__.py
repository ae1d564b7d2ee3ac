"""Command-line entry point for the corpus jobs."""

from orderloom.cli import find_jobs_in_modules, main
from orderloom.llm import jobs

if __name__ == "__main__":
    main(commands=find_jobs_in_modules([jobs]))
