"""Entry point for `python -m ratebook.llm <job> DATA_DIR [options]`."""

import inspect

from ratebook.cli import main
from ratebook.jobs import is_job
from ratebook.llm import jobs

if __name__ == "__main__":
    main(
        jobs={
            name: job
            for name, job in inspect.getmembers(jobs, is_job)
            if inspect.getmodule(job) is jobs
        }
    )
