"""Run a corpus job: ``python -m tidetable.llm JOB DATA_DIR --output-dir FOLDER``."""

from tidetable.cli import find_module_jobs, main
from tidetable.llm import jobs

if __name__ == "__main__":
    main(jobs=find_module_jobs(jobs))
