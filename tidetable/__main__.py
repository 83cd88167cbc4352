"""Run a job from the command line: ``python -m tidetable JOB SOURCE --output-dir FOLDER``."""

from tidetable.cli import main

if __name__ == "__main__":
    main()
