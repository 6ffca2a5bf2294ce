"""Run a job: ``python -m boxtally JOB DATA_DIR``."""

from boxtally.cli import main

if __name__ == "__main__":
    main()
