"""Run a job from the command line: ``python -m tallyshop JOB DATA_DIR [options]``."""

from tallyshop.cli import main

if __name__ == "__main__":
    main()
