"""Run one corpus preparation job: ``python -m titlemill.llm JOB DATA_DIR [options]``."""

from titlemill.cli import main
from titlemill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
