"""Run a corpus job from the command line: ``python -m braidlog.llm JOB DATA_DIR``."""

from braidlog.__main__ import main
from braidlog.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
