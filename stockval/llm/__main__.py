"""Run a corpus job from the command line: ``python -m stockval.llm JOB DATA_DIR``."""

from stockval.cli import main
from stockval.llm.jobs import JOBS

main(jobs=JOBS)
