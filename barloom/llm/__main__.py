"""Command-line interface for the corpus jobs: ``python -m barloom.llm JOB --data-dir DIR [options]``."""

from barloom.cli import main
from barloom.llm import jobs

main(modules=[jobs])
