"""CLI entry point for the training data jobs: `python -m inkweave.llm`."""

from inkweave.cli import main, collect_public_functions
from inkweave.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_public_functions(jobs))
