"""Entry point for `python -m inkweave` and spark-submit."""

from inkweave.cli import main

if __name__ == "__main__":
    main()
