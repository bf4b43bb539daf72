"""Entry point for `spark-submit` and `python -m depotflow.llm COMMAND`."""

from depotflow.cli import main
from depotflow.llm import commands

if __name__ == "__main__":
    main(modules=[commands])
