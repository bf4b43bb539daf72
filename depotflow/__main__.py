"""Entry point for `spark-submit` and `python -m depotflow`."""

from depotflow.cli import main

if __name__ == "__main__":
    main()
