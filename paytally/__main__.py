"""Entry point for `python -m paytally` and `spark-submit`."""

from paytally.cli import main

main()
