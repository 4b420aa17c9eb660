"""Entry point for `python -m feedscope` and for `spark-submit`."""

from feedscope.cli import main

if __name__ == "__main__":
    main()
