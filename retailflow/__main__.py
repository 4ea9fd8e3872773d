"""Entry point for `python -m retailflow`. This file can also be passed to spark-submit."""

from retailflow.cli import main

if __name__ == "__main__":
    main()
