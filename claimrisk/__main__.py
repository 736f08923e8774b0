"""Entry point for ``python -m claimrisk`` and for ``spark-submit``."""

from claimrisk.cli import main

if __name__ == "__main__":
    main()
