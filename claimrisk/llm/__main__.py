"""Text job entry point for ``python -m claimrisk.llm <job> --data-dir ...`` and for ``spark-submit``."""

from collections.abc import Sequence

from claimrisk import cli
from claimrisk.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected text job, reusing the active Spark session or creating one."""
    cli.main(argv, [jobs], "claimrisk.llm", "Prepare text to train language models on.")


if __name__ == "__main__":
    main()
