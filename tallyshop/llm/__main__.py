"""Command-line entry point for the corpus jobs: ``python -m tallyshop.llm``."""

from __future__ import annotations

from collections.abc import Sequence

from tallyshop import cli
from tallyshop.llm import jobs
from tallyshop.plans.catalog import collect_public_functions

COMMANDS = collect_public_functions(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job named in ``argv`` and print a preview of its result."""
    cli.main(argv, COMMANDS)


if __name__ == "__main__":
    main()
