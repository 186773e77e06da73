"""Run a corpus job from the command line: ``python -m subtide.llm JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from subtide.llm import queries
from subtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("subtide.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if (
            job.__module__ == queries.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            command = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command.set_defaults(job=job)
            command.add_argument(
                "data_dir", metavar="DATA_DIR", help="the folder of corpus tables"
            )
            command.add_argument(
                "output", metavar="OUTPUT", help="a new folder for the result"
            )
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
