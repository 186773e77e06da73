"""Run a job from the command line: ``python -m subtide JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from subtide import plans
from subtide.schemas import EXPORT_TABLES, TableSpec
from subtide.session import build_session
from subtide.sources.csv_reports import write_report


def export_table(name: str) -> TableSpec:
    """Resolve an export table name from the command line to its ``TableSpec``."""
    specs = {spec.name: spec for spec in EXPORT_TABLES}
    if name not in specs:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(specs)}")
    return specs[name]


# Maps each job parameter exposed on the CLI to its flag and argparse settings.
CLI_OPTIONS = {
    "output": (
        "--output",
        {"required": True, "help": "the folder that the job writes to"},
    ),
    "database": (
        "--database",
        {"help": "the catalog database to publish tables and views in"},
    ),
    "csv": (
        "--csv",
        {"action": "store_true", "help": "DATA_DIR holds CSV files, not Parquet"},
    ),
    "date_formats": (
        "--date-format",
        {"action": "append", "help": "also accept, say, MM/dd/yyyy"},
    ),
    "events": (
        "--no-events",
        {"action": "store_false", "help": "there is no event log"},
    ),
    "load": (
        "--no-load",
        {"action": "store_false", "help": "write only the log and the reports"},
    ),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "the day that counts as today"},
    ),
    "since": (
        "--since",
        {"type": date.fromisoformat, "required": True, "help": "first new day"},
    ),
    "through": (
        "--through",
        {"type": date.fromisoformat, "help": "a day of the last month"},
    ),
    "model": (
        "--model",
        {"help": "the folder of a saved churn model, instead of training one"},
    ),
    "spec": (
        "--table",
        {"type": export_table, "help": "the raw table to apply the rule to"},
    ),
    "path": (
        "--step",
        {"action": "append", "help": "an event type of the path, once per step"},
    ),
    "batch_files": (
        "--batch-files",
        {"type": int, "help": "the most files in one micro-batch"},
    ),
    "k": ("--top", {"type": int, "help": "the length of the ranking"}),
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``subtide.plans`` whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_public = job.__module__ == module_info.name and not name.startswith("_")
            if is_public and list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "subtide", description="Subscription analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", metavar="DATA_DIR", help="the folder of input tables"
        )
        command.add_argument(
            "--save", help="write the result as CSV to this new folder"
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in CLI_OPTIONS:
                flag, settings = CLI_OPTIONS[parameter]
                default = date.today() if parameter == "as_of" else argparse.SUPPRESS
                command.add_argument(flag, dest=parameter, default=default, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(build_session(), **options)
    if save_path:
        write_report(result, save_path)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
