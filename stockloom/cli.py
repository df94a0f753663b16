"""Command-line interface with one subcommand per job and options for its parameters."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from stockloom.catalogue import JOBS
from stockloom.session import build_session

# Job parameters exposed as CLI options, mapped to their type converter and help text.
_OPTIONS = {
    "warehouse_dir": (str, "folder of the stored tables; scratch space if not given"),
    "state_dir": (
        str,
        "folder of the checkpoint and stored state; scratch space if not given",
    ),
    "namespace": (str, "database in which the tables are named (default: %(default)s)"),
    "as_of": (date.fromisoformat, "reporting date (default: %(default)s)"),
    "history_start": (
        date.fromisoformat,
        "first day of weekly history (default: %(default)s)",
    ),
    "cut_off": (
        date.fromisoformat,
        "last day that the model may see (default: %(default)s)",
    ),
    "training_cut_offs": (
        int,
        "earlier cut-offs to take examples from (default: %(default)s)",
    ),
    "store_no": (str, "store number (default: %(default)s)"),
    "year_start_month": (
        int,
        "first month of the financial year (default: %(default)s)",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "stockloom", description="Run a warehouse job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source_param, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(
            "source", metavar=source_param.name.upper(), help="input folder"
        )
        subparser.add_argument(
            "--output", help="new folder for the result as Parquet; else shown"
        )
        for parameter in parameters:
            if parameter.name == "wide":
                subparser.add_argument(
                    "--wide", action="store_true", help="keep undeclared columns"
                )
            elif parameter.name in _OPTIONS:
                arg_type, help_text = _OPTIONS[parameter.name]
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and either write its result as Parquet or display it."""
    options = vars(build_parser().parse_args(argv))
    job_name, source_dir, output_dir = (
        options.pop(name) for name in ("job", "source", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockloom").setLevel(logging.INFO)
    result_df = JOBS[job_name](build_session(), source_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(50, truncate=False)
