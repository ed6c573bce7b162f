"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from claimscope.jobs import AREAS, JOBS, Job, get_job_summary
from claimscope.sources.catalog import is_path
from claimscope.sources.tables import write_table
from claimscope.streaming.runtime import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the session configured by ``spark-submit``, or list the available jobs."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    if job_name == "list":
        print(format_job_list())
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimscope").setLevel(logging.INFO)
    save_as = options.pop("save_as")
    rows_to_show = options.pop("show")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))

    result_df = JOBS[job_name](
        SparkSession.builder.appName(f"claimscope {job_name}").getOrCreate(), **options
    )
    if save_as is None:
        result_df.show(rows_to_show, truncate=60)
    elif is_path(save_as):
        result_df.write.parquet(save_as)
    else:
        write_table(result_df, save_as)


def format_job_list() -> str:
    """Format all job names and summaries, grouped by area."""
    width = max(map(len, JOBS))
    sections = [
        "\n".join(
            [
                area,
                *(f"  {job.__name__:{width}}  {get_job_summary(job)}" for job in jobs),
            ]
        )
        for area, jobs in AREAS.items()
    ]
    return "\n\n".join(sections)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimscope", description="Claim-severity analytics on Apache Spark."
    )
    commands = parser.add_subparsers(
        dest="job",
        metavar="JOB",
        required=True,
        help="a job, or 'list' to see them all",
    )
    commands.add_parser("list")
    for name, job in JOBS.items():
        formatter = argparse.RawDescriptionHelpFormatter
        _add_options(
            commands.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "source", help="the folder or catalog database with the input tables"
    )
    parser.add_argument(
        "--save-as",
        metavar="TABLE",
        help="save the result to a new folder or a catalog table",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print if it is not saved",
    )
    for param in list(inspect.signature(job).parameters.values())[2:]:
        if param.annotation is Pace:
            parser.add_argument(
                "--every",
                help="keep running with a batch at this interval, such as '1 minute'",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files that one batch takes",
            )
        else:
            flag = "--" + param.name.replace("_", "-")
            kwargs = _argparse_kwargs(param.annotation)
            parser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        annotation = next(
            member for member in get_args(annotation) if member is not NoneType
        )
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {"type": annotation}
