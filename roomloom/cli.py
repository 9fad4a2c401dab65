"""Run one Roomloom job. Its options are the arguments of the function of the same name."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from roomloom.jobs import JOBS, Job
from roomloom.plans.content.workflow import ingest
from roomloom.plans.export.curated import export_curated
from roomloom.plans.export.publishing import export_run, export_tables
from roomloom.plans.export.sweep import export_inbox
from roomloom.settings import RECOMMENDED_SPARK_CONF

_ENTRY_POINTS = (export_run, export_inbox, export_tables, export_curated, ingest)
COMMANDS: dict[str, Job] = {job.__name__: job for job in _ENTRY_POINTS} | JOBS

_SESSION_DEFAULTS = RECOMMENDED_SPARK_CONF | {"spark.ui.enabled": "false"}
_CONVERTERS = {int: int, date | None: date.fromisoformat}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    converter = _CONVERTERS.get(parameter.annotation, str)
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="roomloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-result", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], help="a Spark KEY=VALUE"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> None:
    """Run the job named on the command line, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("save_result")
    conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    builder = SparkSession.builder.appName(f"roomloom {name}").config(
        map=_SESSION_DEFAULTS | conf
    )
    result_df = jobs[name](
        SparkSession.getActiveSession() or builder.getOrCreate(), **options
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)
