"""Command-line interface: ``python -m claimrisk <job> --data-dir ...``. Options are generated from job signatures."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from claimrisk.plans import (
    casework,
    deliveries,
    evaluation,
    explanation,
    exploration,
    feature_tables,
    model_selection,
    outliers,
    patterns,
    preparation,
    quality,
    scoring,
    screening,
    streams,
    training,
    updates,
)
from claimrisk.session import RECOMMENDED_SETTINGS, temporary_defaults
from claimrisk.sources.csv_files import LINE_BREAKS_SETTING
from claimrisk.sources.outputs import write_csv, write_parquet

# Listed in workflow order, which also determines the order in the help text.
_JOB_MODULES = (
    screening,
    preparation,
    quality,
    feature_tables,
    exploration,
    outliers,
    training,
    model_selection,
    evaluation,
    scoring,
    explanation,
    casework,
    patterns,
    deliveries,
    streams,
    updates,
)
_WRITERS = {"parquet": write_parquet, "csv": write_csv}
_OPTION_TYPES = (str, int, float, bool)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions defined in ``modules`` that take ``spark`` and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
        and inspect.signature(member).return_annotation is DataFrame
    }


def _build_parser(
    modules: Sequence[ModuleType], prog: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job_doc)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="store the returned table here instead of showing its first rows",
        )
        subparser.add_argument("--result-format", choices=_WRITERS, default="parquet")
        subparser.add_argument(
            "--quoted-line-breaks",
            choices=("true", "false"),
            help="whether CSV inputs have any",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if option_type not in _OPTION_TYPES:
        return
    option = "--" + parameter.name.replace("_", "-")
    if option_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(option, type=option_type, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        parser.add_argument(
            option,
            type=option_type,
            nargs=nargs,
            default=parameter.default,
            help=help_text,
        )


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    prog: str = "claimrisk",
    description: str = "Find providers whose claims look fraudulent.",
) -> None:
    """Run the selected job from ``modules``, reusing the active Spark session or creating one."""
    options = vars(_build_parser(modules, prog, description).parse_args(argv))
    name, result_dir, result_format = (
        options.pop(key) for key in ("job", "result_dir", "result_format")
    )
    cli_settings = (
        {LINE_BREAKS_SETTING: line_breaks}
        if (line_breaks := options.pop("quoted_line_breaks"))
        else {}
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimrisk").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"claimrisk {name}").getOrCreate()
    with temporary_defaults(spark, RECOMMENDED_SETTINGS | cli_settings):
        result_df = discover_jobs(modules)[name](spark, **options)
        if result_dir:
            _WRITERS[result_format](result_df, result_dir)
        else:
            result_df.show(truncate=False)
