"""Command-line interface. Each job in ``orderloom.plans`` becomes a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from orderloom import plans
from orderloom.functions.pricing import Tariff
from orderloom.session import build_session

# A password passed on the command line would be exposed in process listings and shell history.
PASSWORD_ENV_VAR = "ORDERLOOM_DB_PASSWORD"

Job = Callable[..., DataFrame]

_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[Tariff]: {
        "type": Tariff.parse,
        "nargs": "+",
        "metavar": "SCHEME:TAX_RATE",
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``orderloom.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return find_jobs_in_modules(
        importlib.import_module(module.name) for module in module_infos
    )


def find_jobs_in_modules(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``commands`` (default: :func:`discover_jobs`), then show its first rows or save the full result."""
    parser = _build_parser(commands or discover_jobs())
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    master, enable_hive, num_rows, output_path = (
        options.pop(name) for name in ("master", "hive", "show", "save")
    )
    if "password" in inspect.signature(job).parameters:
        if PASSWORD_ENV_VAR not in os.environ:
            parser.error(
                f"put the database password in the environment variable {PASSWORD_ENV_VAR}"
            )
        options["password"] = os.environ[PASSWORD_ENV_VAR]

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master, enable_hive), **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=False)
    except (AnalysisException, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _build_parser(commands: Mapping[str, Job]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    general_group = common_parser.add_argument_group("general options")
    general_group.add_argument(
        "--master",
        help="Spark master, unless spark-submit or spark-defaults.conf names one",
    )
    general_group.add_argument(
        "--hive",
        action="store_true",
        help="keep warehouse tables in the Hive metastore",
    )
    general_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    general_group.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to a new folder instead",
    )

    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(commands.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "password"):
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_kwargs = _OPTION_TYPES[parameter.annotation]
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, **option_kwargs)
    else:
        display_default = (
            " ".join(map(str, parameter.default))
            if "nargs" in option_kwargs
            else parameter.default
        )
        parser.add_argument(
            flag,
            default=parameter.default,
            help=f"default: {display_default}",
            **option_kwargs,
        )
