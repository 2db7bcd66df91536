"""Command-line interface: ``python -m streetflux JOB --data-dir DIR [options]``."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from streetflux.jobs import JOBS
from streetflux.session import build_session
from streetflux.sources.stored_table import StoredTable

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
}


def _make_settings_parser(settings_cls: type) -> Callable[[str], tuple]:
    """Build a parser from ``name=value,name=value`` to a named tuple. Omitted fields keep their defaults."""

    def parse_settings(text: str) -> tuple:
        overrides = dict(item.split("=") for item in text.split(",") if item)
        field_types = typing.get_type_hints(settings_cls)
        if unknown := overrides.keys() - field_types:
            raise argparse.ArgumentTypeError(
                f"{', '.join(sorted(unknown))} is not among {', '.join(field_types)}"
            )
        return settings_cls(
            **{name: field_types[name](value) for name, value in overrides.items()}
        )

    return parse_settings


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job keyword parameter that is a boolean, scalar, sequence or settings tuple."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        origin = typing.get_origin(parameter.annotation)
        option = f"--{parameter.name.replace('_', '-')}"
        add_option = partial(
            parser.add_argument,
            option,
            default=parameter.default,
            help="default: %(default)s",
        )
        if arg_type is bool:
            add_option(action=argparse.BooleanOptionalAction)
        elif hasattr(arg_type, "_fields"):
            add_option(
                type=_make_settings_parser(arg_type),
                metavar=",".join(f"{name}=N" for name in arg_type._fields),
            )
        elif (
            isinstance(arg_type, type)
            and arg_type in _TYPE_PARSERS
            and origin is not Mapping
        ):
            add_option(
                type=_TYPE_PARSERS[arg_type], nargs="+" if origin is Sequence else None
            )


def _compact(table_dir: str, max_layers: int, keep_versions: int) -> None:
    """Compact a stored table and print the directories that are now safe to delete."""
    table = StoredTable.open(build_session(), table_dir)
    table.compact(max_layers)
    for folder in table.superseded_folders(keep_versions):
        print(folder)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and one for table compaction."""
    parser = argparse.ArgumentParser(
        prog="streetflux", description="Road traffic and weather analytics on PySpark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--data-dir", default=".", help="the folder of the input tables"
        )
        job_parser.add_argument(
            "--result-dir",
            help="write the returned rows to this new folder instead of showing some",
        )
        _add_job_arguments(job_parser, job)
    compact_parser = subparsers.add_parser(
        "compact", help=_compact.__doc__, description=_compact.__doc__
    )
    compact_parser.add_argument(
        "table_dir", help="the folder of a history or of a streaming job's table"
    )
    compact_parser.add_argument(
        "--max-layers",
        type=int,
        default=1,
        help="leave partitions with up to this many updates",
    )
    compact_parser.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        help="the versions that must stay readable",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job. The cluster and its settings come from ``spark-submit`` or Spark's defaults."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("streetflux").setLevel(logging.INFO)
    if (name := options.pop("job")) == "compact":
        return _compact(**options)
    job = jobs[name]
    result_dir = options.pop("result_dir")
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)
