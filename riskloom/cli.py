"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql.streaming import StreamingQuery

from riskloom import plans, streaming
from riskloom.session import build_session

# argparse settings, keyed by the prefix of the job parameter's type annotation.
_ARGUMENT_OPTIONS = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "Sequence": {"nargs": "+"},
    "Grid": {"type": json.loads, "metavar": "JSON"},
    "Mapping": {"type": json.loads, "metavar": "JSON"},
}


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    """Return the jobs that the modules export in ``__all__``, keyed by name."""
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def get_all_jobs() -> dict[str, Callable]:
    """Discover all batch and streaming jobs."""
    return collect_jobs(
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Clinical risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_all_jobs()).items():
        description = inspect.getdoc(job).replace(":func:", "").replace("``", "`")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _, *params = inspect.signature(job).parameters.values()
        for param in params:
            is_required = param.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {json.dumps(param.default)}",
                **next(
                    v
                    for k, v in _ARGUMENT_OPTIONS.items()
                    if param.annotation.startswith(k)
                ),
            )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    result = job(build_session(f"riskloom {job.__name__}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
