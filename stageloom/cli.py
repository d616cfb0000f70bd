"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from stageloom import plans
from stageloom.conventions import Conventions
from stageloom.errors import StagingError
from stageloom.runtime import scratch_scope
from stageloom.session import build_session
from stageloom.streaming import jobs as streaming_jobs

logger = logging.getLogger("stageloom")

Job = Callable[..., DataFrame]

# Job parameters exposed as CLI options. Each subcommand gets only the options its job accepts.
_PARAMETERS = {
    "out_dir": {
        "help": "folder for what the job stores; give the same one again to resume or reuse"
    },
    "conventions": {
        "type": Conventions.from_toml,
        "help": "TOML file with naming conventions",
    },
    "proposed": {
        "type": Conventions.from_toml,
        "help": "TOML file with the conventions to try",
    },
    "raw_dirs": {
        "action": "append",
        "nargs": 2,
        "metavar": ("SCHEMA", "FOLDER"),
        "help": "a warehouse schema and the folder of its raw tables; repeat for each schema",
    },
    "namespace": {
        "help": "catalog namespace in which the stored tables appear as views"
    },
    "enforce": {
        "action": "store_true",
        "help": "exit with an error if any check fails",
    },
    "known_before": {
        "type": datetime.fromisoformat,
        "help": "a new map starts from tables created before this",
    },
    "backfill_before": {
        "type": date.fromisoformat,
        "help": "loads before this day are stored first",
    },
    "share": {
        "type": float,
        "help": "share of a column from which a value counts as hot",
    },
    "files_per_batch": {"type": int, "help": "most files in one batch of the stream"},
    "interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
}


def get_available_jobs() -> dict[str, Job]:
    """Return the staging layer's batch and streaming jobs, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return discover_jobs([*map(importlib.import_module, module_names), streaming_jobs])


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the modules' public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_parameters(job: Job) -> set[str]:
    """Return a job's parameter names, including those accepted through ``**options``."""
    hints = get_type_hints(job)
    option_types = get_args(hints.pop("options", None))
    return {
        *hints,
        *(name for option_type in option_types for name in option_type.__annotations__),
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job, show the first result rows, clean up intermediate results, and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options = vars(_build_parser(jobs or get_available_jobs()).parse_args(argv))
        job = options.pop("job")
        num_rows = options.pop("show")
        result_dir = options.pop("result_dir")
        spark = build_session()
        with scratch_scope(spark):
            result_df = job(spark, **options)
            if result_dir:
                result_df.write.parquet(result_dir)
                result_df = spark.read.parquet(result_dir)
            result_df.show(num_rows, truncate=60)
    except StagingError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stageloom", description="Run a staging job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--result-dir", help="new folder to write the whole result to, as Parquet"
        )
        for parameter in sorted(get_job_parameters(job) & _PARAMETERS.keys()):
            flag = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_PARAMETERS[parameter]
            )
    return parser
