"""Command-line interface: ``python -m cohortsmith <job> --source <location> [options]``.

Each public function in the job modules whose first parameters are ``(spark, source)`` becomes a
subcommand. Parameters annotated with a primitive type, or a sequence of one, become its options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cohortsmith.operators.scoring import WEIGHTING_METHODS
from cohortsmith.plans.dashboards import jobs as dashboards
from cohortsmith.plans.dashboards.refresh import MART_JOBS, RefreshError
from cohortsmith.plans.features import jobs as features
from cohortsmith.plans.ingest import jobs as ingest
from cohortsmith.plans.modelling import explanations
from cohortsmith.plans.modelling import jobs as modelling
from cohortsmith.plans.modelling.presets import PRESETS
from cohortsmith.plans.profiling import jobs as profiling
from cohortsmith.plans.quality import jobs as quality
from cohortsmith.plans.segmentation import diagnostics, rescoring, study
from cohortsmith.plans.segmentation import jobs as segmentation
from cohortsmith.session import build_session
from cohortsmith.sources.schemas import SchemaError
from cohortsmith.streaming import incremental
from cohortsmith.streaming import jobs as streaming

JOB_MODULES = (
    ingest,
    quality,
    dashboards,
    features,
    profiling,
    segmentation,
    diagnostics,
    rescoring,
    study,
    modelling,
    explanations,
    streaming,
    incremental,
)

_OPTION_TYPES = {"str": str, "int": int, "float": float}
_ANNOTATION = re.compile(
    r"(?P<many>Sequence\[)?(?P<kind>str|int|float)\]?(?: \| None)?"
)

_OPTION_CHOICES = {"only": MART_JOBS, "preset": PRESETS, "method": WEIGHTING_METHODS}

_OPTION_HELP = {
    "source": "location of the input tables",
    "output": "location for the job's tables, reports and progress",
    "marts": "location of the CSV marts",
    "tables": "location of the serving tables, if not that of the marts",
    "database": "an existing catalog database in which to register the serving tables",
    "only": "refresh just this job",
    "cutoff": "users with no activity before this date or time are new",
    "features": "location of stored feature tables to use instead of building them",
    "k": "number of clusters",
    "ks": "numbers of clusters",
    "groups": "into how many groups t, f and p are cut to measure their variation",
    "weights": "weights of pending votes, purchases and friends",
    "preset": "size of the models",
    "vote_limit": "users with more votes than this are outliers",
    "interval": "keep running, with a batch this often, such as '5 minutes'",
    "seed": "seed of all random choices",
}


def _is_job_function(member: object, module: ModuleType) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if _is_job_function(member, module)
    }


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation == "bool":
            subparser.add_argument(flag, action="store_true")
        elif type_match := _ANNOTATION.fullmatch(parameter.annotation):
            required = parameter.default is parameter.empty
            suffix = (
                ""
                if required or parameter.default is None
                else " (default: %(default)s)"
            )
            subparser.add_argument(
                flag,
                type=_OPTION_TYPES[type_match["kind"]],
                nargs="+" if type_match["many"] else None,
                required=required,
                default=parameter.default,
                choices=_OPTION_CHOICES.get(parameter.name),
                help=_OPTION_HELP.get(parameter.name, "") + suffix,
            )
    subparser.add_argument("--save", help="a new Parquet location for the result")
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cohortsmith")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or print its result."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    save = options.pop("save")
    show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortsmith").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (SchemaError, RefreshError, quality.MalformedDataError) as error:
        raise SystemExit(f"error: {error}") from error
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=60)
