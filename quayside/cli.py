"""Command-line interface for running a manifest on source files, or a job on a deployment's tables."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds import DEFAULT_TEXT_WIDTH
from quayside.operators.manifests.run import run_manifest
from quayside.plans.audit import jobs as audit
from quayside.plans.files import jobs as files
from quayside.plans.landed import jobs as landed
from quayside.plans.loads import jobs as loads
from quayside.plans.manifests import jobs as manifests
from quayside.session import build_session
from quayside.sinks.catalog import CatalogWarehouse
from quayside.sinks.database import Database
from quayside.sinks.target import Warehouse

# Read credentials from the environment to keep them out of shell history and process listings.
_CREDENTIAL_ENV_VARS = {"user": "QUAYSIDE_DB_USER", "password": "QUAYSIDE_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any manifest task failed."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in (manifests, loads, files, landed, audit)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Land delimited files in tables with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a YAML manifest over real files"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("manifest")
    run_parser.add_argument(
        "--out",
        required=True,
        help="folder for catalogs, results, logs and, by default, the tables",
    )
    run_parser.add_argument(
        "--base-dir",
        help="what relative paths start from; by default the manifest's folder",
    )
    run_parser.add_argument(
        "--engine",
        choices=["postgres", "sqlserver", "mysql", "mariadb"],
        help="whose dialect to read",
    )
    run_parser.add_argument(
        "--default-schema", help="a schema that overrides those of the tasks"
    )
    run_parser.add_argument(
        "--text-width",
        type=int,
        default=DEFAULT_TEXT_WIDTH,
        help="width of new columns; 0 for no limit",
    )
    target_group = run_parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--jdbc-url",
        help=f"load into this database; see {', '.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    target_group.add_argument(
        "--catalog", action="store_true", help="load into tables of Spark's catalog"
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job over a folder of tables"
    )
    job_parser.set_defaults(command=_job)
    job_parser.add_argument("name", choices=available_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--out", help="folder for the tables that the job keeps, if it keeps any"
    )
    job_parser.add_argument(
        "--result",
        help="write the result to this new folder as Parquet, rather than show its start",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run(options: argparse.Namespace) -> int:
    spark = build_session()
    totals = run_manifest(
        spark,
        options.manifest,
        options.out,
        _create_warehouse(spark, options),
        db_engine=options.engine,
        default_schema=options.default_schema,
        base_dir=options.base_dir,
        text_width=options.text_width or None,
    ).first()
    print(" ".join(f"{name}={value}" for name, value in totals.asDict().items()))
    return int(totals.failed_tasks > 0)


def _create_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse | None:
    if options.jdbc_url:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(spark, options.jdbc_url, credentials)
    return CatalogWarehouse(spark) if options.catalog else None


def _job(options: argparse.Namespace) -> int:
    job = available_jobs()[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result_df = job(
        build_session(),
        options.data_dir,
        **({"out_dir": options.out} if accepts_out_dir else {}),
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=60)
    return 0


def _list_jobs(options: argparse.Namespace) -> int:
    for name, job in available_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    return 0
