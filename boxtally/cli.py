"""Command-line interface with one subcommand per job and its keyword parameters as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType

from boxtally.jobs import JOBS
from boxtally.session import build_session
from boxtally.sources.chat_model import ChatModel
from boxtally.sources.warehouse import Warehouse


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="boxtally", description="Run a reporting job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder of NAME.parquet tables, or catalog:NAMESPACE"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it, rows are shown"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        if name == "warehouse":
            subparser.add_argument(
                "--namespace", help="catalog namespace for the job's tables"
            )
            subparser.add_argument(
                "--warehouse-root", help="where a new namespace is created"
            )
        elif name == "model":
            subparser.add_argument("--model-url", help="chat-completions endpoint")
            subparser.add_argument(
                "--model-name", help="the model to ask at that endpoint"
            )
            subparser.add_argument(
                "--model-key-variable", help="executors' variable with the key"
            )
        else:
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option, default=default, **_get_argparse_kwargs(type_hints[name])
            )


def _get_argparse_kwargs(type_hint: object) -> dict[str, object]:
    """Return the ``add_argument`` kwargs for a scalar, optional or sequence type hint."""
    if isinstance(type_hint, UnionType):
        return _get_argparse_kwargs(typing.get_args(type_hint)[0])
    if typing.get_origin(type_hint) is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(typing.get_args(type_hint)[0])}
    return {"type": date.fromisoformat if type_hint is date else type_hint}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, exiting with a non-zero status on failure."""
    parser = build_parser()
    args = parser.parse_args(argv)
    arg_values = vars(args)
    if arg_values.get("warehouse_root") and not args.namespace:
        parser.error("--warehouse-root needs --namespace")
    if bool(arg_values.get("model_url")) != bool(arg_values.get("model_name")):
        parser.error("--model-url and --model-name go together")

    job = JOBS[args.job]
    spark = build_session()
    job_kwargs = {
        name: arg_values[name]
        for name in job.__kwdefaults__ or {}
        if name in arg_values
    }
    if arg_values.get("namespace"):
        persistent_root = args.warehouse_root or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if not (persistent_root or spark.catalog.databaseExists(args.namespace)):
            parser.error(
                "a new --namespace needs --warehouse-root, or no later run could find it"
            )
        job_kwargs["warehouse"] = Warehouse(spark, args.namespace, args.warehouse_root)
    if arg_values.get("model_url"):
        job_kwargs["model"] = ChatModel(
            args.model_url, args.model_name, args.model_key_variable
        )
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
