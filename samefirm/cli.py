"""Command-line interface for listing jobs, running a job and locating snapshot outputs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from samefirm.plans.catalogue import Job, discover_jobs
from samefirm.plans.outputs import register_views, load_saved_results
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.session import build_session
from samefirm.sources.store import DEFAULT_SNAPSHOT, Store
from samefirm.sources.tables import Sources

DEFAULT_JOB = "quarterly_consistency_run"


def _add_policy_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "policy", "What is not given is as the job has it."
    )
    group.add_argument(
        "--home-country", help="the country whose records are preferred as masters"
    )
    group.add_argument(
        "--default-contact-country", help="the country of contacts that state none"
    )
    group.add_argument(
        "--senior-levels", type=lambda text: tuple(text.split(",")), metavar="A,B"
    )
    group.add_argument("--person-source", help="the trusted source of person positions")
    group.add_argument(
        "--ignore-null-domains", action="store_true", help="never void any rule"
    )
    group.add_argument(
        "--strip-blank-codes", action="store_true", help="drop blank industry codes"
    )
    parser.set_defaults(**dict.fromkeys(vars(DEFAULT_POLICY)))


def _parse_table_mapping(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if not name:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form contact=contact_june"
        )
    return table, name


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="the folder that holds the snapshots"
    )
    output_parser.add_argument(
        "--snapshot", default=DEFAULT_SNAPSHOT, help="a label such as 2026Q1"
    )

    parser = argparse.ArgumentParser(prog="samefirm", description=__doc__)
    parser.set_defaults(plain_files=False)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    subparsers.add_parser(
        "outputs", parents=[output_parser], help="print where each output lies"
    )
    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job and save its result"
    )
    run_parser.add_argument(
        "job", nargs="?", default=DEFAULT_JOB, choices=discover_jobs(), metavar="job"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="a folder of <table>.parquet")
    source_group.add_argument(
        "--source-database", help="a catalog database with the source tables"
    )
    run_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_mapping,
        metavar="TABLE=NAME",
        help="a source table that is stored under another name",
    )
    run_parser.add_argument(
        "--further-columns", action="store_true", help="keep all company columns"
    )
    run_parser.add_argument(
        "--plain-files", action="store_true", help="write CSV without any escapes"
    )
    run_parser.add_argument(
        "--database", default="default", help="where a catalog run publishes"
    )
    reuse_group = run_parser.add_mutually_exclusive_group()
    reuse_group.add_argument(
        "--rebuild", action="store_true", help="start a quarterly run afresh"
    )
    reuse_group.add_argument(
        "--reuse", action="store_true", help="build on the snapshot's saved masters"
    )
    run_parser.add_argument(
        "--views-in", metavar="DATABASE", help="expose the saved tables as views"
    )
    _add_policy_arguments(run_parser)
    return parser


def _load_sources(store: Store, args: argparse.Namespace, policy: Policy) -> Sources:
    if args.source:
        sources = Sources.from_folder(store.spark, args.source, **dict(args.table))
    else:
        sources = Sources.from_catalog(
            store.spark, args.source_database, **dict(args.table)
        )
    if args.reuse:
        sources = sources.reusing(load_saved_results(store, policy))
    return sources.with_further_columns() if args.further_columns else sources


def _policy(job: Job, args: argparse.Namespace) -> Policy:
    """Return the job's default policy with command-line overrides applied."""
    policy_param = inspect.signature(job).parameters.get("policy")
    cli_values = {field.name: getattr(args, field.name) for field in fields(Policy)}
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(
        policy_param.default if policy_param else DEFAULT_POLICY, **overrides
    )


def _run_job(store: Store, args: argparse.Namespace) -> None:
    """Run a job with the options it accepts and save the result, unless the job saves it itself."""
    job = discover_jobs()[args.job]
    policy = _policy(job, args)
    available_kwargs = {
        "store": store,
        "output_dir": args.output,
        "snapshot": args.snapshot,
        "rebuild": args.rebuild,
        "database": args.database,
        "plain_files": args.plain_files,
        "policy": policy,
    }
    accepted_params = available_kwargs.keys() & inspect.signature(job).parameters.keys()
    job_kwargs = {name: available_kwargs[name] for name in accepted_params}
    result = job(store.spark, _load_sources(store, args, policy), **job_kwargs)
    if accepted_params.isdisjoint({"store", "output_dir"}):
        store.save(args.job, result)
    if args.views_in:
        register_views(store, args.views_in)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("samefirm").setLevel(logging.INFO)
    try:
        store = Store.open(
            build_session(), args.output, args.snapshot, args.plain_files
        )
        if args.command == "run":
            _run_job(store, args)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 1
    for name in store.names():
        print(f"{name:30} {store.path(name)}")
    return 0
