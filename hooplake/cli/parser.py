"""Load dated basketball exports into a lakehouse, and run checks, reports and models on them."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from hooplake.cli import commands
from hooplake.errors import Refusal
from hooplake.functions.dates import parse_run_date
from hooplake.functions.keys import KEY_GENERATORS
from hooplake.jobs import all_jobs
from hooplake.plans.entities import ENTITIES
from hooplake.plans.layers import RAW
from hooplake.streaming.runner import AVAILABLE_NOW


def setting(text: str) -> tuple[str, str]:
    """Split ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


# The options that commands choose from. One without a default is required unless a command says otherwise.
OPTIONS = {
    "--run-date": {"help": "the run date, as yyyy-mm-dd"},
    "--first": {"help": "the first run date"},
    "--last": {"help": "the last run date"},
    "--landing": {"help": "the folder that holds <yyyymmdd>/<Name>.csv"},
    "--warehouse": {"help": "the root folder of the tables"},
    "--data": {"help": "the folder of history tables"},
    "--export": {"help": "the file's name without .csv"},
    "--entity": {"choices": [entity.name for entity in ENTITIES]},
    "--table": {"help": "a table, as namespace.name"},
    "--source": {"help": "the table to read, as namespace.name"},
    "--target": {"help": "the table to write"},
    "--key": {"help": "the primary key column"},
    "--query": {"help": "Spark SQL with the placeholders {schema} and {dwh_date}"},
    "--source-namespace": {"default": RAW, "help": "what {schema} stands for"},
    "--key-bits": {
        "default": 32,
        "type": int,
        "choices": list(KEY_GENERATORS),
        "help": "the width of hashed keys",
    },
    "--pipeline": {
        "default": None,
        "type": Path,
        "help": "a TOML file that lists exports and entities",
    },
    "--version": {"default": None, "type": int, "help": "see the versions command"},
    "--interval": {
        "default": None,
        "help": "keep a stream running, with a batch every '1 minute', say",
    },
    "--files-per-batch": {
        "default": AVAILABLE_NOW.files_per_batch,
        "type": int,
        "help": "for a stream's backlog",
    },
    "--format": {"default": "parquet", "help": "the table format of the catalog"},
    "--keep": {
        "default": 7,
        "type": int,
        "help": "how many versions must stay readable",
    },
    "--standard-csv": {
        "default": False,
        "action": "store_true",
        "help": "let quotes span lines",
    },
    "--strict": {
        "default": False,
        "action": "store_true",
        "help": "refuse a merge with ambiguous keys",
    },
    "--resume": {
        "default": False,
        "action": "store_true",
        "help": "skip tables that are up to date",
    },
    "--lenient-casts": {
        "default": False,
        "action": "store_true",
        "help": "let a plain cast give null, not fail",
    },
    "--prefix": {
        "default": "",
        "help": "goes before the namespaces raw, staging and prod, as in 'lake.' or 'test_'",
    },
    "--several-dates": {
        "default": False,
        "action": "store_true",
        "help": "undo a merge of many run dates too",
    },
    "--conf": {
        "default": [],
        "action": "append",
        "type": setting,
        "help": "a Spark setting, as name=value",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="hooplake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(
        action: Callable, *options: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in (*options, *optional, "--conf"):
            required = option in options and "default" not in OPTIONS[option]
            command.add_argument(option, required=required, **OPTIONS[option])
        return command

    whole_run = ("--landing", "--warehouse", "--pipeline", "--standard-csv", "--strict")
    add(commands.run, "--run-date", *whole_run, "--resume")
    add(
        commands.run_catalog,
        "--run-date",
        "--landing",
        "--prefix",
        "--pipeline",
        "--standard-csv",
        "--strict",
    )
    add(commands.backfill, "--first", "--last", *whole_run)
    add(
        commands.raw,
        "--run-date",
        "--export",
        "--landing",
        "--warehouse",
        "--standard-csv",
        optional=["--target"],
    )
    add(
        commands.stage,
        "--run-date",
        "--entity",
        "--warehouse",
        "--key-bits",
        optional=["--source", "--target"],
    )
    by_template = ("--query", "--source-namespace", "--target", "--lenient-casts")
    add(commands.stage_sql, "--run-date", *by_template, optional=["--warehouse"])
    add(
        commands.merge,
        "--run-date",
        "--source",
        "--target",
        "--key",
        "--warehouse",
        "--strict",
    )
    add(
        commands.merge_catalog,
        "--run-date",
        "--source",
        "--target",
        "--key",
        "--format",
        "--warehouse",
    )
    add(commands.archive, "--landing", "--data", "--standard-csv")
    add(commands.snapshot, "--data")
    add(commands.land, "--data", "--landing")

    one_table = ("--table", "--warehouse")
    add(commands.tables, "--warehouse")
    add(commands.versions, *one_table)
    add(commands.show, *one_table, "--version")
    add(commands.changes, *one_table, "--key")
    add(commands.undo, *one_table, "--several-dates")
    add(commands.recover, *one_table, "--key")
    add(commands.tidy, *one_table, "--keep")
    add(commands.publish, *one_table, "--target", "--format")

    add(commands.jobs)
    job = add(
        commands.job,
        "--data",
        "--interval",
        "--files-per-batch",
        optional=["--warehouse", "--target"],
    )
    job.add_argument(
        "name", choices=all_jobs(), metavar="NAME", help="see the jobs command"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it was refused, so that a scheduler sees it fail."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        # Dates are read first, so that a mistyped one does not cost the start of a cluster.
        for name in {"run_date", "first", "last"} & vars(args).keys():
            setattr(args, name, parse_run_date(getattr(args, name)))
        args.action(args)
    except Refusal as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 1
    return 0
