"""Argument parser definitions for the subcommands and their options."""

from __future__ import annotations

import argparse
from datetime import date, datetime

from shelfward.cli import commands
from shelfward.jobs.load import LOAD_MODES
from shelfward.plans.index import get_all_plans
from shelfward.policy import ALERT_TYPES, LENIENT, SEVERITIES, STRICT
from shelfward.sources.tables import SupplyTables


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    catalog = argparse.ArgumentParser(add_help=False)
    catalog.add_argument(
        "--database", default="supply", help="catalog database (default: %(default)s)"
    )

    table = argparse.ArgumentParser(add_help=False)
    table.add_argument("--findings-table", default="findings", metavar="NAME")
    table.add_argument(
        "--allow-long-text",
        action="store_true",
        help="store text over the column widths",
    )
    findings = argparse.ArgumentParser(add_help=False, parents=[catalog, table])

    detectors = argparse.ArgumentParser(add_help=False)
    for name in SupplyTables._fields:
        detectors.add_argument(f"--{name}-table", default=name, metavar="NAME")
    detectors.add_argument(
        "--lenient",
        dest="policy",
        action="store_const",
        const=LENIENT,
        default=STRICT,
        help="treat unreadable quantities and visit dates as missing instead of stopping",
    )

    inputs = argparse.ArgumentParser(add_help=False, parents=[detectors])
    inputs.add_argument(
        "--data",
        metavar="FOLDER",
        help="read Parquet tables from here, not from the catalog",
    )

    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--date-format", metavar="PATTERN", help="also accept dates such as dd/MM/yyyy"
    )
    for column in ("expiry", "visit"):
        pattern_help = f"read {column} dates only by this pattern; may be repeated (default: yyyy-MM-dd)"
        dates.add_argument(
            f"--{column}-pattern",
            action="append",
            default=[],
            metavar="PATTERN",
            help=pattern_help,
        )

    as_of = argparse.ArgumentParser(add_help=False)
    as_of.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="in UTC (default: now)",
    )

    reports = argparse.ArgumentParser(add_help=False)
    reports.add_argument(
        "--reports", required=True, metavar="FOLDER", help="where the JSON reports go"
    )

    jdbc = argparse.ArgumentParser(add_help=False)
    login_vars = " and ".join(commands.LOGIN_VARIABLES.values())
    jdbc.add_argument(
        "--jdbc-url",
        required=True,
        help=f"the login comes from the variables {login_vars}",
    )
    jdbc.add_argument(
        "--connections",
        type=int,
        default=8,
        help="tasks per table (default: %(default)s)",
    )
    split_by_help = "read a table without a number column in parallel, such as visits=hashtext(patient)"
    jdbc.add_argument(
        "--split-by",
        action="append",
        default=[],
        metavar="TABLE=SQL",
        help=split_by_help,
    )

    modes = argparse.ArgumentParser(add_help=False)
    modes.add_argument(
        "--mode", choices=LOAD_MODES, default="replace", help="if a table exists"
    )

    loader = argparse.ArgumentParser(add_help=False, parents=[modes])
    loader.add_argument("folder")
    loader.add_argument(
        "--as-text", action="store_true", help="do not infer column types"
    )
    loader.add_argument(
        "--skip-faulty", action="store_true", help="leave malformed records out"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows as Parquet instead of showing some",
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to show (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="shelfward", description="Monitor clinical trial supplies."
    )
    parser.add_argument(
        "--log-file", metavar="FILE", help="append the log here instead of printing it"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, command: commands.Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add("load", commands.load_command, catalog, loader)
    add("load-into-database", commands.load_into_database_command, jdbc, loader)
    add("setup", commands.setup_command, findings).add_argument(
        "--history", metavar="PARQUET"
    )
    add("run", commands.run_command, inputs, dates, findings, reports, as_of)
    add(
        "run-from-csv",
        commands.run_from_csv_command,
        detectors,
        findings,
        reports,
        as_of,
    ).add_argument("folder")
    add(
        "copy-to-database", commands.copy_to_database_command, catalog, jdbc, modes
    ).add_argument("tables", nargs="+")
    run_in_db = add(
        "run-in-database",
        commands.run_in_database_command,
        detectors,
        dates,
        jdbc,
        table,
        reports,
        as_of,
    )
    run_in_db.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="set too long alerts aside and store the rest",
    )

    daily = add("daily", commands.daily_command, inputs, dates, findings, reports)
    daily.add_argument(
        "--start",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="in UTC (default: now)",
    )
    daily.add_argument(
        "--last-day",
        type=date.fromisoformat,
        metavar="DATE",
        help="(default: never stop)",
    )
    daily.add_argument(
        "--hour", type=int, choices=range(24), default=8, metavar="0-23", help="in UTC"
    )
    daily.add_argument(
        "--minute", type=int, choices=range(60), default=0, metavar="0-59"
    )
    daily.add_argument("--no-wait", action="store_true", help="make future runs now")

    stream = add("stream", commands.stream_command, inputs, findings, as_of)
    stream.add_argument("job", choices=commands.STREAM_NAMES)
    stream.add_argument("incoming", help="folder into which files are delivered")
    stream.add_argument("output", help="folder for this job's checkpoint and tables")
    stream.add_argument("--every", metavar="INTERVAL", help='such as "10 minutes"')
    stream.add_argument("--files-per-batch", type=int, metavar="N")

    search = add("search", commands.search_command, findings, output)
    search.add_argument(
        "--since", type=datetime.fromisoformat, metavar="TIME", help="inclusive"
    )
    search.add_argument(
        "--until", type=datetime.fromisoformat, metavar="TIME", help="exclusive"
    )
    search.add_argument("--alert-type", choices=ALERT_TYPES)
    search.add_argument("--severities", choices=SEVERITIES, nargs="+")
    search.add_argument("--trial")
    search.add_argument("--acknowledged", action=argparse.BooleanOptionalAction)

    add("merge-status", commands.merge_status_command, findings).add_argument("updates")
    add("outbox", commands.outbox_command, findings).add_argument("folder")
    register = add("register", commands.register_command, findings)
    register.add_argument("folder")
    register.add_argument(
        "--since", type=datetime.fromisoformat, metavar="TIME", help="skip earlier runs"
    )
    add("rebuild-reports", commands.rebuild_reports_command, findings, reports)
    add("ask", commands.ask_command, catalog, output).add_argument("sql")

    query = add("query", commands.query_command, output)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {plan.__doc__.splitlines()[0]}"
        for name, plan in get_all_plans().items()
    )
    query.add_argument(
        "name",
        choices=get_all_plans(),
        metavar="PLAN",
        help="one of those listed below",
    )
    query.add_argument("data", help="folder of Parquet tables")
    query.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as as_of=2025-11-13T08:00",
    )
    return parser
