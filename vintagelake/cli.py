"""Update and query a data lake of published economic time series."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vintagelake.datasets import ALL_DATA, DATASETS_BY_NAME, POPULATION
from vintagelake.operators.rules import RuleViolation
from vintagelake.plans import (
    access,
    bronze,
    catalog,
    daily,
    refresh,
    retention,
    sql_forms,
)
from vintagelake.plans.sync import SyncFailed
from vintagelake.queries import all_queries
from vintagelake.session import build_session
from vintagelake.sources.delimited import HeaderPolicy
from vintagelake.sources.web import WebClient
from vintagelake.storage.lake import AUDIT, LAYERS, Lake

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if a strict run fails, so that a scheduler can detect the failure."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (RuleViolation, SyncFailed) as error:
        logger.error("%s", error)
        return 1
    return 0


def _set_up(options: argparse.Namespace) -> None:
    """Create any missing layers, landing folders and state table, and register them in the catalog."""
    catalog.set_up(_open_lake(options), options.prefix)


def _daily(options: argparse.Namespace) -> None:
    """Fetch new data from both sources and refresh all layers."""
    lake = _open_lake(options)
    is_local_mirror = all(
        url.startswith("file:") for url in (*options.directory, *options.population)
    )
    schemes = (*WebClient.schemes, "file") if is_local_mirror else WebClient.schemes
    client = WebClient(
        options.contact, options.connections, options.pause, schemes=schemes
    )
    sources = daily.fetch_sources(
        lake, client, options.directory, options.population, strict=options.strict
    )
    run_options = {
        "skip_unchanged": options.skip_unchanged,
        "readers": options.readers,
        **_get_load_options(options),
    }
    daily.run_daily(lake, sources, **run_options)
    _register(lake, options)


def _refresh(options: argparse.Namespace) -> None:
    """Load newly landed files into bronze and rebuild silver and gold."""
    lake = _open_lake(options)
    refresh.refresh(lake, full=options.full, **_get_load_options(options))
    _register(lake, options)


def _repair(options: argparse.Namespace) -> None:
    """Unblock a failed refresh by removing invalid lines from its files or waiving population rule violations."""
    lake = _open_lake(options)
    dataset = DATASETS_BY_NAME[options.dataset]
    _write_or_show(
        (
            bronze.waive_population_violations(lake)
            if dataset is POPULATION
            else bronze.repair_files(lake, dataset)
        ),
        options,
    )


def _quarantine(options: argparse.Namespace) -> None:
    """Unblock a failed refresh by quarantining the files that block it. They remain in the landing folder."""
    _write_or_show(bronze.quarantine_files(_open_lake(options)), options)


def _list_rejected(options: argparse.Namespace) -> None:
    """List the landed files rejected by the bronze load, with the reasons."""
    list_files = bronze.blocking_files if options.blocking else bronze.rejected_files
    _write_or_show(list_files(_open_lake(options)), options)


def _expire(options: argparse.Namespace) -> None:
    """Rewrite the bronze full-history table, dropping old versions that supply no current observation."""
    lake = _open_lake(options)
    table = lake.bronze(ALL_DATA)
    _write_or_show(
        retention.expire_versions(
            table.read(), table, lake.audit("all_data_retention"), options.recent
        ),
        options,
    )


def _list_unused(options: argparse.Namespace) -> None:
    """Print the data folders that no table references. They can be deleted while no job or reader is running."""
    lake = _open_lake(options)
    for layer in (*LAYERS, AUDIT):
        for table in lake.tables(layer).values():
            for folder in table.unused_folders():
                print(folder)


def _grant(options: argparse.Namespace) -> None:
    """Grant a group read access to the gold layer and print all grants."""
    lake = _open_lake(options)
    access.grant_read(lake, options.group)
    for group, layer in access.list_grants(lake):
        print(
            f"{layer} is granted to {group}; access in the storage: {(lake.root / layer).access_of(group)}"
        )


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the lake's tables, which have names such as gold_best_year."""
    lake = _open_lake(options)
    catalog.create_views(lake, (*LAYERS, AUDIT))
    _write_or_show(lake.spark.sql(options.statement), options)


def _print_table_sql(options: argparse.Namespace) -> None:
    """Print the SQL definition of a bronze, silver or gold table."""
    print(sql_forms.statements()[options.table])


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query against a folder of input tables."""
    _write_or_show(
        all_queries()[options.name](build_session(), options.data_dir), options
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(build_session(), options.lake)


def _get_load_options(options: argparse.Namespace) -> dict:
    return {
        "headers": HeaderPolicy(options.headers),
        "strict": options.strict,
        "merge": options.merge,
    }


def _register(lake: Lake, options: argparse.Namespace) -> None:
    if options.register is not None:
        catalog.register(lake, options.register)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vintagelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    lake_args, load_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_args.add_argument("lake", help="the lake's root folder")
    load_args.add_argument(
        "--strict",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="stop at a failed download or broken rule",
    )
    load_args.add_argument(
        "--headers",
        choices=[mode.value for mode in HeaderPolicy],
        default=HeaderPolicy.EXACT.value,
    )
    load_args.add_argument(
        "--merge",
        action="store_true",
        help="merge new observations instead of recomputing all",
    )
    load_args.add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="name the tables in the catalog",
    )
    output_args.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    output_args.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print otherwise"
    )

    add_command("set-up", _set_up, lake_args).add_argument(
        "--prefix", default="", help="put this before each schema name"
    )
    daily_parser = add_command("daily", _daily, lake_args, load_args)
    daily_parser.add_argument(
        "--directory",
        nargs="+",
        default=[],
        metavar="URL",
        help="directory listings to follow",
    )
    daily_parser.add_argument(
        "--population",
        nargs="+",
        default=[],
        metavar="URL",
        help="population requests to make",
    )
    daily_parser.add_argument(
        "--contact", required=True, help="your address, sent to the servers"
    )
    daily_parser.add_argument(
        "--connections",
        type=int,
        default=WebClient.connections,
        help="downloads at a time",
    )
    daily_parser.add_argument(
        "--pause", type=float, default=WebClient.pause, help="seconds between requests"
    )
    daily_parser.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="save populations only when they differ",
    )
    daily_parser.add_argument(
        "--readers", metavar="GROUP", help="a group that may read gold"
    )
    add_command("refresh", _refresh, lake_args, load_args).add_argument(
        "--full", action="store_true", help="reload all files"
    )
    add_command("repair", _repair, lake_args, output_args).add_argument(
        "dataset", choices=DATASETS_BY_NAME
    )
    add_command("set-aside", _quarantine, lake_args, output_args)
    rejected_parser = add_command("rejected", _list_rejected, lake_args, output_args)
    rejected_parser.add_argument(
        "--blocking",
        action="store_true",
        help="those that hold up a strict load instead",
    )
    expire_parser = add_command("expire", _expire, lake_args, output_args)
    expire_parser.add_argument(
        "--recent",
        type=int,
        default=retention.RECENT_VERSIONS,
        help="versions to keep of any file",
    )
    add_command("unused", _list_unused, lake_args)
    add_command("grant", _grant, lake_args).add_argument("group")
    add_command("sql", _sql, lake_args, output_args).add_argument("statement")
    add_command("statement", _print_table_sql).add_argument(
        "table", choices=sql_forms.statements()
    )
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    add_command("queries", _list_queries)
    return parser
