"""Run the warehouse's jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import SEED
from tillhouse.domain import ENTITIES
from tillhouse.plans import (
    audit,
    compaction,
    dashboard,
    erasure,
    generation,
    refresh,
    rollback,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.deliveries import validate_landing
from tillhouse.registry import discover_queries
from tillhouse.session import get_session
from tillhouse.sources.file_stream import BatchSize
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.namespaces import Namespace
from tillhouse.synthetic.identities import invented_catalog
from tillhouse.synthetic.shop import ORDER_DAYS

_LAYERS = ("bronze", "silver", "gold")


def _build_namespace(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> Namespace:
    return Namespace(spark, name, f"{options.root}/{name}" if options.root else None)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        *(
            _build_namespace(spark, options, getattr(options, layer))
            for layer in _LAYERS
        )
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the landing folders with a synthetic dataset."""
    catalog = (
        spark.read.parquet(options.catalog)
        if options.catalog
        else invented_catalog(spark, options.seed)
    )
    staging = _build_namespace(spark, options, options.staging)
    landing = LandingZone(spark, options.landing)
    order_kwargs = {
        "order_count": options.orders,
        "end": options.end,
        "days": options.days,
    }
    generation.generate_dataset(
        staging, landing, catalog, options.customers, options.seed, **order_kwargs
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the records, malformed lines and orphans in the landing folders."""
    landing = LandingZone(spark, options.landing)
    return validate_landing({entity: landing.read_lines(entity) for entity in ENTITIES})


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Process newly landed files through the bronze, silver and gold layers."""
    warehouse = _build_warehouse(spark, options)
    refresh.refresh(
        LandingZone(spark, options.landing),
        warehouse,
        batch_size=BatchSize(max_bytes=options.batch_bytes),
    )
    return warehouse.control_totals()


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy new bronze records rejected during cleaning to the quarantine tables."""
    warehouse = _build_warehouse(spark, options)
    streams = {
        entity: warehouse.bronze.records(entity).read_stream() for entity in ENTITIES
    }
    refresh.quarantine_rejects(warehouse.silver, streams)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the nine dashboard datasets in the gold namespace."""
    return dashboard.dataset_totals(
        dashboard.refresh_dashboard(_build_warehouse(spark, options).gold, options.date)
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact small files in the warehouse tables."""
    return compaction.compact_warehouse(_build_warehouse(spark, options))


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare each silver and gold table with a recomputation from its inputs."""
    return audit.audit_warehouse(_build_warehouse(spark, options))


def _rollback(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Roll back the ingest runs in a time range across all layers, keeping later runs."""
    outcomes = rollback.roll_back_runs(
        _build_warehouse(spark, options), options.start, options.end
    )
    return outcomes.groupBy("entity", "outcome").count().orderBy("entity", "outcome")


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the names and email addresses of inactive customers; fail if replaced folders still need deleting."""
    if stale_paths := erasure.erase_inactive_customers(
        _build_warehouse(spark, options), options.cutoff
    ):
        raise SystemExit(
            "\n".join(
                [
                    "The tables are erased. To finish, delete the folders that were replaced:",
                    *stale_paths,
                ]
            )
        )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a built-in query on an extract."""
    result = discover_queries()[options.name](spark, options.extract)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return None


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(UTC).date()
    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of JSON files per entity",
    )
    root_parser = argparse.ArgumentParser(add_help=False)
    root_parser.add_argument(
        "--root",
        help="folder that holds the namespaces; by default the catalog decides",
    )
    layers_parser = argparse.ArgumentParser(add_help=False, parents=[root_parser])
    for layer in _LAYERS:
        layers_parser.add_argument(
            f"--{layer}", default=layer, help=f"name of the {layer} namespace"
        )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    generate_parser = add_command("generate", _generate, landing_parser, root_parser)
    generate_parser.add_argument(
        "--customers", type=int, default=10_000, help="how many customers"
    )
    generate_parser.add_argument(
        "--orders", type=int, help="how many orders; by default five per customer"
    )
    generate_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=today,
        help="the day after the last orders; by default today",
    )
    generate_parser.add_argument(
        "--days", type=int, default=ORDER_DAYS, help="how many days the orders span"
    )
    generate_parser.add_argument(
        "--seed", type=int, default=SEED, help="the same seed gives the same shop"
    )
    generate_parser.add_argument(
        "--catalog",
        help="Parquet table of product_name and list_price; by default invented",
    )
    generate_parser.add_argument(
        "--staging", default="raw", help="name of the namespace for the staging tables"
    )
    add_command("validate", _validate, landing_parser)
    add_command("refresh", _refresh, landing_parser, layers_parser).add_argument(
        "--batch-bytes",
        type=int,
        help="input per micro-batch; by default all that is new",
    )
    add_command("quarantine", _quarantine, layers_parser)
    add_command("dashboard", _dashboard, layers_parser).add_argument(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="report date; by default today",
    )
    add_command("compact", _compact, layers_parser)
    add_command("audit", _audit, layers_parser)
    rollback_parser = add_command("rollback", _rollback, layers_parser)
    rollback_parser.add_argument(
        "--start",
        type=_parse_timestamp,
        required=True,
        help="first ingest time to withdraw, in UTC",
    )
    rollback_parser.add_argument(
        "--end",
        type=_parse_timestamp,
        required=True,
        help="first ingest time after it to keep, in UTC",
    )
    add_command("erase", _erase, layers_parser).add_argument(
        "--cutoff",
        type=_parse_timestamp,
        required=True,
        help="customers without a record since this time, in UTC, are inactive",
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--extract", required=True, help="folder of Parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and show its summary, if any."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    summary = options.run(get_session(), options)
    if summary is not None:
        summary.show(truncate=False)
