"""Harmonise laboratory results on contaminants in coastal fish."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from brackish import catalogue, schemas
from brackish.archive import Archive
from brackish.jobs import publishing
from brackish.jobs.backfill import backfill
from brackish.jobs.feature_store import FeatureStore
from brackish.jobs.releases import publish_update
from brackish.jobs.revisions import Edition, refresh_years, restate
from brackish.jobs.workbook_loading import WorkbookLoader
from brackish.models.predictions import classify_impacted, impute_fat
from brackish.quality.losses import find_dropped_observations, write_quarantine
from brackish.runtime import build_session
from brackish.settings import Conventions, Scope, SheetScope
from brackish.sinks.files import write_csv, write_parquet
from brackish.sinks.measurements import MeasurementTable
from brackish.sources.editions import read_lookup, read_tissue_factors
from brackish.sources.pages import assemble_downloads, read_pages
from brackish.sources.service import HttpService, Paging, download_features
from brackish.sources.tables import read_table
from brackish.sources.workbooks import read_layout, read_workbooks
from brackish.streaming.base import StreamJob, read_stream
from brackish.streaming.deliveries import FeatureSightings, WorkbookReadings
from brackish.streaming.measurements import PublishedMeasurements, StationCoordinates
from brackish.streaming.results import CurrentResults, LipidNormalisation, WeeklyIntake

Arguments = argparse.Namespace

_DEFAULT_HELP = "default: %(default)s"
_PATH_HELP = {
    "base-url": "root of the feature service, above /collections",
    "observations": "Parquet table of raw observations, such as a download's snapshot",
    "pages": "Parquet table of service responses, or a pattern like 'downloads/*/*.json'",
    "sheet": "Parquet table of a wide sheet",
    "workbooks": "Parquet table of workbooks, or a pattern like 'inbox/*.xlsx'",
    "headings": "Parquet table of the expected headings, or a workbook that has them",
    "lookup": "contaminant lookup: a CSV file, or a Parquet table of it or of its editions",
    "factors": "tissue factors: a workbook, or a Parquet table of them or of their editions",
    "old-lookup": "the lookup that the table was published with",
    "old-factors": "the tissue factors that the table was published with",
    "data": "folder that holds the input tables as <name>.parquet",
    "table": "the published measurement table",
    "landing": "folder in which new Parquet files arrive",
    "output": "folder to write to",
}

# Each streaming job, followed by the fixed inputs that it is created with.
_STREAM_JOBS = {
    "measurements": (PublishedMeasurements, "lookup", "factors"),
    "stations": (StationCoordinates,),
    "current-results": (CurrentResults,),
    "weekly-intake": (WeeklyIntake, "lookup"),
    "lipid-results": (LipidNormalisation, "lookup"),
    "sightings": (FeatureSightings,),
    "workbook-readings": (WorkbookReadings, "headings"),
}


def download(spark: SparkSession, given: Arguments) -> None:
    """Download all features in scope from the service, or resume a stopped download."""
    service = _build_settings(HttpService, given)
    paging = _build_settings(Paging, given)
    download_features(
        spark, service, given.output, _build_settings(Scope, given), paging
    )


def publish_observations(spark: SparkSession, given: Arguments) -> None:
    """Publish raw observations as a measurement table."""
    publishing.publish_observations(
        spark, observations=given.observations, **_long_format_options(given)
    )


def publish_pages(spark: SparkSession, given: Arguments) -> None:
    """Publish the complete downloads among stored service responses."""
    publishing.publish_feature_pages(
        spark, pages=given.pages, **_long_format_options(given)
    )


def publish_sheet(spark: SparkSession, given: Arguments) -> None:
    """Publish a stored wide sheet."""
    publishing.publish_sheet(spark, sheet=given.sheet, **_wide_format_options(given))


def publish_workbooks(spark: SparkSession, given: Arguments) -> None:
    """Publish delivered wide workbooks."""
    publishing.publish_workbooks(
        spark, workbooks=given.workbooks, **_wide_format_options(given)
    )


def refresh(spark: SparkSession, given: Arguments) -> None:
    """Replace the years in scope in a published table, and keep the others."""
    refresh_years(
        edition=_load_reference_data(spark, given.lookup, given.factors),
        **_maintenance_options(spark, given),
    )


def restate_table(spark: SparkSession, given: Arguments) -> None:
    """Move a published table to a new edition of the lookup and the tissue factors."""
    old = _load_reference_data(spark, given.old_lookup, given.old_factors)
    new = _load_reference_data(spark, given.lookup, given.factors)
    for change in restate(
        old=old, new=new, **_maintenance_options(spark, given)
    ).toLocalIterator():
        print(*change, sep="\t")


def backfill_table(spark: SparkSession, given: Arguments) -> None:
    """Publish a new table year by year, or finish a backfill that has stopped."""
    backfill(
        edition=_load_reference_data(spark, given.lookup, given.factors),
        **_maintenance_options(spark, given),
    )


def merge_downloads(spark: SparkSession, given: Arguments) -> None:
    """Merge downloads into a feature store, which is first started from the observations."""
    store = FeatureStore(spark, given.output)
    if not store.exists():
        store.initialise(read_table(spark, given.observations, schemas.OBSERVATIONS))
    pages = read_pages(spark, given.pages)
    store.merge(assemble_downloads(pages, report=f"{given.output}/failed_downloads"))


def load_workbooks(spark: SparkSession, given: Arguments) -> None:
    """Append the samples of workbooks that have not been handled before to a sample table."""
    layout = read_layout(spark, given.headings, given.sheet_name)
    loader = WorkbookLoader(spark, given.output, layout, given.sheet_name)
    loader.load(read_workbooks(spark, given.workbooks))


def load_sheet(spark: SparkSession, given: Arguments) -> None:
    """Load a sheet of any layout from all workbooks into one table, matching columns by heading."""
    publishing.load_named_sheet(
        spark,
        workbooks=given.workbooks,
        sheet_name=given.sheet_name,
        output=given.output,
    )


def release(spark: SparkSession, given: Arguments) -> None:
    """Merge new downloads and publish a numbered release, with the list of what has changed."""
    publish_update(
        given.output,
        read_table(spark, given.observations, schemas.OBSERVATIONS),
        assemble_downloads(
            read_pages(spark, given.pages), f"{given.output}/failed_downloads"
        ),
        _load_reference_data(spark, given.lookup, given.factors),
        _build_settings(Scope, given),
        _build_settings(Conventions, given),
    )


def quarantine(spark: SparkSession, given: Arguments) -> None:
    """Store the observations that are not published, with their reasons and a count of each."""
    dropped = find_dropped_observations(
        read_table(spark, given.observations, schemas.FEATURES),
        read_lookup(spark, given.lookup),
        read_tissue_factors(spark, given.factors),
        _build_settings(Scope, given),
    )
    write_quarantine(dropped, given.output)


def predict(spark: SparkSession, given: Arguments) -> None:
    """Store every sample's predicted fat and impact score, each with its held-out quality."""
    archive = Archive(spark, given.data)
    impute_fat(archive.results).write(f"{given.output}/fat")
    classify_impacted(archive.measurements()).write(f"{given.output}/impact")


def stream(spark: SparkSession, given: Arguments) -> None:
    """Run a streaming job on the Parquet files that land in a folder, from its checkpoint on."""
    job = _build_stream_job(spark, given)
    arrivals = read_stream(spark, given.landing, job.input_schema)
    if given.once:
        job.catch_up(arrivals)
    else:
        job.start(arrivals).awaitTermination()


def query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query, and show its first rows or write all of them."""
    rows = catalogue.queries()[given.name](spark, given.data)
    if given.output is None:
        rows.show()
    elif given.csv:
        write_csv(rows, given.output)
    else:
        write_parquet(rows, given.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. Each is named after the function that runs it."""
    parser = argparse.ArgumentParser(prog="brackish", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, paths: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for path in paths.split():
            command.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        for add_options in option_groups:
            add_options(command)
        command.set_defaults(run=run)
        return command

    long_plan = (_add_scope, _add_layout, _add_conventions)
    wide_plan = (_add_sheet_name, _add_stations, _add_layout)
    add(download, "base-url output", _add_scope, _add_service)
    add(
        publish_observations, "observations lookup factors output", *long_plan, _add_csv
    )
    add(
        publish_pages, "pages lookup factors output", *long_plan, _add_csv
    ).set_defaults(csv=True)
    add(publish_sheet, "sheet headings lookup factors output", *wide_plan)
    add(publish_workbooks, "workbooks headings lookup factors output", *wide_plan)
    add(refresh, "table observations lookup factors", *long_plan)
    add(
        restate_table,
        "table observations old-lookup old-factors lookup factors",
        *long_plan,
    )
    add(backfill_table, "table observations lookup factors", *long_plan)
    add(merge_downloads, "observations pages output")
    add(load_workbooks, "workbooks headings output", _add_sheet_name)
    add(load_sheet, "workbooks output", _add_sheet_name)
    add(
        release,
        "observations pages lookup factors output",
        _add_scope,
        _add_conventions,
    )
    add(quarantine, "observations lookup factors output", _add_scope)
    add(predict, "data output")
    add(stream, "landing output", _add_stream_job)
    add(query, "data", _add_query, _add_csv)
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    given = build_parser().parse_args(arguments)
    if given.run is None:
        _list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("brackish").setLevel(logging.INFO)
    given.run(build_session(), given)


def _add_scope(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--species", nargs="+", default=Scope.species, help=_DEFAULT_HELP
    )
    command.add_argument("--habitat", default=Scope.habitat, help=_DEFAULT_HELP)
    command.add_argument("--medium", default=Scope.medium, help=_DEFAULT_HELP)
    command.add_argument(
        "--first-year", type=int, default=Scope.first_year, help=_DEFAULT_HELP
    )
    command.add_argument(
        "--last-year", type=int, default=Scope.last_year, help=_DEFAULT_HELP
    )


def _add_service(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--collection", default=HttpService.collection, help=_DEFAULT_HELP
    )
    command.add_argument(
        "--connections", type=int, default=Paging.connections, help=_DEFAULT_HELP
    )


def _add_sheet_name(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--sheet-name", default=SheetScope.sheet_name, help=_DEFAULT_HELP
    )


def _add_stations(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--stations", nargs="+", default=SheetScope.stations, help=_DEFAULT_HELP
    )


def _add_layout(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--layout", help="target columns, such as 'year int, value double'"
    )


def _add_conventions(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--fix-early-july", action="store_true", help="July 1 to 9 are spring"
    )
    command.add_argument(
        "--keep-null-keys-apart",
        dest="match_null_keys",
        action="store_false",
        help="results without a sample id or station name share no fractions or position",
    )


def _add_csv(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--csv", action=argparse.BooleanOptionalAction, help="write CSV"
    )


def _add_stream_job(command: argparse.ArgumentParser) -> None:
    command.add_argument("job", choices=_STREAM_JOBS)
    for path in ("lookup", "factors", "headings"):
        command.add_argument(f"--{path}", help=_PATH_HELP[path])
    command.add_argument(
        "--once", action="store_true", help="stop when all files are processed"
    )


def _add_query(command: argparse.ArgumentParser) -> None:
    command.add_argument("name", type=_query_name)
    command.add_argument("--output", help=_PATH_HELP["output"])


def _list_queries() -> None:
    for package in catalogue.PACKAGES:
        print(f"{package}:")
        for name, function in catalogue.queries(package).items():
            print(f"  {name:<36}{function.__doc__}")


def _query_name(name: str) -> str:
    if name not in catalogue.queries():
        raise argparse.ArgumentTypeError(
            f"no query is called {name}; the command 'queries' lists them"
        )
    return name


def _build_settings[T](kind: type[T], given: Arguments) -> T:
    """Fill a settings class from the arguments that are named like its fields."""
    named = {
        field.name: getattr(given, field.name)
        for field in fields(kind)
        if field.name in given
    }
    return kind(
        **{name: tuple(v) if isinstance(v, list) else v for name, v in named.items()}
    )


def _parse_target_schema(given: Arguments) -> StructType:
    return StructType.fromDDL(given.layout) if given.layout else schemas.MEASUREMENTS


def _load_reference_data(spark: SparkSession, lookup: str, factors: str) -> Edition:
    return Edition(read_lookup(spark, lookup), read_tissue_factors(spark, factors))


def _build_stream_job(spark: SparkSession, given: Arguments) -> StreamJob:
    kind, *needed = _STREAM_JOBS[given.job]
    if missing := [f"--{name}" for name in needed if getattr(given, name) is None]:
        raise SystemExit(f"the job {given.job} needs {' and '.join(missing)}")
    readers = {
        "lookup": read_lookup,
        "factors": read_tissue_factors,
        "headings": partial(read_layout, sheet_name=SheetScope.sheet_name),
    }
    inputs = [readers[name](spark, getattr(given, name)) for name in needed]
    return kind(spark, given.output, *inputs)


def _publishing_options(given: Arguments) -> dict:
    paths = {name: getattr(given, name) for name in ("lookup", "factors", "output")}
    return paths | {"layout": _parse_target_schema(given)}


def _long_format_options(given: Arguments) -> dict:
    own = {
        "scope": _build_settings(Scope, given),
        "conventions": _build_settings(Conventions, given),
    }
    return _publishing_options(given) | own | {"csv": given.csv}


def _wide_format_options(given: Arguments) -> dict:
    own = {"scope": _build_settings(SheetScope, given), "headings": given.headings}
    return _publishing_options(given) | own


def _maintenance_options(spark: SparkSession, given: Arguments) -> dict:
    return {
        "table": MeasurementTable(spark, given.table, _parse_target_schema(given)),
        "observations": read_table(spark, given.observations, schemas.FEATURES),
        "scope": _build_settings(Scope, given),
        "conventions": _build_settings(Conventions, given),
    }
