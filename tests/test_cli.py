"""End-to-end CLI tests, from input files to published tables."""

import pyarrow.parquet as pq
import pytest

from brackish.cli import main
from tests import plain_readers
from tests.compare import assert_same_rows, run_statement, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(data_root):
    return data_root / "sf0.001"


def run(command: str, *flags: str, **options) -> None:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([command, *option_args, *flags])


def build_input_options(data_dir, **extra_tables: str) -> dict:
    tables = {"lookup": "contaminants", "factors": "tissue_factors"} | extra_tables
    return {option: data_dir / f"{table}.parquet" for option, table in tables.items()}


def test_publish_workbooks_writes_measurements_sorted_by_station(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    workbooks = plain_readers.records(data_dir, "workbooks")
    (tmp_path / "inbox").mkdir()
    for workbook in workbooks:
        (tmp_path / f"inbox/{workbook['workbook_id']}.xlsx").write_bytes(
            workbook["file_bytes"]
        )
    template = next(
        wb
        for wb in workbooks
        if plain_readers.get_workbook_status(data_dir, wb["file_bytes"]) == "ok"
    )
    lookup, factors = (
        max(plain_readers.records(data_dir, table), key=lambda file: file["edition"])
        for table in ("lookup_files", "factor_workbooks")
    )
    (tmp_path / "lookup.csv").write_bytes(lookup["file_text"].encode())
    (tmp_path / "factors.xlsx").write_bytes(factors["file_bytes"])

    run(
        "publish-workbooks",
        workbooks=tmp_path / "inbox/*.xlsx",
        headings=tmp_path / f"inbox/{template['workbook_id']}.xlsx",
        lookup=tmp_path / "lookup.csv",
        factors=tmp_path / "factors.xlsx",
        output=tmp_path / "out",
    )
    expected = run_statement(
        "harmonise_wide_sheet",
        data_dir,
        fish_sheet=plain_readers.read_workbooks_as_sheet(data_dir),
        contaminants=plain_readers.newest(plain_readers.read_lookup_editions(data_dir)),
        tissue_factors=plain_readers.newest(
            plain_readers.read_factor_editions(data_dir)
        ),
    )
    published = pq.read_table(tmp_path / "out/measurements")
    assert_same_rows(published, expected)
    assert published["station_name"].to_pylist() == sorted(
        published["station_name"].to_pylist()
    )
    assert pq.read_table(tmp_path / "out/rejected_workbooks").num_rows > 0


def test_rerun_with_different_options_overwrites_output(spark, data, tmp_path):
    options = build_input_options(data, pages="feature_pages") | {"output": tmp_path}
    run("publish-pages", "--csv", **options)
    layout = "species_EN string, year bigint, basin string"
    run("publish-pages", "--csv", species="Abborre", layout=layout, **options)

    published_df = spark.read.parquet(f"{tmp_path}/measurements")
    assert set(to_sorted_tuples(published_df, "species_EN", "basin")) == {
        ("perch", None)
    }
    exported_df = spark.read.csv(f"{tmp_path}/csv", header=True)
    assert (exported_df.columns, exported_df.count()) == (
        ["species_EN", "year", "basin"],
        published_df.count(),
    )


def test_publish_sheet_logs_missing_heading(spark, data, tmp_path, caplog):
    headings_df = spark.read.parquet(f"{data}/sheet_headers.parquet")
    headings_df.replace("HBCD µg/kg vv muskel", "other").write.parquet(
        f"{tmp_path}/headings"
    )
    options = build_input_options(data, sheet="fish_sheet") | {
        "headings": tmp_path / "headings"
    }
    run("publish-sheet", stations="Strömmen", output=tmp_path / "out", **options)
    assert "no heading 'HBCD µg/kg vv muskel'" in caplog.text
    published = pq.read_table(tmp_path / "out/measurements")
    assert set(published["station_name"].to_pylist()) == {"Strömmen"}


def test_backfill_refresh_and_restate_run_on_same_table(spark, data, tmp_path):
    options = build_input_options(data, observations="observations") | {
        "table": tmp_path
    }
    run("backfill-table", first_year=2020, last_year=2021, **options)
    run("refresh", first_year=2022, **options)
    run(
        "restate-table",
        old_lookup=options["lookup"],
        old_factors=options["factors"],
        **options,
    )
    years = run_statement("harmonise_observations", data)["year"].to_pylist()
    assert spark.read.parquet(str(tmp_path)).count() == sum(
        year >= 2020 for year in years
    )


def test_ingestion_commands_write_output_tables(spark, data, tmp_path):
    table_paths = {
        name: data / f"{name}.parquet" for name in ("observations", "workbooks")
    }
    run(
        "merge-downloads",
        observations=table_paths["observations"],
        pages=data / "feature_pages.parquet",
        output=tmp_path,
    )
    run(
        "load-workbooks",
        workbooks=table_paths["workbooks"],
        headings=data / "sheet_headers.parquet",
        output=tmp_path,
    )
    assert (tmp_path / "features/batch=1/_SUCCESS").exists()
    assert len(pq.read_table(tmp_path / "samples")) == len(
        plain_readers.read_workbook_samples(data)
    )


def test_stream_requires_inputs_and_processes_backlog(data, tmp_path):
    options = {"landing": data / "observations.parquet", "output": tmp_path}
    with pytest.raises(SystemExit, match="needs --lookup"):
        run("stream", "weekly-intake", "--once", **options)
    run(
        "stream",
        "weekly-intake",
        "--once",
        lookup=data / "contaminants.parquet",
        **options,
    )
    actual = pq.read_table(tmp_path / "weeks").drop_columns("batch")
    assert_same_rows(actual, run_statement("stream_weekly_intake", data))


def test_lists_and_runs_named_queries(data, tmp_path, capsys):
    run("queries")
    assert "station_coordinates" in capsys.readouterr().out
    run("query", "station_coordinates", data=data, output=tmp_path)
    assert_same_rows(
        pq.read_table(tmp_path), run_statement("station_coordinates", data)
    )
    with pytest.raises(SystemExit):
        run("query", "no_such_query", data=data)
