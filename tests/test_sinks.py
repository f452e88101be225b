"""Tests for table sinks and the shared checkpoint directory."""

from datetime import date
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException

from brackish import runtime, schemas
from brackish.operators.columns import SchemaError
from brackish.runtime import create_local_dataframe
from brackish.sinks.batches import BatchTable, create_summing_table
from brackish.sinks.files import write_csv, write_parquet
from brackish.sinks.measurements import MeasurementTable, ResearchTable
from tests import builders
from tests.compare import assert_same_rows, to_sorted_tuples

COUNTS_SCHEMA = schemas.struct(key=schemas.TEXT, amount=schemas.LONG)


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    written_df = write_csv(spark.range(250_000, numPartitions=1), str(tmp_path))
    lines_per_file = [
        file.read_text().splitlines() for file in list_part_files(tmp_path)
    ]
    assert sorted(len(lines) - 1 for lines in lines_per_file) == [
        50_000,
        100_000,
        100_000,
    ]
    assert {lines[0] for lines in lines_per_file} == {"id"}
    assert to_sorted_tuples(written_df.selectExpr("count(*)", "sum(id)")) == [
        (250_000, sum(range(250_000)))
    ]


def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, tmp_path):
    texts = [
        "NADONA ",
        " 08",
        "a,b",
        'say "å"',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        "#",
        "NA",
    ]
    texts += ['\0"', "\ufeffa"]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        inf,
        -inf,
        nan,
        *[None] * 7,
    ]
    schema = schemas.struct(
        text=schemas.TEXT, number=schemas.NUMBER, day=schemas.DATE, last=schemas.TEXT
    )
    rows = [
        (text, number, date(2019, 8, 5), text)
        for text, number in zip(texts, numbers, strict=True)
    ]

    write_csv(create_local_dataframe(spark, rows * 3, schema), str(tmp_path))
    written_df = write_csv(
        create_local_dataframe(spark, [*rows, ("", None, None, None)], schema),
        str(tmp_path),
    )
    assert_same_rows(
        written_df, create_local_dataframe(spark, [*rows, (None,) * 4], schema), rtol=0
    )
    contents = [file.read_text() for file in list_part_files(tmp_path)]
    assert all(content.startswith("text,number,day,last\n") for content in contents)
    assert any("\n,,,\n" in content for content in contents)


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            write(spark.range(1), str(target))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, write):
    path = str(tmp_path / "table")
    published_df = write(spark.range(100), path)
    with pytest.raises(SparkRuntimeException):
        write(
            spark.range(8).selectExpr("IF(id = 7, raise_error('stop'), id) AS id"), path
        )
    assert to_sorted_tuples(published_df) == to_sorted_tuples(spark.range(100))
    assert to_sorted_tuples(write(published_df.where("id = 3"), path)) == [(3,)]


def test_small_year_partition_is_one_file_regardless_of_input_partitioning(
    spark, tmp_path
):
    df = builders.measurements(spark, [{"year": 2020 + i % 2} for i in range(64)])
    MeasurementTable(spark, str(tmp_path)).write(df.repartition(16))
    assert len(list_part_files(tmp_path)) == 2


def test_incremental_compaction_limits_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("brackish.sinks.batches.FAN_IN", 3)
    table = create_summing_table(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for batch_id in [*range(13), 12]:
        table.write(
            create_local_dataframe(
                spark, [("ab"[batch_id % 2], batch_id)], COUNTS_SCHEMA
            ),
            batch_id,
        )
        table.tidy(before=batch_id)
    assert to_sorted_tuples(table.read()) == [("a", 42), ("b", 36)]
    assert to_sorted_tuples(table.read(before=4)) == [("a", 2), ("b", 4)]
    input_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert input_dirs == {"before=9-from-0", "before=12-from-9", "batch=12"}


def test_replace_years_clears_empty_partitions_and_preserves_others(spark, tmp_path):
    table = MeasurementTable(spark, str(tmp_path))
    table.write(
        builders.measurements(
            spark, [{"year": year} for year in (None, 2021, 2022, 2023)]
        )
    )
    original_files = list_part_files(tmp_path / "year=2021")

    updates_df = builders.measurements(
        spark, [{"year": year, "value": 2.0} for year in (2021, 2022)]
    )
    table.replace_years(updates_df, [2022, 2023, 2024])
    assert to_sorted_tuples(table.read(), "year", "value") == [
        (None, 1.0),
        (2021, 1.0),
        (2022, 2.0),
    ]
    assert list_part_files(tmp_path / "year=2021") == original_files

    table.replace_years(updates_df.limit(0), [2022])
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "year") == [
        (None,),
        (2021,),
    ]


def test_full_write_replaces_all_years_despite_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = MeasurementTable(spark, str(tmp_path))
    table.write(builders.measurements(spark, [{"year": 2020}]))
    empty_df = table.write(builders.measurements(spark, []))
    assert (empty_df.count(), empty_df.columns) == (0, schemas.MEASUREMENTS.names)


def test_reloading_source_preserves_other_source_partition(spark, tmp_path):
    table = ResearchTable(spark, str(tmp_path))
    table.load(
        "sheet", builders.measurements(spark, [{"species_en": "Perch", "year": None}])
    )
    original_files = list_part_files(tmp_path / "source=sheet")
    for year in (2018, 2019):
        table.load("service", builders.measurements(spark, [{"year": year}]))
    expected = [("service", 2019, "perch"), ("sheet", None, "perch")]
    assert to_sorted_tuples(table.read(), "source", "year", "species_en") == expected
    assert list_part_files(tmp_path / "source=sheet") == original_files
    with pytest.raises(SchemaError, match="unit is missing"):
        table.load("service", builders.measurements(spark, [{}]).drop("unit"))


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert (table.read().count(), table.next_batch()) == (0, 0)
    for _ in range(2):
        table.write(create_local_dataframe(spark, [("a", 1)], COUNTS_SCHEMA), 0)
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "IF(id = 7, raise_error('stop'), id) AS amount"
    )
    with pytest.raises(SparkRuntimeException):
        table.write(failing_df, 1)
    assert (to_sorted_tuples(table.read()), table.next_batch()) == ([("a", 1)], 1)


def test_write_unseen_deduplicates_against_earlier_batches_only(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.write_unseen(
        create_local_dataframe(spark, [("a", 1), (None, 1)], COUNTS_SCHEMA), ["key"], 0
    )
    second_batch_df = create_local_dataframe(
        spark, [("a", 2), (None, 2), ("b", 2)], COUNTS_SCHEMA
    )
    for _ in range(2):
        assert to_sorted_tuples(table.write_unseen(second_batch_df, ["key"], 1)) == [
            ("b", 2)
        ]


def test_compaction_preserves_results_and_allows_last_batch_replay(spark, tmp_path):
    table = create_summing_table(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    batches = [[("a", 1), ("a", 1), ("b", 5)], [("a", 10), (None, 1)], [(None, 2)]]
    for batch_id, rows in enumerate(batches):
        table.upsert(create_local_dataframe(spark, rows, COUNTS_SCHEMA), batch_id)
    expected = [(None, 3), ("a", 12), ("b", 5)]
    assert to_sorted_tuples(table.read()) == expected

    assert table.compact() == [f"{tmp_path}/batch=0", f"{tmp_path}/batch=1"]
    table.upsert(create_local_dataframe(spark, batches[2], COUNTS_SCHEMA), 2)
    assert to_sorted_tuples(table.read()) == expected
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "before=2",
        "batch=2",
    }
    assert table.compact() == []


def session_stub(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialise_truncates_lineage_using_shared_dir(spark):
    materialised_df = runtime.materialise(spark.range(3), "numbers")
    assert to_sorted_tuples(materialised_df) == [(0,), (1,), (2,)]
    shared_dir = urlsplit(runtime.get_shared_dir(spark)).path
    assert materialised_df.inputFiles() and all(
        shared_dir in file for file in materialised_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_configured_checkpoint_dir_takes_precedence(master):
    session = session_stub(master, {runtime.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert runtime.get_shared_dir(session) == "hdfs:///shared"


def test_local_mode_falls_back_to_single_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_stub("local[2]", {})
    assert runtime.get_shared_dir(session) == runtime.get_shared_dir(session)
    assert runtime.get_shared_dir(session).startswith(tmp_path.as_uri())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(session_stub(master, {}))
