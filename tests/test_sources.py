"""Tests for CSV export ingestion, the run ledger and upsert tables."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortsmith.plans.features.jobs import behaviour_features
from cohortsmith.plans.ingest.jobs import load_csv_exports
from cohortsmith.runtime import create_small_dataframe
from cohortsmith.sources import schemas
from cohortsmith.sources.csv_files import read_csv, write_csv
from cohortsmith.sources.ledger import RunLedger
from cohortsmith.sources.schemas import SchemaError, conform_to_schema
from cohortsmith.sources.tables import load_table, load_tables
from cohortsmith.sources.upserts import UpsertTable
from tests.support import assert_same_rows, at, to_sorted_tuples


def write_csv_file(directory, text, name="table.csv"):
    Path(directory, name).write_bytes(text.encode())
    return str(Path(directory, name))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic free-text edge cases.
    texts = [
        "#1",
        " a ",
        " ",
        '"',
        '""',
        'a,"b"',
        "a\\",
        '\\"',
        "NULL",
        "\\N",
        "long " * 40_000,
    ]
    texts += ["a\nb", "\n", "a\r\nb", "a\rb", "\r", "\t", "a\x00b", None]
    texts += [
        "그만 😴",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{ZERO WIDTH NO-BREAK SPACE}a",
    ]
    schema = "text string, id bigint, time timestamp_ntz"
    rows = [
        (text, 2**62 + n, at("2024-03-10 02:30:00.000001"))
        for n, text in enumerate(texts)
    ]
    df = create_small_dataframe(spark, [*rows, (None, None, None)], schema)
    for num_partitions in (1, 40):
        export_path = str(tmp_path / f"export{num_partitions}")
        write_csv(df.repartition(num_partitions), export_path)
        assert_same_rows(read_csv(spark, export_path, schema), df)


def test_columns_resolve_by_name_and_extra_columns_remain_strings(spark, tmp_path):
    lines = [
        "extra,Created_At,ID",
        "007,2023-05-01,1",
        '"",2023-05-01 10:00:00.5,2',
        "",
    ]
    path = write_csv_file(tmp_path, "\r\n".join(lines))
    df = read_csv(spark, path, "id bigint, created_at timestamp_ntz")
    assert df.columns == ["id", "created_at", "extra"]
    assert to_sorted_tuples(df) == [
        (1, at("2023-05-01"), "007"),
        (2, at("2023-05-01 10:00:00.5"), None),
    ]


def test_types_are_inferred_without_schema(spark, tmp_path):
    df = read_csv(
        spark,
        write_csv_file(tmp_path, "a,b,c,d\n3000000001,0.5,2024-03-10 02:30:00,x\n"),
    )
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
    ]
    assert to_sorted_tuples(df) == [(3000000001, 0.5, at("2024-03-10 02:30"), "x")]


def test_csv_without_string_columns_is_read_in_parallel(spark, tmp_path):
    path = write_csv_file(tmp_path, "a,b\n" + "1234567890123,1234567890123\n" * 500_000)
    df = read_csv(spark, path, "a bigint, b bigint")
    assert df.rdd.getNumPartitions() > 1
    assert df.agg(F.count("a")).first()[0] == 500_000


def test_csv_with_string_columns_is_read_in_parallel(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "a,b\n" + '1234567890123,"heart.777, ""gift"""\n' * 400_000
    )
    df = read_csv(spark, path, "a bigint, b string")
    assert df.rdd.getNumPartitions() > 1
    assert to_sorted_tuples(df.groupBy("b").count()) == [('heart.777, "gift"', 400_000)]


@pytest.mark.parametrize("row_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_across_input_splits(spark, tmp_path, row_end):
    texts = [
        "a\r\nb",
        "plain",
        "a\nb",
        '"\n"',
        "1,x\n" * 90,
        "\n\n",
        "end\r",
        "\r\n",
    ] * 3
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = ["id,text", *(f"{row_id},{text}" for row_id, text in enumerate(quoted)), ""]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        df = read_csv(
            spark,
            write_csv_file(tmp_path, row_end.join(lines)),
            "id bigint, text string",
        )
        assert sorted(to_sorted_tuples(df)) == list(enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "rows, problem",
    [
        ('1,"a\n2,b', "never closed"),
        ('1,5" disk\n2,3" disk', "properly quoted"),
        ('1,"a\nb",c', "MALFORMED_RECORD"),
    ],
)
def test_read_fails_on_malformed_quoting(spark, tmp_path, rows, problem):
    with pytest.raises((SchemaError, PySparkException, Py4JJavaError), match=problem):
        read_csv(
            spark, write_csv_file(tmp_path, f"id,text\n{rows}\n"), "id bigint"
        ).collect()


def test_failed_reload_preserves_previous_table(spark, tmp_path):
    def load_points(user_id):
        lines = f"id,user_id,delta_point,created_at\n1,{user_id},5,2023-05-01\n"
        write_csv_file(tmp_path, lines, f"{schemas.POINTS}.csv")
        load_csv_exports(
            spark, str(tmp_path), str(tmp_path / "typed"), [schemas.POINTS]
        )

    load_points("6")
    load_points("7")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_points("x")
    stored_df = spark.read.parquet(
        str(tmp_path / "typed" / f"{schemas.POINTS}.parquet")
    )
    assert to_sorted_tuples(stored_df) == [(1, 7, 5, at("2023-05-01"))]
    (backup_path,) = (
        tmp_path / "typed" / "_earlier" / f"{schemas.POINTS}.parquet"
    ).iterdir()
    assert spark.read.parquet(str(backup_path)).first().user_id == 6
    assert not list((tmp_path / "typed" / "_drafts").iterdir())


def test_schema_error_names_missing_tables_and_columns(spark, tmp_path):
    write_csv_file(tmp_path, "id,user_id\n1,2\n", f"{schemas.POINTS}.csv")
    with pytest.raises(
        SchemaError, match="lacks required columns: delta_point, created_at"
    ):
        load_table(spark, str(tmp_path), schemas.POINTS)
    with pytest.raises(SchemaError, match=f"{schemas.USERS} is missing"):
        load_table(spark, str(tmp_path), schemas.USERS)


@pytest.mark.parametrize(
    "row",
    ["1.5,2023-05-01", "x,2023-05-01", "1,2023-06-31", "1,2023", "1,2023-05-01 1"],
)
def test_read_fails_on_unparseable_value(spark, tmp_path, row):
    path = write_csv_file(tmp_path, f"id,time\n{row}\n")
    df = read_csv(spark, path, "id bigint, time timestamp_ntz")
    with pytest.raises(PySparkException, match="Expected .* in column"):
        df.collect()


def test_read_fails_on_row_with_too_many_fields(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, "id,text\n1,a,b\n"), "id bigint")
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        df.collect()


def test_conform_to_schema_serialises_array_columns(spark):
    df = create_small_dataframe(spark, [(["2023-05-01"],)], "days array<string>")
    assert to_sorted_tuples(conform_to_schema(df, "days string", "attendance")) == [
        ('["2023-05-01"]',)
    ]


def test_loaded_exports_match_originals_and_feed_downstream_jobs(spark, odd, tmp_path):
    exports_dir = str(tmp_path / "exports")
    typed_dir = str(tmp_path / "typed")
    originals = load_tables(spark, odd, schemas.RAW_TABLES)
    for name, df in originals.items():
        write_csv(df, f"{exports_dir}/{name}.csv")
    load_csv_exports(spark, exports_dir, typed_dir)
    totals_df = load_csv_exports(spark, exports_dir, typed_dir)
    for name, df in load_tables(spark, typed_dir, schemas.RAW_TABLES).items():
        assert_same_rows(df, originals[name].replace("", None))
    assert (schemas.QUESTION_REPORTS, "reason", 2, 2, 8, None) in to_sorted_tuples(
        totals_df
    )
    assert_same_rows(
        behaviour_features(spark, exports_dir), behaviour_features(spark, typed_dir)
    )


def test_header_only_export_loads_as_empty_table(spark, tmp_path):
    write_csv_file(
        tmp_path, "id,user_id,attendance_date_list\n", f"{schemas.ATTENDANCE}.csv"
    )
    totals_df = load_csv_exports(spark, str(tmp_path), names=[schemas.ATTENDANCE])
    assert [row[2:5] for row in to_sorted_tuples(totals_df)] == [
        (0, 0, 0),
        (0, 0, None),
        (0, 0, None),
    ]


def test_ledger_resumes_only_latest_incomplete_run_with_same_settings(spark, tmp_path):
    def open_ledger(seed):
        return RunLedger(spark, str(tmp_path), seed=seed)

    open_ledger(1).record("step")
    assert open_ledger(1).has("step")
    assert not open_ledger(2).has("step")
    assert not open_ledger(1).has("step")
    open_ledger(1).record("step")
    open_ledger(1).close()
    assert not open_ledger(1).has("step")


class TestUpsertTable:
    SCHEMA = "key int, amount bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        location = str(tmp_path / "table")
        return UpsertTable(
            spark, location, self.SCHEMA, ("key",), "amount != 0", snapshot_every=3
        )

    def test_add_is_idempotent_across_replays_and_snapshots(self, spark, table):
        assert to_sorted_tuples(table.read()) == []
        for version in [0, 0, 1, 2, 3, 3, 4]:
            table.add(
                create_small_dataframe(spark, [(None, 1), (version, 10)], self.SCHEMA),
                version,
            )
        assert dict(to_sorted_tuples(table.read())) == {None: 5} | dict.fromkeys(
            range(5), 10
        )
        assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
            "version=3",
            "version=4",
        }

    def test_batch_reads_and_compacts_only_affected_buckets(self, spark, tmp_path):
        table = UpsertTable(
            spark, str(tmp_path), self.SCHEMA, ("key",), "true", 2, buckets=8
        )
        table.upsert(
            create_small_dataframe(
                spark, [(key, 1) for key in range(100)], self.SCHEMA
            ),
            0,
        )
        batch_df = create_small_dataframe(spark, [(7, 1)], self.SCHEMA)
        for version in (1, 2):
            table.add(batch_df, version)
        written_buckets = {
            bucket_dir.name for bucket_dir in tmp_path.glob("version=[12]/bucket=*")
        }
        scanned_partitions = {
            Path(file).parts[-3:-1] for file in table.lookup(batch_df, 3).inputFiles()
        }
        assert len(written_buckets) == 1 and scanned_partitions == {
            ("version=2", *written_buckets)
        }
        assert dict(to_sorted_tuples(table.read())) == dict.fromkeys(range(100), 1) | {
            7: 3
        }

    def test_tombstoned_keys_are_hidden_and_can_be_reinserted(self, spark, table):
        for version, (delta, expected) in enumerate(
            [(2, [(1, 2)]), (-2, []), (5, [(1, 5)])]
        ):
            table.add(create_small_dataframe(spark, [(1, delta)], self.SCHEMA), version)
            assert to_sorted_tuples(table.read()) == expected

    def test_uncommitted_version_is_ignored_then_overwritten(self, spark, table):
        table.upsert(create_small_dataframe(spark, [(1, 1)], self.SCHEMA), 0)
        create_small_dataframe(spark, [(2, 2)], self.SCHEMA).write.parquet(
            f"{table.location}/version=1"
        )
        assert to_sorted_tuples(table.read()) == [(1, 1)]
        table.upsert(
            create_small_dataframe(spark, [(1, 3)], self.SCHEMA), table.next_version()
        )
        assert to_sorted_tuples(table.read()) == [(1, 3)]
