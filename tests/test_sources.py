"""Tests for input readers and atomic table writes."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from shelfcast.plans.ingest import ingest_files
from shelfcast.queries import uploads
from shelfcast.schemas import MODEL_INPUT, RAW_SALES, SCENARIOS, VENDOR_INFO
from shelfcast.session import new_run_folder, scoped_settings, get_shared_folder
from shelfcast.sources.csv_files import SchemaError, read_csv_header
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import KeyedTable, build_merge_changes
from shelfcast.sources.outputs import publish, read_published, read_publish_metadata
from shelfcast.sources.tables import load, read_date_range, read_table
from tests.odd_tables import VALID_LEGACY_LINE, VALID_LINE, make_extract_line
from tests.support import assert_same_rows, day, make_df, make_series_rows, write_table

SCENARIO_HEADER = "sale_date,note,scenario_id,store_id,product_id,sale_lw,inv_eod"


@pytest.fixture
def csv_file(tmp_path):
    """Return a helper that writes synthetic, possibly malformed CSV lines to a file and returns its path."""

    def write_csv(*lines: str, name: str = "table.csv") -> str:
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(tmp_path / name)

    return write_csv


def test_csv_columns_are_resolved_by_name(spark, csv_file):
    df = read_table(
        spark, csv_file(SCENARIO_HEADER, "7/4/2022,extra,1,2.0,3,NaN,1e3"), SCENARIOS
    )
    assert df.collect() == [(1, 2, 3, date(2022, 7, 4), None, 1000.0)]


def test_upload_accepts_legacy_headers_and_missing_supplier_columns(spark, csv_file):
    path = csv_file(
        "ActualSaleDate,StoreID,ProductID,ProductName,RetailPrice,storeCity,storeState,StoreZip5,"
        "Inv_morn,Inv_eod,QtySold,tavg,prcp,wspd,snow,VendorID",
        "2022-07-04,1,2,Oats,1.5,York,TX,01207,9,7,2,80.5,0,3,,7.0",
    )
    expected = (
        date(2022, 7, 4),
        1,
        2,
        "Oats",
        1.5,
        "York",
        "TX",
        "01207",
        9,
        7,
        2,
        80.5,
        0,
        3,
        None,
        7,
    )
    assert read_table(spark, path, MODEL_INPUT).collect() == [
        (*expected, None, None, None)
    ]


def test_large_csv_with_unescaped_quote_is_splittable_unless_multiline(spark, csv_file):
    lines = [
        "id,name",
        '0,10" wrap',
        *[f'{row_id},"Wraps 10"", dark"' for row_id in range(1, 2000)],
    ]
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        rows = (
            read_csv_header(spark, csv_file(*lines))
            .select("name", spark_partition_id().alias("task"))
            .collect()
        )
        assert len(rows) == 2000 and len({row.task for row in rows}) > 4
        rows = read_csv_header(
            spark, csv_file(*lines, '2000,"two\nlines"'), multiline=True
        ).collect()
        assert len(rows) == 2001 and rows[-1] == (2000, "two\nlines")


def test_headerless_csv_columns_are_resolved_by_position(spark, csv_file):
    df = read_table(
        spark,
        csv_file('7.0,"Mill, ""Old""",NULL, Chain ,1,2,2022-09-05 11:00:00'),
        VENDOR_INFO,
    )
    assert df.collect() == [(7, 'Mill, "Old"', None, " Chain ", 1, 2, date(2022, 9, 5))]


def test_missing_csv_column_raises_with_column_name(spark, csv_file):
    with pytest.raises(SchemaError, match="lacks the column.*inv_eod"):
        read_table(spark, csv_file(SCENARIO_HEADER.removesuffix(",inv_eod")), SCENARIOS)


@pytest.mark.parametrize(
    "line, message",
    [
        ("soon,,1,2,3,4,5", "column sale_date holds no readable date: soon"),
        ("2022-07-04,,1,,3,4,5", "column store_id must not be empty"),
    ],
)
def test_invalid_csv_value_raises_with_column_name(spark, csv_file, line, message):
    with pytest.raises(Exception, match=message):
        read_table(spark, csv_file(SCENARIO_HEADER, line), SCENARIOS).collect()


def test_parquet_is_validated_against_declared_schema(spark, tiny_dir, tmp_path):
    upload_df = (
        load(spark, tiny_dir, MODEL_INPUT)
        .drop("snow")
        .withColumn("store_zip", lit(1207))
    )
    upload_df.write.parquet(str(tmp_path / "upload"))
    with pytest.raises(
        SchemaError, match="store_zip should be string but is int; snow .* is missing"
    ):
        read_table(spark, str(tmp_path / "upload"), MODEL_INPUT)


def test_parquet_rejects_missing_values_in_required_columns(spark, tmp_path):
    upload_df = read_table(
        spark,
        write_table(tmp_path, MODEL_INPUT, make_series_rows([1, float("nan")])),
        MODEL_INPUT,
    )
    with pytest.raises(Exception, match="column qty_sold must not be empty"):
        upload_df.collect()


def test_schema_inference_picks_narrowest_lossless_type(spark, csv_file):
    path = csv_file(
        "id,zip,price.net,day,flag,code,moment,nothing",
        "1,46696,2,2022-09-05,true,12345678901234567890123,2022-09-05 11:00:00,",
        ",01207,1.5E-4,9/5/2022,False,1,2022-09-05,",
    )
    inferred_types = [dtype for _, dtype in read_csv_header(spark, path).dtypes]
    assert inferred_types == [
        "bigint",
        "string",
        "double",
        "date",
        "boolean",
        "string",
        "string",
        "string",
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_inferred_and_declared_schemas_load_identical_uploads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        uploads.infer_upload_schema(spark, data_dir),
        uploads.load_upload(spark, data_dir),
        tolerance=0,
    )


def test_ingest_is_idempotent_and_accounts_for_every_line(spark, csv_file, tmp_path):
    store_dir = str(tmp_path / "store")
    extract_glob = str(tmp_path / "day*.csv")
    csv_file(
        VALID_LINE, VALID_LINE, "", make_extract_line(qty_sold="3 ea"), name="day1.csv"
    )
    ingest_files(spark, extract_glob, store_dir)
    csv_file(VALID_LINE, name="day2.csv")
    ingest_files(spark, extract_glob, store_dir)
    ingest_files(spark, extract_glob, store_dir)
    store = ingest_files(
        spark, csv_file(VALID_LEGACY_LINE, name="old.csv"), store_dir, "legacy"
    )
    assert [row[1:] for row in sorted(store.file_report().collect())] == [
        (4, 2, 1, 1),
        (1, 1, 0, 0),
        (1, 1, 0, 0),
    ]
    assert sorted(row.file_layout for row in store.accepted().collect()) == [
        "current"
    ] * 3 + ["legacy"]
    assert store.quarantine().select("line_text", "reason").collect() == [
        (make_extract_line(qty_sold="3 ea"), "bad_value")
    ]


def test_redelivered_file_supersedes_previous_version(spark, csv_file, tmp_path):
    def ingest_lines(*lines: str, name: str = "day.csv"):
        with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
            return ingest_files(spark, csv_file(*lines, name=name), f"{tmp_path}/store")

    valid, invalid, corrected = (
        make_extract_line(qty_sold=quantity) for quantity in ("1", "3 ea", "3")
    )
    ingest_lines(valid, valid, valid, invalid)
    rejected_rows = (
        ingest_lines(valid, valid, valid, invalid, name="other.csv")
        .quarantine()
        .collect()
    )
    assert [row.line_number for row in rejected_rows] == [4, 4] and len(
        {row.line_id for row in rejected_rows}
    ) == 2
    ingest_lines(valid, valid, valid, corrected, valid)
    lines_df = (
        ingest_lines(valid, name="other.csv")
        .lines()
        .orderBy("file_name", "line_number")
    )
    assert [(row.outcome, row.changed_in) for row in lines_df.collect()] == [
        ("accepted", load_number) for load_number in (1, 1, 1, 3, 3, 2)
    ]
    accepted_df = read_table(spark, f"extracts@{tmp_path}/store", RAW_SALES)
    assert sorted(row.qty_sold for row in accepted_df.collect()) == [1, 1, 1, 1, 1, 3]


def test_files_are_keyed_by_relative_path_and_empty_redelivery_deletes_rows(
    spark, tmp_path
):
    def write_and_ingest(folder: str, files: dict[str, list[str]]):
        for name, lines in files.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_text(
                "".join(f"{line}\n" for line in lines)
            )
        return ingest_files(spark, str(tmp_path / folder), f"{tmp_path}/store")

    files = {
        "a b+é%.csv": [VALID_LINE, "bad"],
        "west/a.csv": [VALID_LINE],
        "layout=legacy/a.csv": [VALID_LEGACY_LINE],
    }
    files |= {"large/part-00000": [VALID_LINE], "large/part-00001": ["bad"]}
    write_and_ingest("monday", files)
    store = write_and_ingest("tuesday 50%/again", files)
    assert store.accepted().count() == 4 and store.manifest().number == 1
    assert sorted(store.quarantine().select("file_name", "line_number").collect()) == [
        ("a b+é%.csv", 2),
        ("large", 2),
    ]

    store = write_and_ingest("wednesday", {"a b+é%.csv": []})
    assert store.accepted().count() == 3 and store.quarantine().count() == 1
    assert min(store.file_report().collect()) == ("a b+é%.csv", 0, 0, 0, 0)
    versions = dict(
        store.manifest().files.select("file_name", "delivered_in").collect()
    )
    assert versions == {
        "a b+é%.csv": 2,
        "west/a.csv": 1,
        "layout=legacy/a.csv": 1,
        "large": 1,
    }


def test_format_is_explicit_and_not_inferred_from_file_names(spark, csv_file, tmp_path):
    (tmp_path / "export").mkdir()
    shutil.copy(
        write_table(tmp_path, MODEL_INPUT, make_series_rows([1, 2])),
        tmp_path / "export" / "000000_0",
    )
    assert read_table(spark, f"{tmp_path}/export", MODEL_INPUT).count() == 2
    multiline_path = csv_file(
        SCENARIO_HEADER, '7/4/2022,"two\nlines",1,2,3,4,5', name="questions"
    )
    assert (
        read_table(spark, f"multiline-csv@{multiline_path}", SCENARIOS).first().inv_eod
        == 5
    )


def test_upload_with_nul_character_is_rejected(spark, tmp_path):
    write_table(tmp_path, MODEL_INPUT, make_series_rows([1], product_name='a"\0b'))
    with pytest.raises(Exception, match="holds a NUL"):
        uploads.load_upload(spark, str(tmp_path))


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    table = Folder(spark, tmp_path / "numbers")
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(50).filter(assert_true(col("id") < 40, "stopped").isNull()),
            table,
        )
    assert not table.exists()
    publish(spark.range(50), table)
    with pytest.raises(FileExistsError):
        publish(spark.range(3), table)
    assert read_publish_metadata(table)["rows"] == read_published(table).count() == 50


@pytest.mark.parametrize("layout", [{"by_month": True}, {"buckets": 3}, {}])
def test_date_range_reads_are_consistent_across_layouts(spark, tmp_path, layout):
    df = make_df(spark, MODEL_INPUT, make_series_rows(range(100), test_days=50))
    table = Folder(spark, tmp_path / "it's $x")
    publish(df, table, **layout)
    assert_same_rows(read_published(table), df)
    for start, end, expected_count in [
        (day(1), day(31), 31),
        (None, day(0), 50),
        (day(50), None, 1),
        (day(200), None, 0),
    ]:
        assert read_published(table, start, end).count() == expected_count
        assert (
            read_date_range(spark, table.path, MODEL_INPUT, start, end).count()
            == expected_count
        )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), ["key"], snapshot_every=3)
    states = [
        {},
        {1: "a", 2: "b"},
        {1: "a", 2: None, 3: "c"},
        {3: "c"},
        {1: "again", 3: "c"},
        {3: "d"},
    ]
    state_dfs = [
        spark.createDataFrame(list(state.items()), "key int, value string")
        for state in states
    ]
    for version, (old_df, new_df, expected) in enumerate(
        zip(state_dfs, state_dfs[1:], states[1:])
    ):
        table.merge(
            build_merge_changes(
                new_df.subtract(old_df),
                old_df.select("key").subtract(new_df.select("key")),
            ),
            version,
        )
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert not any("version=2" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="already at version 4"):
        table.merge(state_dfs[1], 4)


def test_run_folder_is_under_configured_checkpoint_dir(spark):
    assert new_run_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
