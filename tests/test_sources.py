"""Tests for reading inputs, writing submissions and the shared checkpoint directory. All test data is synthetic."""

import gzip
import math
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import rows, make_isolated_session, write_inputs
from tillcast.plans.prepare.loading import validate_inputs
from tillcast.sources.csv_files import write_submission
from tillcast.sources.inputs import MULTI_LINE_SETTING, Inputs
from tillcast.sources.schemas import InputError
from tillcast.sources.scratch import materialize, get_shared_folder

SALES_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day\n"
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "1",
}


def test_csv_sales_are_numbered_in_file_order_across_splits_and_files(spark, tmp_path):
    folder = tmp_path / "sales_train.csv"
    folder.mkdir()
    for name, items in {
        "a.csv": range(300),
        "b.csv": range(300, 310),
        "c.csv": range(310, 2000),
    }.items():
        (folder / name).write_text(
            SALES_HEADER + "".join(f"d,0,1,{item},1.0,1.0\n" for item in items)
        )
    sales = Inputs(
        make_isolated_session(spark, SMALL_SPLITS_CONF), str(tmp_path)
    ).numbered_sales
    assert rows(sales.select("row_no", "item_id")) == [(n, n) for n in range(2000)]


def test_raw_files_are_read_as_numbered_lines(spark, tmp_path):
    lines = [
        (name, n + 1, f"line {n}")
        for name, count in (("a.csv", 900), ("b.csv", 5))
        for n in range(count)
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{text}\n" for file, _, text in lines if file == name)
        )
    inputs = Inputs(
        make_isolated_session(spark, SMALL_SPLITS_CONF),
        {"item_csv_lines": f"{tmp_path}/*.csv"},
    )
    assert rows(inputs.table("item_csv_lines")) == [
        (n, *line) for n, line in enumerate(lines)
    ]


def test_csv_columns_are_matched_by_header_and_text_is_preserved(spark, tmp_path):
    text = '\ufeffshop_id,note,shop_name\n1,x," a ""b"", c\\"\n2,y, Тверь \n3,z,\n'
    (tmp_path / "shops.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert rows(Inputs(spark, str(tmp_path)).shops) == [
        (1, ' a "b", c\\'),
        (2, " Тверь "),
        (3, None),
    ]


def test_quoted_csv_field_can_span_lines_only_when_multiline_is_enabled(
    spark, tmp_path
):
    (tmp_path / "shops.csv").write_text('shop_name,shop_id\n"a\n\nb",1\nc,2\n')
    multiline_session = make_isolated_session(
        spark, {MULTI_LINE_SETTING: "catalog_items, shops"}
    )
    assert rows(Inputs(multiline_session, str(tmp_path)).shops) == [
        (1, "a\n\nb"),
        (2, "c"),
    ]
    with pytest.raises(Exception, match="MALFORMED"):
        Inputs(spark, str(tmp_path)).shops.collect()


def test_csv_with_unescaped_quote_is_still_splittable(spark, tmp_path):
    def count_partitions(shop_name):
        (tmp_path / "shops.csv").write_text(
            f"shop_name,shop_id\n{shop_name},0\n" + "shop,1\n" * 5000
        )
        shops = Inputs(
            make_isolated_session(spark, SMALL_SPLITS_CONF), str(tmp_path)
        ).shops
        assert rows(shops.filter("shop_id = 0")) == [(0, shop_name)]
        return shops.rdd.getNumPartitions()

    assert count_partitions('12" vinyl') == count_partitions("12' vinyl") > 10


def test_parses_number_formats_written_by_dataframe_libraries(spark, tmp_path):
    (tmp_path / "sales_train.csv").write_text(
        SALES_HEADER + "d,3.0,9007199254740993.0,nan,inf,nan\nd,,NULL,1,NA,1e1\n"
    )
    first, second = rows(Inputs(spark, str(tmp_path)).numbered_sales)
    assert first[:-1] == (0, "d", 3, 9007199254740993, None, math.inf)
    assert math.isnan(first[-1])
    assert second == (1, "d", None, None, 1, None, 10)


@pytest.mark.parametrize(
    "line, message",
    [
        ("a,one", "invalid shop_id: one"),
        ("a,1.5", "invalid shop_id: 1.5"),
        ("a,1,2", "MALFORMED"),
    ],
)
def test_malformed_csv_line_fails_the_job(spark, tmp_path, line, message):
    (tmp_path / "shops.csv").write_text(f"shop_name,shop_id\n{line}\n")
    with pytest.raises(Exception, match=message):
        Inputs(spark, str(tmp_path)).shops.collect()


def test_narrower_numeric_types_are_widened(spark, tmp_path):
    pq.write_table(
        pa.table({"shop_name": ["a"], "shop_id": pa.array([1], pa.int16())}),
        tmp_path / "stores.parquet",
    )
    shops = Inputs(spark, {"shops": str(tmp_path / "stores.parquet")}).shops
    assert shops.dtypes == [("shop_id", "bigint"), ("shop_name", "string")]


def test_validation_reports_all_schema_errors_and_writes_nothing(spark, tmp_path):
    source = write_inputs(tmp_path / "in")
    pq.write_table(pa.table({"shop_id": ["1"]}), f"{source}/shops.parquet")
    with pytest.raises(
        InputError,
        match=r"shops: column shop_id is string, not bigint; column shop_name .* missing",
    ):
        validate_inputs(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_table_raises_and_missing_dictionary_is_empty(spark, tmp_path):
    assert Inputs(spark, str(tmp_path)).dictionaries.count() == 0
    with pytest.raises(InputError, match="sales_train: no such input"):
        Inputs(spark, str(tmp_path)).table("sales_train")


def test_submission_is_sorted_by_id_across_part_files(spark, tmp_path):
    session = make_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    write_submission(
        session.range(500).selectExpr("499 - id AS id", "0.5d AS item_cnt_month"),
        str(tmp_path),
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "submission").glob("*.csv"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {"id,item_cnt_month"}
    assert [line for part in parts for line in part[1:]] == [
        f"{n},0.5" for n in range(500)
    ]


def test_submission_is_replaced_only_after_successful_write(spark, tmp_path):
    first = write_submission(
        spark.range(3).selectExpr("id", "1d AS item_cnt_month"), str(tmp_path)
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_submission(
            spark.range(3).selectExpr("id", "1 / id AS item_cnt_month"), str(tmp_path)
        )
    assert rows(first) == [(0, 1), (1, 1), (2, 1)]
    assert rows(
        write_submission(
            spark.range(1).selectExpr("id", "2d AS item_cnt_month"), str(tmp_path)
        )
    ) == [(0, 2)]
    assert len(list((tmp_path / "earlier").iterdir())) == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
