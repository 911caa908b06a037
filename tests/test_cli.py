import pytest

from tests.support import assert_matches_sql, rows
from tillcast.cli import build_parser, main, run
from tillcast.sources.tables import Table


def run_command(spark, *args):
    return run(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_report_is_written_to_table_named_after_job(spark, messy, tmp_path):
    run_command(
        spark,
        "repeated_sales",
        "--input",
        f"sales_train={messy}/sales_train.parquet",
        "--output",
        tmp_path,
    )
    assert_matches_sql(
        Table(spark, f"{tmp_path}/repeated_sales").read(), messy, "repeated_sales"
    )


def test_folders_command_lists_only_current_partitions(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path), partition_by="id").replace(
        spark.range(3).selectExpr("id", "'old' AS value")
    )
    table.replace_partitions(spark.range(1).selectExpr("id", "'new' AS value"), [0, 1])
    main(["folders", str(tmp_path)])
    assert rows(spark.read.parquet(*capsys.readouterr().out.split())) == [
        ("new",),
        ("old",),
    ]


def test_input_option_requires_name_and_path(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["monthly_pivot", "--input", "sales.csv", "--output", "out"]
        )
    assert "expected NAME=PATH" in capsys.readouterr().err
