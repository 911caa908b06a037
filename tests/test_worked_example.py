"""End-to-end tests on CSV inputs with seven synthetic sales over three months. Expected values are computed by hand."""

import pytest

from tests.support import rows
from tillcast.plans.prepare import features
from tillcast.plans.prepare.lookups import item_dimension
from tillcast.plans.report.demand import abc_classes, best_sellers
from tillcast.plans.report.quality import clip_impact

FILES = {
    "item_categories.csv": "item_category_name,item_category_id\nИгры - PS4,1\nКино - Blu-Ray,2\nНовинки,3\n",
    "items.csv": "item_name,item_id,item_category_id\na,10,1\nb,11,2\nc,12,3\nd,13,99\na,10,1\n",
    "shops.csv": (
        'shop_name,shop_id\n!Якутск Центр,0\n"Якутск ТЦ ""Север"", 2",1\nСПб Невский,2\nСамара Парк,3\nАдыгея Юг,4\n'
    ),
    "test.csv": "ID,shop_id,item_id\n3,0,10\n0,0,10\n1,1,11\n2,4,10\n",
    "sales_train.csv": (
        "date,date_block_num,shop_id,item_id,item_price,item_cnt_day\n"
        "d1,0,0,10,100,2\nd2,0,0,10,90,3\nd3,2,0,10,80,25\nd4,1,1,11,50,-1\n"
        "d6,1,2,12,10,30\nd5,1,2,12,12,-15\nd7,2,3,10,100,1\n"
    ),
    "big_category.json": '{\n  "Игры": "games",\n  "Кино": "cinema"\n}\n',
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    for name, text in FILES.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_item_dimension_drops_unknown_categories_and_duplicates(spark, source):
    assert rows(item_dimension(spark, source)) == [
        (10, 1, "games"),
        (11, 2, "cinema"),
        (12, 3, "Новинки"),
    ]


def test_pair_table_keeps_first_sale_in_file_order(spark, source, tmp_path):
    pairs = rows(features.prepare_features(spark, source, str(tmp_path), last_month=2))
    assert pairs == [
        ("d1", 0, 0, 10, 100, 2, 1, "games", "Якутск", 5, 0, 25),
        ("d4", 1, 1, 11, 50, -1, 2, "cinema", "Якутск", 0, -1, 0),
        ("d6", 1, 2, 12, 10, 30, 3, "Новинки", "СПб", 0, 15, 0),
        ("d7", 2, 3, 10, 100, 1, 1, "games", "Самара", 0, 0, 1),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/pairs")) == pairs
    assert rows(spark.read.parquet(f"{tmp_path}/training")) == [
        pair[:-1] for pair in pairs
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/labels")) == [
        (*pair[2:4], pair[-1]) for pair in pairs
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/scoring")) == [
        pair[:9] + pair[10:] for pair in pairs
    ]


def test_label_codes_use_code_point_order_and_skip_labels_without_sales(spark, source):
    assert rows(features.label_codes(spark, source, last_month=2)) == [
        ("big_category", "cinema", 0, 1),
        ("big_category", "games", 1, 2),
        ("big_category", "Новинки", 2, 1),
        ("city", "СПб", 0, 1),
        ("city", "Самара", 1, 1),
        ("city", "Якутск", 2, 2),
    ]


def test_training_window_clips_after_aggregation(spark, source):
    assert rows(features.training_window(spark, source, last_month=2)) == [
        (0, 10, 1, 1, 2, 5, 0, 20),
        (1, 11, 2, 0, 2, 0, 0, 0),
        (2, 12, 3, 2, 0, 0, 15, 0),
        (3, 10, 1, 1, 1, 0, 0, 1),
    ]


def test_scoring_window_is_shifted_forward_one_month(spark, source):
    assert rows(features.scoring_window(spark, source, last_month=2)) == [
        (0, 10, 1, 1, 2, 0, 20),
        (1, 11, 2, 0, 2, 0, 0),
        (2, 12, 3, 2, 0, 15, 0),
        (3, 10, 1, 1, 1, 0, 1),
    ]


def test_best_sellers_exclude_items_with_only_returns(spark, source):
    expected = [
        (0, 0, 1, 10, 5, None),
        (0, 2, 1, 10, 25, None),
        (2, 1, 1, 12, 15, None),
        (3, 2, 1, 10, 1, None),
    ]
    assert rows(best_sellers(spark, source, last_month=2)) == expected


def test_abc_classes_use_cumulative_revenue_share_of_preceding_items(spark, source):
    expected = [(10, 2570, 1, pytest.approx(2570 / 2690), "A"), (12, 120, 2, 1, "C")]
    assert rows(abc_classes(spark, source, last_month=2)) == expected


def test_clipping_caps_bulk_orders_and_zeroes_negative_totals(spark, source):
    expected = [
        (1, 0, 1, 0, 0, 5, 5),
        (1, 2, 2, 1, 0, 26, 21),
        (2, 1, 1, 0, 1, -1, 0),
        (3, 1, 1, 0, 0, 15, 15),
    ]
    assert rows(clip_impact(spark, source, last_month=2)) == expected
