"""Small retail chain datasets for tests. All names, sales and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone

from tillcast.operators.lines import ITEMS_FILE_LAYOUT, SALES_FILE_LAYOUT

HOT_PAIR = (1, 7)

_SHOPS = [
    (0, "!Якутск Центр"),
    (1, 'Якутск ТЦ "Север", 2'),
    (2, "!Омск Юг"),
    (3, " Тверь Парк"),
    (4, "Сергиев Посад"),
    (5, None),
    (-6, "Автолавка"),
    (2**40, "Тверь\u00a0Вокзал 1"),
    (8, "\U0001f6d2 Экспресс"),
    (9, "Ａ Экспресс"),
]
_CATEGORIES = [
    (1, "Игры - PS4"),
    (2, "Кино - Blu-Ray"),
    (3, "Новинки"),
    (4, "\tИгры\u00a0-\u00a0Цифра\u2003"),
    (5, "- Уценка"),
    (6, "Книги -"),
    (7, None),
    (2**35, "Игры PC – Цифра"),
]
_ENCODING_DICTIONARIES = [
    (
        "big_category",
        '{\n "Игры": "toys",\n "\\u0418гры": "games",\n "Кино": "Новинки",\n "Новинки": 3\n}',
    ),
    ("sub_category", '{"Цифра": "digital", "Blu": "disc", "a.b": "dotted"}'),
    ("city", '{"Якутск": "North", "Сергиев": "North"}'),
]


def _random_sale(rng: random.Random, month: int, pair: tuple[int, int]) -> list:
    sale_date = f"{rng.choice([1, 1, 2, 9, 17, 28]):02d}.{month % 12 + 1:02d}.{2021 + month // 12}"
    sale = [
        sale_date,
        month,
        *pair,
        rng.choice([99.5, 99.5, 120.0, 80.25]),
        rng.choice([1.0, 1.0, 2.0, 3.0, 7.0, -1.0]),
    ]
    edge_cases = [
        [
            None,
            "",
            "31.02.2022",
            "1.2.22",
            "2022-03-04",
            "01.01.2021\n",
            " 01.01.2021",
            "29.02.2020",
            "05.06.2024",
        ],
        [None, -1, 34, 99],
        [None, 77],
        [None, 999],
        [None, math.nan, math.inf, 0.0, -1.0, 9950.0, 0.5],
        [None, math.nan, math.inf, -math.inf, 0.0, 30.0, -15.0, 500.0],
    ]
    return [
        rng.choice(candidates) if rng.random() < 0.03 else value
        for value, candidates in zip(sale, edge_cases)
    ]


def _make_line_records(lines: list[str | None]) -> list[tuple]:
    return [
        (3 * i, f"file_{i // 9}.csv", i % 9 + 1, line) for i, line in enumerate(lines)
    ]


def make_dirty_dataset() -> dict[str, list[tuple]]:
    """Build a dataset with nulls, non-finite values, duplicates, ties and IDs wider than 32 bits.

    The data is skewed: about a third of the sales belong to one shop-item pair.
    """
    rng = random.Random(5)
    shops = [shop for shop, _ in _SHOPS]
    items = [*range(1, 19), -3, 2**50]

    def sample_pair() -> tuple[int, int]:
        return (
            HOT_PAIR
            if rng.random() < 1 / 3
            else (rng.choice(shops[:-1]), rng.choice(items[: rng.randint(3, 20)]))
        )

    sales = []
    for shop, item in [sample_pair() for _ in range(2400)] + [(shops[-1], 1)]:
        sales.append(_random_sale(rng, rng.randint(item % 19, 33), (shop, item)))
    sales += rng.choices(sales, k=60)

    start = datetime(2023, 11, 24, tzinfo=timezone.utc)
    new_pairs = [(0, 555), (88, 1), (9, 2)] * 3
    new_sales = [
        (
            i,
            *_random_sale(rng, rng.choice([34] * 6 + [33, 20]), pair),
            start + timedelta(hours=12 * rng.randint(0, 18)),
        )
        for i, pair in enumerate([sample_pair() for _ in range(300)] + new_pairs)
    ]
    new_sales += rng.choices(new_sales, k=30)
    rng.shuffle(new_sales)

    categories = [category for category, _ in _CATEGORIES] + [None, 404]
    catalog = [
        (item, f"Товар {item}", categories[i % len(categories)])
        for i, item in enumerate([*items, 555])
    ]
    requests = [
        (shop, item) for shop in [*shops, 88, None] for item in [*items, 555, 556, None]
    ] + [HOT_PAIR] * 130
    sale_lines = [
        *[
            SALES_FILE_LAYOUT.header,
            "01.02.2023,25,1,7,99.5,1.0",
            "01.02.2023,25,1,7,99.5,1.0",
            None,
            "",
            SALES_FILE_LAYOUT.header,
        ],
        *[
            '"02.02.2023","25","1","7","10","-2"',
            ",,,,,",
            'x,"",-0,007,1,2',
            "d;25;1;7;1;1",
            "d,25,1,7",
            "d,1,1,1,1,,",
        ],
        *[
            'd,25,1,7,"9,5",1',
            'd,25,1,7,"9.5,1',
            "d,2147483648,1,7,1,1",
            "d,25,1,7,1e3,1",
            "d,25,1,7, 1,1",
            " ",
        ],
    ]
    item_lines = [
        *[
            ITEMS_FILE_LAYOUT.header,
            "Товар 1,1,1",
            '"Чай ""Утро"", 0,5 л\\",2,2',
            "Первый,3,1",
            "Второй,3,",
            ",4,4",
        ],
        *[
            " Новый ,900,404",
            "Без номера,,1",
            'Труба 1/2",5,1',
            "Много,9223372036854775808,1",
            None,
            ",901,",
        ],
    ]
    return {
        "sales_train": [(5 * i - 40, *sale) for i, sale in enumerate(sales)],
        "new_sales": new_sales,
        "catalog_items": catalog + catalog[:8],
        "item_categories": _CATEGORIES,
        "shops": _SHOPS,
        "forecast_requests": [
            (2**33 - i, *request) for i, request in enumerate(requests)
        ],
        "name_dictionaries": _ENCODING_DICTIONARIES,
        "sales_csv_lines": _make_line_records(sale_lines),
        "item_csv_lines": _make_line_records(item_lines),
    }


def synthetic_units(shop: int, item: int, month: int) -> float:
    return 4.0 * ((shop + item + month) % 3)


def make_cyclic_demand_dataset() -> dict[str, list[tuple]]:
    """Build a dataset whose monthly demand cycles through 0, 4 and 8.

    A model that fails to shift its window therefore mispredicts every pair. Item 29 and shop 5 are missing from
    the dimension tables, and the last three requests have an unseen pair or a null key.
    """
    pairs = [(shop, item) for shop in range(6) for item in range(30)]
    sales = [
        (None, month, *pair, 1.0, synthetic_units(*pair, month))
        for pair in pairs
        for month in range(35)
    ]
    return {
        "sales_train": [(i, *sale) for i, sale in enumerate(sales)],
        "catalog_items": [(item, "Товар", 1 + item // 10) for item in range(29)],
        "item_categories": _CATEGORIES[:3],
        "shops": _SHOPS[:5],
        "forecast_requests": [
            (i, *pair) for i, pair in enumerate([*pairs, (0, 99), (None, 1), (1, None)])
        ],
    }
