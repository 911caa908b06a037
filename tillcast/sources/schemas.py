"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALE_FIELDS = {
    "sale_date": StringType(),
    "date_block_num": IntegerType(),
    "shop_id": LongType(),
    "item_id": LongType(),
    "item_price": DoubleType(),
    "item_cnt_day": DoubleType(),
}

# Raw input files before parsing, one row per line.
LINES_SCHEMA = _schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

# Schemas of the sales and catalogue files, with columns in file order.
SALE_SCHEMA = _schema(**_SALE_FIELDS)
ITEM_SCHEMA = _schema(
    item_name=StringType(), item_id=LongType(), item_category_id=LongType()
)

TABLE_SCHEMAS = {
    "sales_train": _schema(row_no=LongType(), **_SALE_FIELDS),
    "new_sales": _schema(sale_no=LongType(), **_SALE_FIELDS, booked_at=TimestampType()),
    "catalog_items": _schema(
        item_id=LongType(), item_name=StringType(), item_category_id=LongType()
    ),
    "item_categories": _schema(
        item_category_id=LongType(), item_category_name=StringType()
    ),
    "shops": _schema(shop_id=LongType(), shop_name=StringType()),
    "forecast_requests": _schema(id=LongType(), shop_id=LongType(), item_id=LongType()),
    "name_dictionaries": _schema(dict_name=StringType(), json_text=StringType()),
    "sales_csv_lines": LINES_SCHEMA,
    "item_csv_lines": LINES_SCHEMA,
}

# Types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


def conform_to_schema(
    df: DataFrame, table_name: str, schema: StructType | None = None
) -> DataFrame:
    """Validate, select and cast the columns of ``schema``, which defaults to the declared schema of ``table_name``.

    Raises ``InputError`` listing every missing column and incompatible type.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in schema or TABLE_SCHEMAS[table_name]
    }
    errors = []
    for column, expected_type in expected_types.items():
        if column not in actual_types:
            errors.append(f"column {column} ({expected_type}) is missing")
        elif actual_types[column] != expected_type and actual_types[
            column
        ] not in _NARROWER_TYPES.get(expected_type, ()):
            errors.append(
                f"column {column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise InputError(f"{table_name}: " + "; ".join(errors))
    return df.selectExpr(
        *[
            f"CAST({column} AS {expected_type}) AS {column}"
            for column, expected_type in expected_types.items()
        ]
    )
