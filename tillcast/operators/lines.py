"""Parse raw CSV lines into typed columns and separate valid records from malformed ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import StructType

from tillcast.functions.csv_fields import split_fields, cast_field, unquote_field
from tillcast.sources.schemas import ITEM_SCHEMA, SALE_SCHEMA


@dataclass(frozen=True)
class FileLayout:
    """Header line and schema of a CSV file type, with fields in header order."""

    header: str
    fields: StructType


SALES_FILE_LAYOUT = FileLayout(
    "date,date_block_num,shop_id,item_id,item_price,item_cnt_day", SALE_SCHEMA
)
ITEMS_FILE_LAYOUT = FileLayout("item_name,item_id,item_category_id", ITEM_SCHEMA)


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and the layout's typed fields, which are null unless the status is ``ok``.

    Null lines, empty lines and headers are ``skipped`` anywhere in the file. ``bad_shape`` means malformed quoting or
    the wrong field count, and ``bad_value`` means an invalid number. An empty field is a valid null.
    """
    field_names = layout.fields.names
    raw_cols = {
        f"_{name}": unquote_field(f"get(_fields, {index})")
        for index, name in enumerate(field_names)
    }
    typed_cols = {
        field.name: cast_field(f"_{field.name}", field.dataType)
        for field in layout.fields
    }
    cast_failed = " OR ".join(
        f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in field_names
    )
    status = (
        when(coalesce("line_text", lit("")).isin("", layout.header), "skipped")
        .when(
            expr(f"_fields IS NULL OR size(_fields) != {len(field_names)}"), "bad_shape"
        )
        .when(expr(cast_failed), "bad_value")
        .otherwise("ok")
    )
    parsed = (
        lines.withColumn("_fields", split_fields("line_text"))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
    )
    return parsed.withColumn("status", status).selectExpr(
        *lines.columns,
        "status",
        *[f"if(status = 'ok', {name}, NULL) AS {name}" for name in field_names],
    )


def accepted(typed_lines: DataFrame) -> DataFrame:
    """Return the valid parsed records with their source location."""
    return typed_lines.filter("status = 'ok'").drop("line_text", "status")


def rejected(typed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines with the source location, raw text and status needed to fix them."""
    malformed = typed_lines.filter("status NOT IN ('ok', 'skipped')")
    return malformed.select("line_id", "file_name", "line_no", "line_text", "status")
