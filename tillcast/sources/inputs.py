"""Load a run's input tables from Parquet, CSV and JSON files."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.csv_files import read_csv
from tillcast.sources.dictionaries import (
    parse_dictionary_entries,
    read_dictionary_files,
)
from tillcast.sources.file_order import to_numbered_lines, with_file_split
from tillcast.sources.locations import Location
from tillcast.sources.schemas import (
    LINES_SCHEMA,
    SALE_SCHEMA,
    TABLE_SCHEMAS,
    InputError,
    conform_to_schema,
)

# An input folder, or a mapping from table and dictionary names to their paths.
Source = str | Mapping[str, str]

DICTIONARIES = ("big_category", "sub_category", "city")

# Maps input names to the alternative file names used in exports.
FILE_ALIASES = {"catalog_items": "items", "forecast_requests": "test"}

# Spark config key for a comma-separated list of CSV inputs whose quoted fields may contain line breaks.
MULTI_LINE_SETTING = "spark.tillcast.multiLineInputs"

_CSV_EXTENSIONS = (".csv", ".csv.gz")


def find_inputs(spark: SparkSession, folder: str) -> dict[str, str]:
    """Find the paths of tables (``NAME.parquet``, else ``NAME.csv``) and dictionaries (``NAME.json``) in a folder."""
    location = Location(spark, folder)
    existing_names = set(location.names())
    extensions_by_input = {
        **dict.fromkeys(TABLE_SCHEMAS, (".parquet", *_CSV_EXTENSIONS)),
        **dict.fromkeys(DICTIONARIES, (".json",)),
    }
    paths = {}
    for name, extensions in extensions_by_input.items():
        candidates = (
            stem + extension
            for extension in extensions
            for stem in (name, FILE_ALIASES.get(name, name))
        )
        if match := next(
            (candidate for candidate in candidates if candidate in existing_names), None
        ):
            paths[name] = f"{location.path}/{match}"
    return paths


class Inputs:
    """Lazily loaded input tables, each validated against its declared schema.

    ``multi_line`` lists CSV inputs with line breaks in quoted fields, in addition to those in the Spark config.
    """

    def __init__(
        self, spark: SparkSession, source: Source, multi_line: Iterable[str] = ()
    ):
        self.spark = spark
        self._multi_line = {
            *multi_line,
            *spark.conf.get(MULTI_LINE_SETTING, "").replace(",", " ").split(),
        }
        self._paths = (
            dict(source) if isinstance(source, Mapping) else find_inputs(spark, source)
        )

    def path(self, name: str) -> str:
        if name not in self._paths:
            raise InputError(
                f"{name}: no such input (found: {', '.join(self._paths) or 'none'})"
            )
        return str(self._paths[name]).rstrip("/")

    def is_csv(self, name: str) -> bool:
        return self.path(name).endswith(_CSV_EXTENSIONS)

    def is_multi_line(self, name: str) -> bool:
        return name in self._multi_line

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the input ``name`` with all its declared columns, or only those in ``schema`` if given."""
        path = self.path(name)
        schema = schema or TABLE_SCHEMAS[name]
        if not self.is_csv(name):
            return conform_to_schema(self.spark.read.parquet(path), name, schema)
        if schema is LINES_SCHEMA:
            return to_numbered_lines(with_file_split(self.spark.read.text(path)))
        position_col = "row_no" if "row_no" in schema.names else None
        return conform_to_schema(
            read_csv(self.spark, path, schema, position_col, self.is_multi_line(name)),
            name,
            schema,
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.table("sales_train", SALE_SCHEMA)

    @cached_property
    def numbered_sales(self) -> DataFrame:
        """Sales with ``row_no``. CSV files without it are numbered in file order, which requires a scratch copy."""
        return self.table("sales_train")

    @cached_property
    def new_sales(self) -> DataFrame:
        return self.table("new_sales")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("catalog_items")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("item_categories")

    @cached_property
    def shops(self) -> DataFrame:
        return self.table("shops")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("forecast_requests")

    @cached_property
    def dictionaries(self) -> DataFrame:
        """Translation entries as ``(dict_name, term, english)``.

        JSON files take precedence over the ``name_dictionaries`` table. A missing dictionary is treated as empty.
        """
        json_paths = {
            name: self.path(name) for name in DICTIONARIES if name in self._paths
        }
        if "name_dictionaries" not in self._paths:
            return parse_dictionary_entries(
                read_dictionary_files(self.spark, json_paths)
            )
        json_df = self.table("name_dictionaries")
        if json_paths:
            json_df = json_df.filter(~json_df.dict_name.isin(*json_paths)).unionByName(
                read_dictionary_files(self.spark, json_paths)
            )
        return parse_dictionary_entries(json_df)
