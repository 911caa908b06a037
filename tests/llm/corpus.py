"""Small test corpora and helpers. All texts defined here, including the insults, are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = ("dolt", "nitwit", "dunce", "numbskull", "oaf")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two Words",
    "İstanbul ÄÖÜ straße ΟΔΟΣ J\u030c e\u0301 漢字 😀\u00a0no-break\u2003em \x1c\x00 it's we'LL",
    "<|endoftext|> 1234567 3.14  \n\n  trailing  ",
    "a" * 5001,
]

# Column names used internally by the operators and their helpers.
CONFLICTING_COLUMNS = "score count key host page row lines kept word bits part rank before verdict _hash _salt _slices".split()


def table(spark: SparkSession, schema: str, records: Sequence[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
        )
    )


def make_texts_df(spark: SparkSession, records: Sequence[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def prose(rng: random.Random, words: int, stem: str = "w") -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    return " ".join(f"{stem}{int(2000 ** rng.random())}" for _ in range(words))


def insulting(rng: random.Random, words: int) -> str:
    tokens = [*prose(rng, words).split(), *rng.choices(INSULTS, k=3 + words // 25)]
    return " ".join(rng.sample(tokens, len(tokens)))


def read_sample_records(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet").to_pylist()


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def roc_auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
