"""Filter documents by id while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from tillcast.operators.joins import KeyFilter
from tillcast.sources.scratch import materialize

_ID_COLUMNS = ["doc_id"]


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``doc_id`` in ``doc_ids``. Null ids never match.

    A join would shuffle every text. Instead, a Bloom filter selects candidate rows, and false positives and duplicates
    are detected from the ids alone. A second Bloom filter isolates those rows, and only they go through an exact join.
    """
    doc_ids = materialize(
        doc_ids.select("doc_id").dropna().distinct().withColumn("is_wanted", lit(True))
    )
    candidates = KeyFilter(doc_ids, _ID_COLUMNS).passing(
        docs.select("doc_id", struct("*").alias("row"))
    )
    id_counts = candidates.groupBy("doc_id").count().join(doc_ids, "doc_id", "left")
    recheck_filter = KeyFilter(
        materialize(
            id_counts.filter("count > 1 OR is_wanted IS NULL").select("doc_id")
        ),
        _ID_COLUMNS,
    )
    verified = (
        recheck_filter.passing(candidates)
        .dropDuplicates(_ID_COLUMNS)
        .join(doc_ids, "doc_id", "left_semi")
    )
    return recheck_filter.others(candidates).unionByName(verified).select("row.*")
