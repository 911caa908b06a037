"""Filter, deduplicate and pack documents into training sequences: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the directory containing the input tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillcast.llm.jobs import PACKING_TOKENIZER_FILE, read_training_labels
from tillcast.llm.line_dedup import drop_boilerplate_lines
from tillcast.llm.packing import pack
from tillcast.llm.pieces import tokenize_into_pieces
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.llm.tables import files_digest, read_texts, tokenizer_path
from tillcast.llm.toxicity import ToxicityModel
from tillcast.session import build_session
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import Table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Executor heaps reach their maximum size by the last stage, leaving less memory for the tokenizer workers.
PACKING_CHUNK_BYTES = 8 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours. Null and empty texts are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return ToxicityModel.fit(docs, read_training_labels(spark, sf_dir)).keep_clean(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document. No rows are dropped, and null texts remain null."""
    cleaned_df = drop_boilerplate_lines(docs.select(*DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and sequence position. Null texts are treated as empty."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER_FILE), chunk_bytes=PACKING_CHUNK_BYTES
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next to read."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under ``work`` so that an interrupted run can be resumed.

    Each checkpoint is committed with a fingerprint of its inputs and is recomputed when that fingerprint changes.
    """
    docs = read_texts(spark, sf_dir)
    input_fingerprint = [
        files_digest(spark, sf_dir, "documents", "labels"),
        tokenizer_path(PACKING_TOKENIZER_FILE),
    ]
    for name, stage in STAGES:
        checkpoint = Table(spark, f"{work}/{name}")
        if checkpoint.notes.get("made_from") != input_fingerprint:
            checkpoint.replace(stage(spark, docs, sf_dir), made_from=input_fingerprint)
        docs = checkpoint.read()
        input_fingerprint = checkpoint.folders
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "source", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, so that a stopped run can be resumed",
    )
    args = parser.parse_args()
    spark = build_session()
    pieces = (
        run_with_checkpoints(spark, args.source, args.work)
        if args.work
        else run(spark, args.source)
    )
    pieces.write.parquet(args.output)


if __name__ == "__main__":
    main()
