"""Jobs that run the corpus operators with production settings on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, sha2

from tillcast.llm.byte_bpe import Vocabulary, round_trip
from tillcast.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tillcast.llm.html_extraction import extract_main_text
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.line_dedup import drop_boilerplate_lines
from tillcast.llm.lm_scoring import cross_entropy_difference
from tillcast.llm.neighbours import GraphIndex
from tillcast.llm.packing import assemble_sequences, pack
from tillcast.llm.pieces import tokenize_into_pieces
from tillcast.llm.selection import filter_by_doc_ids
from tillcast.llm.simhash import find_near_duplicates
from tillcast.llm.tables import read_table, read_texts, tokenizer_path
from tillcast.llm.toxicity import THRESHOLD, ToxicityModel

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    return drop_boilerplate_lines(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_texts(spark, folder, "pages"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_texts(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus; lower is better."""
    docs = read_texts(spark, folder).select("doc_id", "text")
    high_quality_labels = read_table(spark, folder, "labels").filter("quality = 1")
    return cross_entropy_difference(
        docs, filter_by_doc_ids(docs, high_quality_labels), members=high_quality_labels
    )


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for evaluating toxicity scores."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting labelled examples."""
    docs = read_texts(spark, folder)
    scores = ToxicityModel.fit(docs, read_training_labels(spark, folder)).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each source file's licence from its own notices or its directory."""
    return scan_licenses(read_table(spark, folder, "files"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(tokenizer_path(BPE_RANKS_FILE, tokenizers))
    return round_trip(read_texts(spark, folder), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        # to_json writes the ids into one buffer; a cast would hold one string per id, which is costly for long texts.
        "sha2(replace(btrim(to_json(ids), '[]'), ',', ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packing_layout(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_texts(spark, folder), tokenizer_path(PACKING_TOKENIZER_FILE, tokenizers)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of token ids."""
    pieces = tokenize_into_pieces(
        read_texts(spark, folder), tokenizer_path(PACKING_TOKENIZER_FILE, tokenizers)
    )
    return assemble_sequences(pack(pieces))


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id of the retained document and a content digest."""
    digest = sha2(remove_whitespace("text"), 256).alias("text_sha256")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", digest)
    return find_exact_duplicates(docs, keep=["text_sha256"])


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )
