"""Jobs that run the operators with production settings on a directory of tables.

``data_dir`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``.
Jobs return digests instead of large outputs; call the operators directly for full texts and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.llm.bpe import ID_BYTES, BpeCodec
from braidlog.llm.cover_dedup import remove_repeated_passages
from braidlog.llm.divergence import evaluate_quality, build_language_references
from braidlog.llm.fragments import resolve_tokenizer_path
from braidlog.llm.frames import text_or_empty
from braidlog.llm.grading import GradeModel, fit_grade_model, with_grades
from braidlog.llm.jaccard_join import jaccard_join
from braidlog.llm.neighbours import build_index, find_nearest_neighbours
from braidlog.llm.packing import split_into_pieces, pack_pieces
from braidlog.llm.prefix_counts import (
    max_prefix_length,
    token_count,
    with_prefix_tokens,
)
from braidlog.llm.suffix_dedup import remove_repeated_bytes
from braidlog.llm.url_rules import ALLOW, BLOCK, apply_url_rules

JUNK, TOXIC, CLEAN = 0, 1, 2
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_ID = 2
# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> GradeModel:
    """Train a model on three ordinal grades derived from the labels: junk < toxic < clean.

    The toxic grade applies only to readable text. Labels that do not determine a grade are ignored.
    """
    is_readable = F.col("quality") == 1
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(is_readable & (F.col("toxic") == 1), TOXIC)
        .when(is_readable & (F.col("toxic") == 0), CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_grade_model(read_table(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is more likely clean than not."""
    docs = read_table(spark, data_dir, "documents")
    graded = with_grades(docs, train_quality_model(spark, data_dir), min_grade=CLEAN)
    return graded.select(
        "doc_id", "kept", "expected_grade", "tail_probability", "score"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and output digests."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir), window=13)
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    joined = jaccard_join(_texts(spark, data_dir), words=4, similarity=0.85)
    return joined.documents.select("doc_id", "n_shingles", "component_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 100 == 0)
    return find_nearest_neighbours(build_index(vectors), queries, count=10)


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100+ bytes; return removal counts and output digests."""
    deduplicated = remove_repeated_bytes(_texts(spark, data_dir), min_bytes=100)
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`URL_RULES` to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with the word-level vocabulary, and hash both results."""
    codec = BpeCodec(spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizers))
    encoded = _texts(spark, data_dir).select(
        "doc_id", codec.round_trip(F.col("text")).alias("bpe")
    )
    return encoded.select(
        "doc_id",
        (F.length("bpe.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count tokens per document, flag context overflow, and report how many characters fit."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    prefix_counts = F.col("prefix_tokens")
    over_limit = token_count(prefix_counts) > CONTEXT_TOKENS
    truncated_length = F.when(
        over_limit, max_prefix_length(prefix_counts, CONTEXT_TOKENS)
    )
    return with_prefix_tokens(_texts(spark, data_dir), model_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count(prefix_counts).cast("long").alias("n_tokens"),
        over_limit.alias("over_limit"),
        truncated_length.otherwise(F.size(prefix_counts) - 1)
        .cast("long")
        .alias("chars_within_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and verdict against corpus-wide references."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, build_language_references(docs)).drop("text", "lang")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(_texts(spark, data_dir), tokenizers)


def build_packing_layout(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack byte-level BPE tokens into sequences; return each piece's position and id checksum."""
    codec = BpeCodec(
        docs.sparkSession, resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    )
    texts = docs.select("doc_id", "text")
    pieces = split_into_pieces(
        texts, codec.encode(F.col("text")), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


JOBS = {
    job.__name__: job
    for job in (
        quality_grades,
        quality_rules,
        url_verdicts,
        similar_documents,
        passage_dedup,
        byte_dedup,
        embedding_neighbours,
        bpe_round_trip,
        token_counts,
        packed_pieces,
    )
}
