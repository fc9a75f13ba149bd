"""Jobs that run the operators on a directory of tables with production settings.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``. The
DuckDB SQL files next to this module are reference implementations of some jobs, used by the tests.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.llm import (
    extraction,
    jaccard,
    mixing,
    packing,
    substrings,
    token_counts,
    toxicity,
    vector_search,
)
from playtally.llm.tokenizer import tokenizer_path
from playtally.session import repartition_small_scan
from playtally.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "toxic": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
}

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
QUERY_STRIDE = 50


def load_sql_query(name: str) -> str:
    """Load a bundled SQL query. The query expects views named after the tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and cast a table's known columns, repartitioning if it has too few files to use all cores."""
    table = repartition_small_scan(spark.read.parquet(table_path(data_dir, name)))
    column_types = TABLE_SCHEMAS[name].items()
    return table.select(
        [
            F.col(column).cast(dtype)
            for column, dtype in column_types
            if column in table.columns
        ]
    )


def weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix that assigns ``SOURCE_WEIGHTS`` round-robin to sources sorted by name, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return mixing.mix_sources(
        docs, docs.select("source").distinct().withColumn("weight", weight), MIX_VOLUME
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    return weighted_mix(read_corpus(spark, data_dir, "documents")).usage()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (word 5-gram Jaccard of at least 0.8)."""
    classes = jaccard.similarity_classes(read_corpus(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, over-limit flag, and character count within the limit."""
    docs = read_corpus(spark, data_dir, "documents")
    return token_counts.with_prefix_counts(
        docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix_length(TOKEN_LIMIT)
        .cast("long")
        .alias("chars_within_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extraction.with_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out a quarter of the labels for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and number of toxic passages."""
    scored = toxicity.with_toxicity(
        read_corpus(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every fiftieth quantized embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding").alias("vector")
    )
    return vector_search.build_index(vectors).top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining text."""
    deduplicated = substrings.remove_repeats(read_corpus(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
