"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import jaccard, jobs, packing, substrings, toxicity
from playtally.llm.frames import materialize
from playtally.llm.tokenizer import tokenizer_path
from playtally.session import resolve_output_folder


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*jobs.TABLE_SCHEMAS["documents"])


def _recompute_n_chars(df: DataFrame) -> DataFrame:
    return _select_document_columns(
        df.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Empty documents are kept."""
    scored = toxicity.with_toxicity(docs, jobs.toxicity_model(spark, sf_dir))
    return _select_document_columns(
        scored.filter(F.col("score") < jobs.TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return jaccard.drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop any documents that become empty as a result."""
    deduplicated = substrings.remove_repeats(docs)
    return _recompute_n_chars(
        deduplicated.filter(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Empty documents are dropped."""
    return _recompute_n_chars(jobs.weighted_mix(_select_document_columns(docs)).texts())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their ids and positions in the packed sequences."""
    return packing.pack_documents(docs, tokenizer_path(jobs.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's result as Parquet under ``output``."""
    folder = resolve_output_folder(spark, output)
    df = jobs.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), (folder / name).path)
    return df
