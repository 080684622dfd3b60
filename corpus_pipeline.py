"""Corpus pipeline: language filtering, line dedup, near-duplicate removal, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns, including any extra ones. All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.llm import bpe, corpus, decontamination, jaccard, language, lines
from plugmart.llm.steps import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with no confident majority language.

    Texts that are null or contain no letters are dropped. Unlabelled documents can pass, and duplicates are preserved.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 1, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose every line are dropped. Null and empty texts are unchanged; duplicate rows get the same text.
    """
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return lines.drop_duplicate_lines(docs).withColumn("n_chars", n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Documents with no words or no id are never treated as near duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, corpus.read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and a ``lossless`` round-trip flag. Null text is treated as empty."""
    encoded_df = bpe.round_trip(docs, corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER))
    return encoded_df.withColumn(
        "lossless", F.col("decoded") == F.coalesce("text", F.lit(""))
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
