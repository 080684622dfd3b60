"""Queries that run each operator with production settings on the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.llm import (
    bpe,
    chat,
    corpus,
    decontamination,
    jaccard,
    language,
    lines,
    scoring,
    search,
    token_counts,
)

_LANGUAGE_TEST_FOLD = 0
_SCORING_TEST_FOLD = 1
_QUANTIZATION_STEPS = 256
_QUERY_SAMPLE_INTERVAL = 50
_NUM_NEIGHBOURS = 5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of every document, training on four folds and holding out the fifth."""
    docs = corpus.read_documents(spark, data_dir).withColumn(
        "held_out", corpus.assign_fold() == _LANGUAGE_TEST_FOLD
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents that exceed the context window."""
    tokenizer_path = corpus.get_tokenizer_path(corpus.PIECE_TOKENIZER)
    counts_df = token_counts.count_tokens(
        corpus.read_documents(spark, data_dir), tokenizer_path
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    return lines.dedup_lines(
        corpus.read_documents(spark, data_dir).select("doc_id", "text")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as one training text, with the spans of the assistant's turns."""
    return chat.format_conversations(corpus.read_conversations(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.find_near_duplicate_groups(corpus.read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark passage, paired with the matching benchmark item."""
    return decontamination.find_leaks(
        corpus.read_documents(spark, data_dir), corpus.read_benchmark(spark, data_dir)
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on four folds, holding out the fifth."""
    held_out = (corpus.assign_fold() == _SCORING_TEST_FOLD).alias("held_out")
    docs = corpus.read_documents(spark, data_dir).select("doc_id", held_out, "text")
    model = scoring.fit_scoring_model(
        docs.filter(~F.col("held_out")),
        corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER),
    )
    return scoring.score_texts(docs, model)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token IDs and the decoded text."""
    tokenizer_path = corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER)
    encoded_df = bpe.round_trip(
        corpus.read_documents(spark, data_dir), tokenizer_path, packed=True
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the embeddings and find the top five neighbours by inner product for every fiftieth vector."""
    quantized = search.quantize(F.col("embedding"), _QUANTIZATION_STEPS)
    vectors = corpus.read_embeddings(spark, data_dir).withColumn("embedding", quantized)
    queries = vectors.filter(F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0)
    return search.top_k(search.build_index(vectors), queries, _NUM_NEIGHBOURS)
