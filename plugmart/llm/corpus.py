"""Read the tables of a corpus directory and locate its tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.parallel import repartition_for_parsing
from plugmart.sources import tables

NUM_FOLDS = 5

PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.path(spark, data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents to preprocess: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_for_parsing(_read_table(spark, data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per chat turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return _read_table(spark, data_dir, "conversations")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vectors for similarity search: ``vec_id`` and ``embedding``."""
    return _read_table(spark, data_dir, "embeddings")


def assign_fold() -> Column:
    """Assign each document a deterministic fold by hashing ``doc_id``. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
