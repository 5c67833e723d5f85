"""Shared helpers and settings for jobs on a corpus stored as a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.llm.bpe import BpeTokenizer
from locusmill.llm.language import LanguageModel, train_language_model
from locusmill.llm.vocabularies import text_pieces, tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
FOLDS = 5
# Session settings that limit executor off-heap memory usage.
SMALL_BUFFER_CONF = {
    # Spark sends Python batches of up to 64 MiB, and a batch's tokens or shingles are several times its text size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Each thread of a vectored file read keeps a direct buffer as large as the largest column chunk it has read.
    # Nearly all corpus data is in one column, so reading columns in parallel has little benefit.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, either a single file or a directory of part files."""
    configure_small_buffers(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_small_buffers(spark: SparkSession) -> None:
    """Apply ``SMALL_BUFFER_CONF`` for the rest of the session, without overriding user settings."""
    for key, value in SMALL_BUFFER_CONF.items():
        if all(
            spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")
        ):
            spark.conf.set(key, value)


def held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set excluded from training. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def train_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    pieces = text_pieces(tokenizer_file(PIECE_TOKENIZER).read_bytes())
    return train_language_model(documents.where(~held_out()), pieces)


def load_word_tokenizer() -> BpeTokenizer:
    return BpeTokenizer(tokenizer_file(WORD_TOKENIZER))
