"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Stage output is materialized as Parquet in the shared directory and read back by the next stage, so
losing an executor recomputes at most part of one stage.

Every stage except the last returns input rows unmodified, including any extra columns. Null text is
treated as empty, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.llm import bpe, mixing, simhash
from ledgerfold.llm.exact_dedup import DigestIndex
from ledgerfold.llm.queries import STANDARD_MIX, read_table, train_toxicity_model
from ledgerfold.llm.shuffles import materialize

#: Keep batches small: Python workers are reused across stages and retain their peak batch memory.
ARROW_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``."""
    _set_default_arrow_batch_size(spark)
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return DigestIndex.temporary(spark).drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate cluster."""
    _set_default_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match its source's target weight."""
    return mixing.mix_sources(docs, STANDARD_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode to the original text."""
    _set_default_arrow_batch_size(spark)
    return bpe.encode(docs, round_trip=True).selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        "token_ids",
        "decoded = nvl(text, '') AS decodes_exactly",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size for the rest of the session, unless already configured."""
    if spark.conf.get(ARROW_BATCH[0], None) is None:
        spark.conf.set(*ARROW_BATCH)
