"""From raw documents to piece ids: the stages of a training corpus, each written before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from candleforge.llm.cotraining import of_good_quality
from candleforge.llm.jaccard import without_near_copies
from candleforge.llm.mixing import mixed_documents
from candleforge.llm.pieces import encoded_documents
from candleforge.llm.tables import read_table, stored
from candleforge.llm.toxicity import without_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Bytes that a Python worker gets at once: ten thousand long texts in a batch would fill an executor.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """The stage with a bound on the bytes of a batch, which stays set in the session, as the result is computed later."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, data_dir)

    return bounded


#: Each stage takes (spark, docs, data_dir); all but the last return the columns of ``docs``.
STAGES = [
    ("quality classifier", in_small_batches(of_good_quality)),
    ("toxicity", in_small_batches(without_toxic)),
    ("near duplicates", in_small_batches(without_near_copies)),
    ("mixing", in_small_batches(mixed_documents)),
    ("SentencePiece encoding", in_small_batches(encoded_documents)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of ``data_dir`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
