"""Prepares a text corpus for training, stage by stage.

Each stage takes the documents that the stage before it kept, and all but the
last return the columns of ``documents``. The folder also holds ``labels``
and ``benchmark``.

Null and empty texts and repeated rows are documents like others: they aren't
toxic and hold no benchmark passage, so only near-duplicate removal drops
some, keeping one of each group of equal texts.

Every stage limits how many rows of the session's tables go to a Python
worker at a time to ``BATCH_ROWS``, since each row is a whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from monthcast.llm.bpe import encode_and_decode
from monthcast.llm.near_duplicates import without_near_duplicates
from monthcast.llm.phrase_index import without_contaminated
from monthcast.llm.pseudonyms import pseudonymize
from monthcast.llm.scratch import stored
from monthcast.llm.toxicity import without_toxic


BATCH_ROWS = 1_000


def _limit_batches(spark: SparkSession) -> None:
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels finds toxic."""
    _limit_batches(spark)
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _limit_batches(spark)
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    _limit_batches(spark)
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same form."""
    _limit_batches(spark)
    return pseudonymize(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text and the text that they decode to."""
    _limit_batches(spark)
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; each stage's result is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
