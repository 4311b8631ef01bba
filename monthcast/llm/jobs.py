"""Corpus jobs: each applies one operator to the tables of a folder.

The folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
Jobs on documents return one row for each, but for packing, which returns one
for each piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import (
    alignment,
    bpe,
    language_model,
    licenses,
    near_duplicates,
    packing,
    phrase_index,
    pseudonyms,
    quality,
    secret_scan,
    token_store,
    toxicity,
    whitening,
)
from monthcast.llm.scratch import new_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int):
    """Fold of a document: the checksum of its id, divided."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and its verified links."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_and_decode(documents, _tokenizer("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark that every document repeats."""
    found = phrase_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(_remainder(3) != 1))
    return toxicity.toxicity_scores(documents, model).select(
        "doc_id",
        (_remainder(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every text in the compressed token files."""
    path = new_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path).drop("token_ids")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed forms, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        *(
            F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(secret_scan.listed(fixed).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed("spans").alias("spans"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    judged = quality.quality_verdicts(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("rule_failed").alias("base_failed"),
        "kept",
        "distance",
    )


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    documents = _table(spark, folder, "documents").withColumn("train", _remainder(7) != 2)
    return language_model.text_log_probabilities(documents).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up."""
    aligned = alignment.align_tokenizers(
        _table(spark, folder, "documents"),
        _tokenizer("byte_bpe_50k.json"),
        _tokenizer("piece_bpe_32k.model"),
        keep_groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in as few training sequences as possible."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.drop("token_ids")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """First four whitened components of every embedding, and how well they fit."""
    embeddings = _table(spark, folder, "embeddings")
    fitted = whitening.fit_whitening(embeddings)
    n, error, shares = (fitted.n, fitted.identity_error, fitted.explained.tolist()) if fitted else (0, 0.0, [])
    whitened = whitening.whiten(embeddings, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    shares = F.array(*map(F.lit, shares)).cast("array<double>")
    return whitened.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
