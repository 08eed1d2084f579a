"""The operations applied to the whole tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, hmm, neighbours, packing, quality, rules, similar, simhash, substrings, token_files, tokens, whitening
from shelfcast.session import ensure_checkpoint_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    definition = tokens.read_definition(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.materialize(packing.token_pieces(table(spark, sf_dir, "documents"), definition), "pieces")
    return packing.pack_pieces(pieces)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's place and checksum as read back."""
    path = os.path.join(ensure_checkpoint_dir(spark), "shelfcast-work", f"token-files-{uuid.uuid4().hex}")
    token_files.write_token_files(table(spark, sf_dir, "documents"), tokens.read_definition(tokenizer_file("byte_bpe_50k.json")), path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents by merge ranks, decode them again and return digests of both."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.decode_ids(bpe.encode_texts(table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    return quality.score(docs, quality.train(docs, table(spark, sf_dir, "labels"), worth_keeping()))


def worth_keeping():
    """A labelled document is worth keeping if it is of good quality and not toxic."""
    return (F.col("quality") == 1) & (F.col("toxic") == 0)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = rules.judge_texts(table(spark, sf_dir, "documents"), rules.FURTHER_RULES, measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id", *measures, "base_failed", (F.col("kept") & ~F.col("base_failed")).alias("kept"), "rejected_by")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return hmm.score_texts(table(spark, sf_dir, "documents"), held_out)


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    left = substrings.remove_duplicate_passages(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whitening.whiten(table(spark, sf_dir, "embeddings"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return similar.similar_vectors(table(spark, sf_dir, "embeddings"))
