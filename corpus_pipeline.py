"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage
before it kept, and the folder of all tables. All but the last return
documents with the columns they came with; the last places their tokens in
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import packing, quality, queries, rules, simhash, substrings, tokens
from shelfcast.session import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds poor or toxic."""
    model = quality.train(docs, queries.table(spark, sf_dir, "labels"), queries.worth_keeping())
    return quality.keep_good(docs, model)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return rules.keep_passing(docs)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a stored number for each row, and that column's name.

    Ids may be null or repeated; the number tells such rows apart when results are joined to them.
    """
    number = "_".join(["row", *docs.columns])  # longer than any name in use
    return materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents"), number


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; repeated rows are duplicates too."""
    rows, number = _numbered(docs)
    found = simhash.near_duplicates(rows, id_col=number)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias(number))
    return rows.join(first, number, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once from the texts; every document stays."""
    rows, number = _numbered(docs)
    left = substrings.remove_duplicate_passages(rows, id_col=number, keep_layout=True)
    left = left.select(F.col("doc_id").alias(number), F.col("kept").alias("text"))
    others = rows.drop("text", "n_chars")
    return others.join(left, number).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    definition = tokens.read_definition(queries.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(materialize(packing.token_pieces(docs, definition), "pieces"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
