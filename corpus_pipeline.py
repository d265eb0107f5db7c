"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept.  :func:`run` writes every result as
Parquet into the shared checkpoint folder and reads it again, so a lost executor costs one stage at
most, and each stage can be looked at afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import near_copies, packing, pseudonyms, quality, repeats
from logflow.session import new_output_dir, table_path

#: Key of the pseudonyms: the variable of this name, or a random one for this program.
PSEUDONYM_KEY = pseudonyms.secret_key()


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the lengths of their present texts in ``n_chars``."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted to the ``labels`` table takes for junk."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_copies.drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that still occur more than once."""
    return _measured(repeats.remove_repeats(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same form."""
    return _measured(pseudonyms.pseudonymise(docs, PSEUDONYM_KEY))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give each piece its place in a sequence of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
