"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.arrow import whole_row
from reelhouse.llm.language import fit_language_model, identify_language, recognised
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.packing import pack_best_fit, token_pieces
from reelhouse.llm.queries import SEQUENCE_TOKENS, table, tokenizer_file
from reelhouse.llm.secrets import find_secrets
from reelhouse.llm.simhash import one_per_group
from reelhouse.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised; the labelled ones teach the model.

    Texts that are null, empty or without letters go; without any labelled text all do.
    """
    model = fit_language_model(docs, "text", "lang")
    rows = docs.select(whole_row(docs).alias("row"), "text")
    return identify_language(rows, "text", model, keep=["row"]).where(recognised()).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; texts that are null or empty form one group."""
    return one_per_group(docs, "doc_id", "text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark and count ``n_chars`` anew there; no document goes."""
    rows = docs.select(whole_row(docs.drop("text")).alias("row"), "text")
    masked = find_secrets(rows, "text", masked="text", keep=["row"])
    changed = {"text": F.col("text"),
               "n_chars": F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return masked.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A source without any words is left out; elsewhere documents without words are selected like any other.
    """
    rows = docs.select(whole_row(docs).alias("row"), "doc_id", "text", "source")
    mixed = mix_sources(rows, "doc_id", "text", "source").where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    pieces = token_pieces(docs, "text", tokenizer_file(), SEQUENCE_TOKENS, keep=["doc_id"])
    return pack_best_fit(pieces, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared checkpoint folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
