"""The corpus operators applied to the stored tables.

Each function takes the session and the folder that holds the tables as
Parquet files, and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.fill_middle import fill_in_middle, original_text
from reelhouse.llm.html_text import extract_main_text, fit_block_labeller
from reelhouse.llm.language import fit_language_model, identify_language
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.packing import pack_best_fit, token_pieces
from reelhouse.llm.passages import repeated_passages
from reelhouse.llm.quality_model import fit_rule_ensemble
from reelhouse.llm.quality_rules import fit_cutoffs, passes
from reelhouse.llm.secrets import find_secrets, span_list
from reelhouse.llm.simhash import fingerprints, hex_fingerprint, near_duplicate_groups
from reelhouse.llm.statistics import text_statistics
from reelhouse.llm.url_rules import judge_urls, rule_list
from reelhouse.llm.winnowing import fingerprint_edits

SEQUENCE_TOKENS = 1024
URL_RULES = [  # verdict, host and start of the path
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the keys that models never learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    docs = table(spark, location, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, "doc_id", "text", "source").drop("text")


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, location, "documents"), "text", keep=["doc_id"])
    secrets = F.col("secrets")

    def of(*kinds: str) -> Column:
        return F.filter(secrets, lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(span_list(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        span_list(secrets).alias("spans"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    pieces = token_pieces(table(spark, location, "documents"), "text", tokenizer_file(), SEQUENCE_TOKENS, keep=["doc_id"])
    return pack_best_fit(pieces, capacity=SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id of its group of near duplicates."""
    prints = fingerprints(table(spark, location, "documents"), "text", keep=["doc_id"]).checkpoint()
    return near_duplicate_groups(prints, "doc_id").select(
        "doc_id", hex_fingerprint(F.col("simhash")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, location, "documents").select("doc_id", "text", "lang")
    apart = held_out(F.col("doc_id"), 4, 2)
    model = fit_language_model(docs.where(~apart & F.col("doc_id").isNotNull()), "text", "lang")
    return (identify_language(docs, "text", model, keep=["doc_id"])
            .select("doc_id", apart.alias("held_out"), "lang_pred", "score"))


def quality_filter(spark: SparkSession, location: str) -> DataFrame:
    """Which documents to keep: fixed limits, then rules proven to spare 95 % of good documents."""
    counted = text_statistics(table(spark, location, "documents"), "text", keep=["doc_id"]).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labels = table(spark, location, "labels").select("doc_id", "quality")
    cutoffs = fit_cutoffs(counted.where(~failed).join(labels, "doc_id"), "quality")
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & passes(cutoffs)).alias("kept"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    counted = text_statistics(table(spark, location, "documents"), "text", keep=["doc_id"]).checkpoint()
    apart = held_out(F.col("doc_id"), 3, 1)
    labels = table(spark, location, "labels").where(~apart).select("doc_id", "quality")
    scored = counted.withColumn("score", fit_rule_ensemble(counted.join(labels, "doc_id"), "quality").score())
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and neighbours are."""
    return fingerprint_edits(table(spark, location, "documents"), "doc_id", "text")


def shared_passages(spark: SparkSession, location: str) -> DataFrame:
    """Passages of 50 words or more that stand, exactly or nearly, in two documents."""
    return repeated_passages(table(spark, location, "documents"), "doc_id", "text")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, location, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, "html", fit_block_labeller(pages, "page_id", "html"), keep=["page_id", "url"])


def middles_last(spark: SparkSession, location: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, as digests of the new and the restored text."""
    made = fill_in_middle(table(spark, location, "documents"), "doc_id", "text", keep=["doc_id"])
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule; URLs outside the list are."""
    pages = table(spark, location, "pages").select("page_id", "url")
    return judge_urls(pages, "url", rule_list(spark, URL_RULES)).drop("url")
