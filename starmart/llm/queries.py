"""Ready-made jobs over a folder of tables: each runs one operator on a whole table."""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root
from ..sources.tables import read_table
from . import bpe, collocations, decontamination, hard_negatives, language, line_dedup, ngram_join, page_text, personal_data, quality_rules, substring_dedup, token_counts, toxicity

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 512
TOXIC_FROM = 0.5  # expected severity


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether line-first cleaning keeps it."""
    docs = quality_rules.clean_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars"]
    return docs.select("doc_id", *[f"quality.{name}" for name in names])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = page_text.extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_on_labels(docs, read_table(spark, tables_dir, "labels"), "toxic")
    severity = toxicity.expected_severity(F.col("text"), model)
    return docs.select("doc_id", severity.alias("severity")).withColumn("toxic", F.col("severity") >= TOXIC_FROM)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the basic kinds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("spans"))
    basic = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    return docs.select("doc_id", *map(count, basic), F.sha2(written(F.filter("spans", lambda span: span["kind"].isin(*basic))), 256).alias("base_sha256"),
                       written(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that are labelled."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language.learn_from(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"), F.col("found.spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that every document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("leaked"), F.col("leaks.item_id").alias("item_ids"), F.array_max("leaks.coverage").alias("coverage"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), tokenizer_path()).alias("ids"))
    return docs.select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(bpe.decode(F.col("ids"), tokenizer_path()), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document. Counts are kept for later runs over the same folder."""
    cache = f"{shared_root(spark)}/token-counts/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    counts = token_counts.cached_counts(read_table(spark, tables_dir, "documents"), tokenizer_path(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document without the passages of 20 words or more that stand earlier."""
    kept = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two to four words that belong together, per language of the documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. A seventh of the labels is shifted by one
    first, so that near rows of one group differ in label."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("label", shifted)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
