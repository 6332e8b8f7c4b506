"""Token counts of whole texts, with a lasting cache of counts by content.

A count depends only on the text and on the tokenizer, so the cache holds one
row for each digest of a text, in a folder named by the digest of the tokenizer.
A run joins its digests to the cache, encodes each text that is missing there
once, appends those counts, and reads every count from the cache.
"""

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import bpe

CACHE_SCHEMA = "digest binary, n_tokens long"


class _ByteCounter:
    """Counts for plain byte-level BPE files, by the same ranks in ``tiktoken``."""

    def __init__(self, path: str):
        import tiktoken

        model = bpe.BytePairModel(path)
        self._encoding = tiktoken.Encoding("file", pat_str=bpe.WORD_PATTERN, mergeable_ranks=model.ranks(),
                                           special_tokens=model.special)

    def __call__(self, texts: list[str]) -> list[int]:
        return [len(self._encoding.encode(text, allowed_special="all", disallowed_special=())) for text in texts]


class _LibraryCounter:
    """Counts by the library that a tokenizer file is made for."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self._ids = lambda texts: model.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._ids = lambda texts: [e.ids for e in model.encode_batch(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[int]:
        return [len(ids) for text in texts for ids in self._ids([text])]


@lru_cache(maxsize=2)
def counter(path: str):
    """A function from a list of texts to their token counts."""
    if path.endswith(".json"):
        try:
            return _ByteCounter(path)
        except bpe.UnsupportedTokenizer:
            pass
    return _LibraryCounter(path)


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Tokens of whole texts, without added begin, end or special tokens; null counts as empty."""
    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array(counter(tokenizer)(column.to_pylist()), pa.int64())

    return count(F.coalesce(text, F.lit("")))


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def cached_counts(docs: DataFrame, tokenizer: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    Ids may repeat or be null. A null text counts as an empty one: 0 bytes, 0 tokens.
    ``cache_dir`` is a folder that all executors share. Runs may append to it at
    the same time: equal digests have equal counts, so a repeated row is harmless.
    """
    spark = docs.sparkSession
    path = f"{cache_dir}/{tokenizer_digest(tokenizer)}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    digests = docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("digest"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)  # so that a first run finds a table
    cache = spark.read.schema(CACHE_SCHEMA).parquet(path)
    missing = digests.join(cache, "digest", "left_anti").groupBy("digest").agg(F.min("id").alias("id"))
    (docs.withColumn("own", digest).join(missing.withColumnRenamed("id", "first"), (F.col("own") == F.col("digest")) & F.col("id").eqNullSafe(F.col("first")))
     .select("digest", count_tokens(F.col("text"), tokenizer).alias("n_tokens"))
     .write.mode("append").parquet(path))
    counts = spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
