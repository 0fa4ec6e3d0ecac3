"""From raw documents to a shuffled, tokenised training corpus.

Each stage takes the session, the documents that the stage before kept and the folder
of input tables, and returns documents with the same columns; the last returns tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from aerolake.llm.language import UNDETERMINED, identify_languages
from aerolake.llm.mixing import MixParams, mix_sources
from aerolake.llm.near_duplicates import NearDuplicateParams, near_duplicate_groups
from aerolake.llm.passages import remove_repeated_passages
from aerolake.llm.scratch import Scratch


# A language label gives way to a prediction that is at least this sure.
SURE = 0.9


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, and give the others the language that they are written in.

    Null, empty and other texts without a letter go; every other document stays, repeated
    rows too. A missing label is filled in, and one that clearly contradicts the text is
    replaced. If no document has a label there is nothing to learn from, and labels stay null.
    """
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("row"), "text")
    found = identify_languages(rows, docs, id_col="row", labelled_id_col="doc_id")
    known = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    language = F.when(F.col("score") >= SURE, known).otherwise(F.coalesce("row.lang", known))
    return found.select(*[language.alias(c) if c == "lang" else F.col(f"row.`{c}`")
                          for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the same in every run.

    Rows that repeat both id and text count as one document. Different texts under one id
    are documents of their own, as sources may number theirs separately; so are texts
    without an id. A text without words is like no other and stays.
    """
    named = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(named, "_document", params=NearDuplicateParams(shingle_words=5))
    again = F.row_number().over(Window.partitionBy("_document", "doc_id").orderBy("source"))
    return (named.join(groups.where("NOT kept").select("_document"), "_document", "left_anti")
            .withColumn("_row", again).where("_row = 1").select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words out of documents that an earlier one has already; lengths follow the new text.

    No document is dropped: null, empty and shorter texts stay as they are.
    """
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more than their size, in random order.

    A null source is one of its own; repeated rows are drawn alike.
    """
    return mix_sources(docs, MixParams(), copy_col=None)


def encode_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to; a null text has none."""
    vocabulary = Vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.col("decoded").cast("string").alias("text"))


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _with_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Hand texts to Python a thousand at a time, so that workers of all stages fit beside each other."""
    def staged(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_ROWS, "1000")
        return stage(spark, docs, sf_dir)
    return staged


STAGES = [
    ("language", _with_small_batches(keep_identified_languages)),
    ("near duplicates", _with_small_batches(keep_one_of_near_duplicates)),
    ("repeated passages", _with_small_batches(cut_repeated_passages)),
    ("mixture", _with_small_batches(mix_to_target_weights)),
    ("tokens", _with_small_batches(encode_corpus)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it.

    The session's batch size for Python is lowered meanwhile.
    """
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    rows_before = spark.conf.get(BATCH_ROWS)
    try:
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(BATCH_ROWS, rows_before)
    return docs
