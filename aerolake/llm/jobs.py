"""Jobs that apply the operators to a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from aerolake.llm.collocations import collocations
from aerolake.llm.language import identify_languages
from aerolake.llm.licences import scan_licences
from aerolake.llm.mixing import mix_sources
from aerolake.llm.near_duplicates import near_duplicate_groups
from aerolake.llm.neighbours import search_neighbours
from aerolake.llm.passages import remove_repeated_passages
from aerolake.llm.quality import score_quality
from aerolake.llm.scratch import Scratch
from aerolake.llm.token_files import read_token_files, write_token_files
from aerolake.llm.top_k import exact_top_k


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one its group keeps."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"))


def byte_bpe_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    vocabulary = Vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(_table(spark, source_dir, "documents"), vocabulary)
    numbers = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "words_by_language")


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are gone."""
    kept = remove_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents repeated and shuffled so that small sources weigh more than their size."""
    return mix_sources(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is never learned from."""
    labels = _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(_table(spark, source_dir, "documents"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices and texts found in every document, with the closest one first named."""
    found = scan_licences(_table(spark, source_dir, "documents"))
    best = F.array_max(F.transform("licences", lambda x: F.struct(x.score, x.licence)))
    return found.select("doc_id", best.licence.alias("licence"), best.score.alias("score"), "licences")


def exact_vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    found = exact_top_k(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def approximate_vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector, found through a neighbour graph."""
    found = search_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from compact token files."""
    path = Scratch(spark).new_path()
    write_token_files(_table(spark, source_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each language, the 2000 phrases whose words occur together most beyond chance."""
    return collocations(_table(spark, source_dir, "documents"))
