"""The operators applied to whole tables; each query takes the session and the tables' folder.

The folder of tokenizer files comes from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.byte_pairs import encode_and_decode, read_ranks
from bazaar.llm.language_model import score_texts
from bazaar.llm.near_duplicates import duplicate_classes
from bazaar.llm.packing import pack
from bazaar.llm.quality_classifier import score_quality, train_quality_model
from bazaar.llm.quality_rules import judge_statistics, measure, train_on_statistics
from bazaar.llm.repeated_lines import drop_repeated_lines
from bazaar.llm.sharding import assign, place, read_map, slot_loads, store_map, with_slots
from bazaar.llm.spelling_variants import count_words, group_variants
from bazaar.llm.texts import fold
from bazaar.llm.token_alignment import align_texts
from bazaar.llm.top_scores import top_scores, whole_vectors
from bazaar.llm.vector_graph import build_index, search_index, usable
from bazaar.llm.warc import read_records, write_archives
from bazaar.session import fresh_location, stored_copy


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def labelled(docs: DataFrame, root: str) -> DataFrame:
    """Rows to learn from: those with a quality label outside the held-out third.

    Labels grow with the documents, so both sides are dealt by key instead of sending all labels everywhere.
    """
    labels = table(docs.sparkSession, root, "labels").where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    return docs.where(fold("doc_id", 3) != 1).join(labels.hint("merge"), "doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels."""
    docs = table(spark, root, "documents")
    scored = score_quality(docs, train_quality_model(labelled(docs.select("doc_id", "text"), root)), keep=["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return encode_and_decode(table(spark, root, "documents"), vocabulary(), keep=["doc_id"])


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    measured = stored_copy(measure(table(spark, root, "documents"), keep=["doc_id"]), "rule-statistics")
    return judge_statistics(measured, train_on_statistics(labelled(measured, root)))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return duplicate_classes(table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that earlier documents have, and which documents those are."""
    return drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"), sources=True)


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a word-count and an attention model."""
    return score_texts(table(spark, root, "documents"), fold("doc_id", 7) == 2, vocabulary())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequences that all documents are cut into, with a checksum of their ids."""
    pieces = pack(table(spark, root, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = fresh_location(spark, "archives")
    return read_records(write_archives(table(spark, root, "pages"), folder), folder).drop("payload")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = stored_copy(usable(table(spark, root, "embeddings")), "embeddings")
    return search_index(build_index(rows), rows.where("id % 20 = 0"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """The shard of near-equal bytes that each document goes to, and its place there."""
    records, folder = with_slots(table(spark, root, "documents")), fresh_location(spark, "slots")
    loads = slot_loads(records)
    version = store_map(spark, assign(loads, shards), loads, folder)
    placed = place(records, read_map(spark, folder, version))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return align_texts(table(spark, root, "documents"), vocabulary(), file.read())


def spelling_variants(spark: SparkSession, root: str, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Every word of the documents that isn't rare, with the more frequent word it is a variant of."""
    words = count_words(table(spark, root, "documents")).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    return group_variants(stored_copy(words, "words"))


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest inner products of every hundredth vector with all others, in whole numbers."""
    rows = stored_copy(whole_vectors(table(spark, root, "embeddings")), "whole-vectors")
    return top_scores(rows, rows.where("id % 100 = 0"))
