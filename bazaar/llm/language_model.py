"""Scoring texts by two language models learnt from the table's training rows.

The base model counts words: a token's probability is its smoothed share of all training tokens.
Texts are read once, in blocks of a few megabytes; each block asks once for the corpus-wide count of
each of its distinct words, so a word travels once per block and not once per occurrence. Answers
come back only for words that other blocks hold too.

The second model is the causal self-attention model of ``attention``. It learns from every window of
every training text: tasks train copies on their share, and the copies' weights are averaged after
each round. A task's share is what it reads of the stored token ids, so none are shuffled.

Words are compared by 62-bit hashes. Null texts count as empty. Rows with a null key are scored and
not learnt from.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.attention import SHAPES, AttentionModel, Vocabulary, first_weights, train, windows
from bazaar.llm.byte_pairs import SPLIT
from bazaar.llm.texts import blocks, word_hash
from bazaar.session import stored_copy

REPLICA_TOKENS = 500_000
BLOCK_BYTES = 6_000_000  # larger blocks hold fewer distinct words a megabyte
ID = np.uint16  # stores ids of vocabularies up to 65,536 tokens
CARRIED = ("block", "keys", "held", "sizes", "steps", "times", "ends", "trained")
BLOCKS = {"keys": pa.list_(pa.int64()), "held": pa.list_(pa.bool_()), "sizes": pa.list_(pa.int64()), "ids": pa.binary(), "id_ends": pa.binary(),
          "steps": pa.binary(), "times": pa.binary(), "ends": pa.binary(), "words": pa.list_(pa.int64()), "trained": pa.list_(pa.int32())}
SCORED = {"key": pa.int64(), "held_out": pa.bool_(), "words": pa.int64(), "known": pa.int64(), "logs": pa.float64(), "distinct": pa.float64(), "score": pa.float64()}


def encoded(encoding: tiktoken.Encoding, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and where each text's ids end."""
    ids = [encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.cumsum([len(x) for x in ids], dtype=np.int64)


def read_texts(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Stored blocks of the texts in ``rows`` (key, held, text): their token ids and their words."""
    if len(ranks) > 1 << 16:
        raise ValueError("the vocabulary has more than 65,536 tokens")
    shared = rows.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary, under 1 MB

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        for block in blocks(batches, "text", BLOCK_BYTES):
            texts, held = [t or "" for t in block.column("text").to_pylist()], block.column("held").to_pylist()
            ids, ends = encoded(encoding, texts)
            made = {"keys": block.column("key").to_pylist(), "held": held, "ids": ids.astype(ID).tobytes(), "id_ends": ends.tobytes(),
                    **count_words(texts, ~np.array(held))}
            yield pa.RecordBatch.from_arrays([pa.array([made[name]], kind) for name, kind in BLOCKS.items()], names=list(BLOCKS))

    schema = ("keys array<bigint>, held array<boolean>, sizes array<bigint>, ids binary, id_ends binary, steps binary, times binary, "
              "ends binary, words array<bigint>, trained array<int>")
    return stored_copy(rows.mapInArrow(read, schema).withColumn("block", F.monotonically_increasing_id()), "blocks", "zstd", large_rows=True)


def train_attention(read: DataFrame, size: int, rounds: int = 1) -> AttentionModel:
    """Learn from every text of the blocks ``read`` that isn't held out; ids are below ``size``."""
    spark = read.sparkSession

    def learnt_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for held, ids, ends in zip(*(batch.column(i).to_pylist() for i in range(3))):
                sizes, learns = np.diff(np.frombuffer(ends, np.int64), prepend=0), ~np.array(held)
                yield np.frombuffer(ids, ID)[np.repeat(learns, sizes)].astype(np.int64), np.cumsum(sizes[learns])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for ids, ends in learnt_ids(batches):
            total += np.bincount(ids, minlength=len(total))
            total[-1] += len(ends)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["id", "n"])

    read = read.select("held", "ids", "id_ends")
    counts = np.zeros(size + 1)
    for id_, n in read.mapInArrow(tally, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect():  # one row per id
        counts[id_] = n
    vocabulary = Vocabulary.of(counts)
    model = AttentionModel(vocabulary, first_weights(vocabulary))
    dealt = read.coalesce(max(1, int(counts.sum() // REPLICA_TOKENS)))  # small tables train few copies
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, weights, seen = start.value.vocabulary, start.value.weights, 0
            held: list[tuple[np.ndarray, np.ndarray]] = []

            def step(weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
                source, target = (np.concatenate(x) for x in zip(*held))
                held.clear()
                return train(weights, source, target, seed=turn)

            for ids, ends in learnt_ids(batches):
                source, target, _ = windows(ids, ends, len(own.inputs) - 1)
                held.append((own.inputs[source], np.where(target >= 0, own.inputs[target], -1)))
                seen += len(source)
                if sum(len(x) for x, _ in held) > 100_000:
                    weights = step(weights)
            if held:
                weights = step(weights)
            if seen:
                flat = np.concatenate([weights[name].ravel() for name in SHAPES]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), float(seen)))], names=["at", "weight", "seen"])

        learnt = dealt.mapInArrow(learn, "at bigint, weight double, seen double").groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("w"))
        flat = np.array([row.w for row in sorted(learnt.collect())], np.float32)  # one row per weight of the model
        if not len(flat):
            break
        cuts = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])[:-1]
        model = model.with_weights({name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, cuts))})
    return model


def count_words(texts: list[str], learnt: np.ndarray) -> dict[str, object]:
    """Words per text, each text's distinct words with their number of times, and the block's distinct words.

    Words are numbered, and each number is given by its step from the one before: small values take less room.
    """
    index: dict[bytes, int] = defaultdict(count().__next__)  # numbers words in order of appearance
    numbers, times, sizes = [], [], []
    trained = np.zeros(0, np.int64)
    for text, learns in zip(texts, learnt):
        words = text.encode("utf-8", "replace").lower().split()
        own, n = np.unique(np.fromiter(map(index.__getitem__, words), np.int32, len(words)), return_counts=True)
        if len(index) > len(trained):
            trained = np.concatenate([trained, np.zeros(len(index), np.int64)])
        if learns:
            trained[own] += n
        numbers.append(own)
        times.append(n.astype(np.int32))
        sizes.append(len(words))
    return {"sizes": sizes, "steps": np.diff(np.concatenate(numbers), prepend=np.int32(0)).tobytes(), "times": np.concatenate(times).tobytes(),
            "ends": np.cumsum([len(x) for x in numbers], dtype=np.int64).tobytes(), "words": [word_hash(w) for w in index],
            "trained": trained[:len(index)].astype(np.int32)}


def score_texts(docs: DataFrame, held_out: Column, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: key, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities; rows where ``held_out`` is true are not learnt from.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(held_out, F.lit(True)).alias("held"), F.col(text).alias("text"))
    read_blocks = read_texts(rows, ranks)
    model = spark.sparkContext.broadcast(train_attention(read_blocks, len(ranks)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, ends = (np.frombuffer(batch.column(name)[at].as_py(), kind) for name, kind in (("ids", ID), ("id_ends", np.int64)))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 1).select(list(CARRIED)).columns, pa.array([model.value.log10(ids, ends)])],
                                                 names=[*CARRIED, "scores"])

    asked = read_blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "x"))
    whole = Window.partitionBy("word")  # a row per block at most
    counts = asked.select("block", "place", F.col("x.words").alias("word"), F.col("x.trained").alias("n")).select(
        "block", "place", F.sum("n").over(whole).alias("count"), F.count("*").over(whole).alias("asked")).where("asked > 1")

    def look_up(own: pa.Table, found: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        count = np.array(row["trained"], np.int64)  # right for words of this block only
        asked = np.ones(len(count))
        place = found.column("place").to_numpy()
        count[place], asked[place] = found.column("count").to_numpy(), found.column("asked").to_numpy()
        distinct = (1 / asked[count > 0]).sum()
        numbers, times, ends = np.cumsum(np.frombuffer(row["steps"], np.int32)), np.frombuffer(row["times"], np.int32), np.frombuffer(row["ends"], np.int64)
        owner = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
        many = len(ends)
        made = {"key": row["keys"], "held_out": row["held"], "words": row["sizes"],
                "known": np.bincount(owner, times * (count[numbers] > 0), many).astype(np.int64),
                "logs": np.bincount(owner, times * np.log10(count[numbers] + 1.0), many),
                "distinct": np.append(distinct, np.zeros(many - 1)), "score": row["scores"]}
        return pa.table([pa.array(made[name], kind) for name, kind in SCORED.items()], names=list(SCORED))

    left = read_blocks.select(*CARRIED, "ids", "id_ends").mapInArrow(score, ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in read_blocks.select(*CARRIED).schema) + ", scores array<double>")
    scored = stored_copy(left.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        look_up, "key bigint, held_out boolean, words bigint, known bigint, logs double, distinct double, score double"), "scored")
    texts, words, distinct = scored.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("words"))), F.lit(0)),
                                        F.coalesce(F.sum("distinct"), F.lit(0.0))).first()
    total, distinct, end = words + texts, round(distinct) + (texts > 0), float(np.log10(texts + 1))
    return scored.select(
        F.col("key").alias(key), "held_out", (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + end - (F.col("words") + 1) * float(np.log10(total + distinct + 1))).alias("base_score"), "score")
