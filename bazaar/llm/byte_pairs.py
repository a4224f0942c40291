"""Byte-level BPE encoding and decoding of whole tables.

Texts are cut at single spaces, which no match of the split pattern crosses, and each distinct
piece is encoded once per task. New pieces are encoded together by replaying the merges over
all of them: an index from place to merge is worked off in rank order, and each merge updates only
the neighbours of the places it touches. Null texts count as empty.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame

from bazaar.llm.texts import map_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SPACE_RUN = re.compile(r"\s | \s")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their merge ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


NONE = 1 << 40


class Merges:
    """Replays the merges of a vocabulary over many words at once.

    An index holds, for every place in every word, the merge that applies there. Each round takes
    the lowest-ranked merge of each word (merges of different words never meet), applies it
    wherever it stands in the word, and looks up again only the neighbours that it touched.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        made = {ranks[token[:i]] << 20 | ranks[token[i:]]: rank for token, rank in ranks.items()
                for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(made), np.int64)
        self.results = np.array([made[pair] for pair in self.pairs.tolist()], np.int64)

    def made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of neighbours makes, or NONE."""
        pairs = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.results[at], NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, each merged on its own, and where each word's ids end."""
        ids = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        merge = np.full(len(ids), NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        merge[inner] = self.made(ids[inner], ids[inner + 1])
        done_ids, done_words = [ids[:0]], [word[:0]]
        while len(ids):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(start, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(merge, start), size)
            going = lowest < NONE
            if not going.all():
                done_ids.append(ids[~going])
                done_words.append(word[~going])
                ids, word, merge, lowest = ids[going], word[going], merge[going], lowest[going]
                if not len(ids):
                    break
            ids, word, merge = self.apply(ids, word, merge, np.flatnonzero(merge == lowest))
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_ids)[order], np.cumsum(np.bincount(word, minlength=len(words)))

    def apply(self, ids: np.ndarray, word: np.ndarray, merge: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge the pairs that start at these places, which hold one merge per word."""
        again = np.append(False, word[at[1:]] == word[at[:-1]])
        if again.any():
            # Of overlapping places take every other one.
            chained = np.append(False, at[1:] == at[:-1] + 1)
            number = np.arange(len(at))
            even = (number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0
            at, again = at[even], again[even]
            # Where a merge opens one that ranks before it, that one precedes the word's other places.
            made, end = merge[at], len(ids) - 1
            opened = np.minimum(self.made(made, ids[np.minimum(at + 2, end)]), self.made(ids[np.maximum(at - 1, 0)], made))
            early = np.minimum(opened, self.made(made, made)) <= made
            at = at[~(again & np.isin(word[at], word[at[early]]))]
        ids[at] = merge[at]
        stays = np.ones(len(ids), bool)
        stays[at + 1] = False
        at = at - np.arange(len(at))
        ids, word, merge = ids[stays], word[stays], merge[stays]
        merge[at] = NONE
        touched = np.concatenate([at, at[at > 0] - 1])
        touched = touched[touched < len(ids) - 1]
        touched = touched[word[touched] == word[touched + 1]]
        merge[touched] = self.made(ids[touched], ids[touched + 1])
        return ids, word, merge


def gather(ids: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries with these numbers one after another, and where each entry's ids end."""
    stop = ends[numbers]
    start = np.append(0, ends)[numbers]
    to = np.cumsum(stop - start)
    return ids[np.repeat(stop - to, stop - start) + np.arange(to[-1] if len(to) else 0)], to


class PieceEncoder:
    """Encodes texts from the ids of their pieces, remembering up to ``most`` distinct ones.

    ``encode`` turns a list of distinct pieces into all their ids and where each piece's ids end.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 300_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str | tuple[str], int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids end."""
        if len(self.numbers) > self.most:
            self.clear()
        pieces: list[str | tuple[str]] = []
        sizes = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = BETWEEN_WORDS.split(text) if SPACE_RUN.search(text) else text.split(" ")
            sizes[i] = len(own)
            own[0] = (own[0],)  # the first piece has no space before it
            pieces += own
        new = list(set(pieces).difference(self.numbers))
        if new:
            ids, ends = self.encode([p[0] if type(p) is tuple else " " + p for p in new])
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.ends = np.concatenate([self.ends, ends + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        ids, ends = gather(self.ids, self.ends, np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)))
        return ids, np.append(0, ends)[np.cumsum(sizes)]


def piece_encoder(ranks: dict[bytes, int]) -> PieceEncoder:
    """An encoder by merge ranks whose pieces are first cut by the split pattern."""
    merges, pattern = Merges(ranks), regex.compile(SPLIT)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words: dict[str, int] = {}
        sizes, numbers = [], []
        for piece in pieces:
            own = pattern.findall(piece)
            sizes.append(len(own))
            numbers += [words.setdefault(w, len(words)) for w in own]
        ids, ends = gather(*merges.encode([w.encode("utf-8", "replace") for w in words]), np.array(numbers, np.int64))
        return ids, np.append(0, ends)[np.cumsum(sizes)]
    return PieceEncoder(encode)


def decode(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ids' number and digest, and the digest of the bytes decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary, under 1 MB

    def prepare():
        encoder = piece_encoder(shared.value)
        tokens = [token for token, _ in sorted(shared.value.items(), key=lambda item: item[1])]

        def make(texts: list[str]):
            ids, ends = encoder(texts)
            own = np.split(ids.astype("<u4"), ends[:-1])
            return ([len(x) for x in own], [hashlib.sha256(x.tobytes()).hexdigest() for x in own],
                    [hashlib.sha256(decode(x, tokens)).hexdigest() for x in own])
        return make

    return map_texts(docs, text, [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")], prepare, keep)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        encoder = piece_encoder(shared.value)

        def make(texts: list[str]):
            ids, ends = encoder(texts)
            return [np.split(ids.astype(np.int64), ends[:-1])]
        return make

    return map_texts(docs, text, [("ids", "array<bigint>")], prepare, keep)
