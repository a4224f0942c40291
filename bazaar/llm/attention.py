"""A small causal self-attention model of subword ids, trained and run in numpy.

One attention head reads 32 ids and predicts each next id for the last 24 places; windows overlap by
the other 8, so every id is predicted once with 9 to 32 ids before it. An id is predicted in two steps:
its class, then its number within the class. Frequent ids are classes of their own, and the rarer the
ids of a class, the more it holds, so that few numbers are compared for most ids. The 2,048 most frequent
ids have a number each; the others share as many numbers and are told apart by their frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

CONTEXT, TARGETS, WIDTH = 8, 24, 16
NUMBERS, OWN, SHARED = 4096, 48, 16
CLASSES = OWN + SHARED
STARTS = np.geomspace(OWN, NUMBERS, SHARED + 1).round().astype(np.int64)  # first numbers of the shared classes
CLASS = np.append(np.arange(OWN), np.repeat(np.arange(OWN, CLASSES), np.diff(STARTS)))
CAUSAL = np.where(np.arange(CONTEXT + TARGETS) <= np.arange(CONTEXT, CONTEXT + TARGETS)[:, None], 0, -1e9).astype(np.float32)
SHAPES = {"embed": (NUMBERS, WIDTH), "place": (CONTEXT + TARGETS, WIDTH), "mix": (WIDTH, 3 * WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,),
          "member": (NUMBERS, WIDTH), "member_bias": (NUMBERS,)}


@dataclass(frozen=True)
class Vocabulary:
    """Each id's number, class, and log probability within its number. The last id ends texts."""

    inputs: np.ndarray
    classes: np.ndarray
    within: np.ndarray
    priors: dict[str, np.ndarray]

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        numbers = np.where(rank < NUMBERS // 2, rank, NUMBERS // 2 + rank % (NUMBERS // 2))
        share = counts + 0.1
        total = np.bincount(numbers, share, NUMBERS)
        some = np.maximum(total, 1e-9)  # small vocabularies leave numbers unused
        whole = np.bincount(CLASS, some, CLASSES)
        priors = {"bias": np.log(whole / whole.sum()).astype(np.float32), "member_bias": np.log(some / whole[CLASS]).astype(np.float32)}
        return cls(numbers, CLASS[numbers], np.log(share / total[numbers]).astype(np.float32), priors)


def windows(ids: np.ndarray, ends: np.ndarray, closing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input ids and target ids (-1: none) of each window, and the text it belongs to.

    Texts are given one after another; each is opened and closed by ``closing``.
    """
    sizes = np.diff(np.append(0, ends))
    padded = np.full(len(ids) + (CONTEXT + 2) * len(sizes) + 2 * TARGETS, closing)
    starts = np.append(0, ends)[:-1] + np.arange(len(sizes)) * (CONTEXT + 2) + CONTEXT + 1
    padded[np.arange(len(ids)) + np.repeat(starts - np.append(0, ends)[:-1], sizes)] = ids
    count = sizes // TARGETS + 1
    owner = np.repeat(np.arange(len(sizes)), count)
    step = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * TARGETS
    target = (starts[owner] + step)[:, None] + np.arange(TARGETS)
    real = step[:, None] + np.arange(TARGETS) <= sizes[owner][:, None]
    source = (starts[owner] + step - CONTEXT - 1)[:, None] + np.arange(CONTEXT + TARGETS)
    return padded[source], np.where(real, padded[target], -1), owner


def first_weights(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Weights that predict the ids' overall frequencies."""
    random = np.random.default_rng(3)
    made = {name: random.normal(0, 0.25, shape).astype(np.float32) for name, shape in SHAPES.items()}
    made["mix"][:, :WIDTH] *= WIDTH ** -0.5  # queries
    return made | {name: np.zeros(SHAPES[name], np.float32) for name in ("out", "member")} | vocabulary.priors


def forward(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Exponential class scores and the state at the target places, and what the gradient needs."""
    x = w["embed"][inputs]
    x += w["place"]
    mixed = (x.reshape(-1, WIDTH) @ w["mix"]).reshape(*inputs.shape, 3 * WIDTH)
    query, key, value = mixed[:, CONTEXT:, :WIDTH], mixed[:, :, WIDTH:2 * WIDTH], mixed[:, :, 2 * WIDTH:]
    weight = np.matmul(query, key.transpose(0, 2, 1))
    weight += CAUSAL
    exponentials(weight)
    weight /= (weight @ np.ones(CONTEXT + TARGETS, np.float32))[:, :, None]
    state = np.matmul(weight, value)
    state += x[:, CONTEXT:]
    state = state.reshape(-1, WIDTH)
    scores = state @ w["out"]
    scores += w["bias"]
    return exponentials(scores), state, (x, query, key, value, weight)


def exponentials(scores: np.ndarray) -> np.ndarray:
    """In place; scores too high for single precision are cut."""
    return np.exp(np.minimum(scores, 60, out=scores), out=scores)


def members(w: dict[str, np.ndarray], state: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
    """For each shared class: its places, its numbers, their probabilities at each place, and which one stands there."""
    order = np.argsort(numbers)
    for (start, end), (first, last) in zip(pairwise(STARTS), pairwise(np.searchsorted(numbers, STARTS, sorter=order))):
        if first < last:
            at, own = order[first:last], slice(start, end)
            found = state[at] @ w["member"][own].T
            found += w["member_bias"][own]
            exponentials(found)
            found /= (found @ np.ones(end - start, np.float32))[:, None]
            yield at, own, found, numbers[at] - start


def gradient(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log probability of the target numbers (-1: none)."""
    error, state, (x, query, key, value, weight) = forward(w, inputs)
    targets = targets.ravel()
    at = np.flatnonzero(targets >= 0)
    part = np.float32(1 / max(1, len(at)))
    error *= ((targets >= 0) * part / (error @ np.ones(CLASSES, np.float32)))[:, None]
    error[at, CLASS[targets[at]]] -= part
    d_state = error @ w["out"].T
    d_member, d_member_bias = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
    for places, own, wrong, right in members(w, state, targets):
        wrong[np.arange(len(right)), right] -= 1
        wrong *= part
        d_member[own], d_member_bias[own] = wrong.T @ state[places], wrong.sum(axis=0)
        d_state[places] += wrong @ w["member"][own]
    d_out, d_state = state.T @ error, d_state.reshape(len(inputs), TARGETS, WIDTH)
    d_score = np.matmul(d_state, value.transpose(0, 2, 1))
    d_score *= weight
    d_score -= weight * (d_score @ np.ones(CONTEXT + TARGETS, np.float32))[:, :, None]
    d_mixed = np.zeros((*inputs.shape, 3 * WIDTH), np.float32)
    np.matmul(d_score, key, out=d_mixed[:, CONTEXT:, :WIDTH])
    np.matmul(d_score.transpose(0, 2, 1), query, out=d_mixed[:, :, WIDTH:2 * WIDTH])
    np.matmul(weight.transpose(0, 2, 1), d_state, out=d_mixed[:, :, 2 * WIDTH:])
    d_mixed = d_mixed.reshape(-1, 3 * WIDTH)
    d_x = (d_mixed @ w["mix"].T).reshape(x.shape)
    d_x[:, CONTEXT:] += d_state
    places = inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    d_embed = np.bincount(places.ravel(), d_x.ravel(), NUMBERS * WIDTH).reshape(NUMBERS, WIDTH).astype(np.float32)
    return {"embed": d_embed, "place": d_x.sum(axis=0), "mix": x.reshape(-1, WIDTH).T @ d_mixed, "out": d_out, "bias": error.sum(axis=0),
            "member": d_member, "member_bias": d_member_bias}


def train(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """One pass of Adam over the windows in random order, with a falling rate. Few windows are taken in smaller steps."""
    batch = min(128, max(32, len(inputs) // 800))
    rate = 0.02 * (batch / 128) ** 0.5
    w = {name: value.copy() for name, value in w.items()}
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    order = np.random.default_rng(seed).permutation(len(inputs))
    steps = range(0, len(order), batch)
    for step, start in enumerate(steps, 1):
        chosen = order[start:start + batch]
        pace = rate * (1 - (step - 1) / len(steps)) / (1 - 0.9 ** step)
        for name, slope in gradient(w, inputs[chosen], targets[chosen]).items():
            mean[name] *= 0.9
            mean[name] += 0.1 * slope
            slope *= slope
            slope *= 0.01
            square[name] *= 0.99
            square[name] += slope
            np.sqrt(square[name], out=slope)
            slope *= (1 - 0.99 ** step) ** -0.5
            slope += 1e-6
            np.divide(mean[name], slope, out=slope)
            slope *= pace
            w[name] -= slope
    return w


@dataclass(frozen=True)
class AttentionModel:
    vocabulary: Vocabulary
    weights: dict[str, np.ndarray]

    def with_weights(self, weights: dict[str, np.ndarray]) -> AttentionModel:
        return replace(self, weights=weights)

    def log10(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, its end included."""
        own, closing = self.vocabulary, len(self.vocabulary.inputs) - 1
        total = np.zeros(len(ends))
        source, target, owner = windows(ids, ends, closing)
        for start in range(0, len(owner), 128):  # few enough to stay in the processor's cache
            part = slice(start, start + 128)
            scores, state, _ = forward(self.weights, own.inputs[source[part]])
            goal = target[part].ravel()
            found = scores[np.arange(len(goal)), own.classes[goal]] / (scores @ np.ones(CLASSES, np.float32))
            found = np.log(np.maximum(found, 1e-37)).astype(np.float64) + own.within[goal]
            for places, _, likely, right in members(self.weights, state, np.where(goal >= 0, own.inputs[goal], -1)):
                found[places] += np.log(np.maximum(likely[np.arange(len(right)), right], 1e-37))
            found[goal < 0] = 0
            sums = np.bincount(np.repeat(owner[part] - owner[start], TARGETS), found)
            total[owner[start]:owner[start] + len(sums)] += sums
        return total / np.log(10)
