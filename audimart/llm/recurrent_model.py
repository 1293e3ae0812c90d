"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Input to each step is a word: how much more often labelled-1 texts had the
word itself, and how much more often they had words that begin with the same
characters, for several numbers of characters. Vectors learned for each word
would be more usual, but with a few thousand labelled texts they learn those
by heart. Texts are read as windows of :data:`WINDOW` words, each half covered
by the next one, and a text scores as its highest window. Only texts carry labels, so training repeats two steps:
find each text's highest window, then fit the network to those windows.
"""

from __future__ import annotations

import string
from itertools import chain

import numpy as np
import xxhash

WINDOW = 24
STRIDE = 12
HIDDEN = 8

# Bytes at a word's start that count as its stem; inflected and compound words share them.
STEMS = range(4, 9)

# An odd number that spreads the bytes of a stem over its digest.
MIX = np.uint64(0x9E3779B97F4A7C15)

# Standard errors by which log odds are drawn towards 0.
DOUBT = 2.5

# Windows scored in one numpy step.
BATCH = 4096

_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str | None) -> list[bytes]:
    """A text's words in UTF-8, with A-Z in lower case and without ASCII punctuation."""
    return (text or "").encode().lower().translate(_BLANKS).split()


class Words:
    """Distinct words of a batch of texts as numbers, and each text's windows over them."""

    def __init__(self, texts: list[str | None]):
        number: dict[bytes, int] = {}
        rows = [[number.setdefault(w, len(number)) for w in words_of(t)] for t in texts]
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.flat = np.fromiter(chain.from_iterable(rows), np.int32, int(self.lengths.sum()))
        self.names = list(number)
        # Digests of each word and of its first characters, or 0 where it has fewer.
        letters = np.frombuffer(b"".join(w + b"\0" for w in number), np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, number), np.int64, len(number))
        first, stem = np.cumsum(sizes + 1) - (sizes + 1), np.zeros(len(number), np.uint64)
        parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))]
        for k in range(max(STEMS)):
            stem = (stem ^ letters[first + np.minimum(k, sizes)]) * MIX
            if k + 1 in STEMS:
                parts.append(np.where(k < sizes, stem ^ stem >> np.uint64(29), 0))
        self.parts = np.stack(parts)
        # Windows start every STRIDE words until one reaches the text's end; a text without words has one empty window.
        per_text = np.maximum(1, -(-(self.lengths - WINDOW) // STRIDE) + 1)
        self.text = np.repeat(np.arange(len(texts)), per_text)
        self.first_window = np.cumsum(per_text) - per_text
        offset = (np.arange(len(self.text)) - np.repeat(self.first_window, per_text)) * STRIDE
        self.start = np.repeat(np.cumsum(self.lengths) - self.lengths, per_text) + offset
        self.length = np.clip(np.repeat(self.lengths, per_text) - offset, 0, WINDOW)

    def windows(self, which: np.ndarray) -> np.ndarray:
        """Word numbers of the given windows, shifted by one: 0 is the place after a text's end."""
        at = self.start[which, None] + np.arange(WINDOW)
        there = np.arange(WINDOW) < self.length[which, None]
        if not len(self.flat):
            return np.zeros(there.shape, np.int64)
        return np.where(there, self.flat[np.minimum(at, len(self.flat) - 1)] + 1, 0)

    def window_texts(self, which: np.ndarray) -> list[str]:
        """The words of the given windows as texts."""
        return [b" ".join(self.names[k - 1] for k in row if k).decode() for row in self.windows(which).tolist()]


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sure_odds(without: np.ndarray, have: np.ndarray, prior: float) -> np.ndarray:
    """Log odds of label 1, less ``DOUBT`` standard errors and 0 where that leaves nothing.

    Chance alone gives a word seen in three texts higher odds than a telling one seen in a hundred.
    """
    without, have = without + 0.5, have + 0.5
    odds = np.log(have / without * (1 - prior) / prior)
    return (np.sign(odds) * np.maximum(0, np.abs(odds) - DOUBT * np.sqrt(1 / have + 1 / without))).astype(np.float32)


class RecurrentModel:
    """Weights, scoring and training."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)

        def some(*shape, scale):
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "in": some(1 + len(STEMS), 6 * HIDDEN, scale=0.3),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "forth": some(HIDDEN, 3 * HIDDEN, scale=0.3),
            "back": some(HIDDEN, 3 * HIDDEN, scale=0.3),
            "attend": some(2 * HIDDEN, scale=0.3),
            "out": some(2 * HIDDEN, scale=0.3),
            "level": np.zeros(1, np.float32),
        }
        self.telling, self.odds = np.zeros(1, np.uint64), np.zeros(1, np.float32)
        self.scale, self.shift = 1.0, 0.0

    def _inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Input vector per distinct word, and the steps' share of it; row 0 stands for no word."""
        vectors = np.zeros((len(words.names) + 1, 1 + len(STEMS)), np.float32)
        place = np.minimum(np.searchsorted(self.telling, words.parts), len(self.telling) - 1)
        vectors[1:] = np.where(self.telling[place] == words.parts, self.odds[place], 0).T
        return vectors, vectors @ self.weights["in"] + self.weights["bias"]

    def _run(self, steps: np.ndarray, hidden: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each step; ``steps`` is (time, window, 3 * HIDDEN)."""
        state = np.zeros((steps.shape[1], HIDDEN), np.float32)
        states = np.empty((*steps.shape[:2], HIDDEN), np.float32)
        for t, x in enumerate(steps):
            pushed = state @ hidden
            gates = _gate(x[:, : 2 * HIDDEN] + pushed[:, : 2 * HIDDEN])
            hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(x[:, 2 * HIDDEN :] + reset * pushed[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, hold, reset, fresh, pushed[:, 2 * HIDDEN :]))
            state = fresh + hold * (state - fresh)
            states[t] = state
        return states

    def _forward(self, numbers: np.ndarray, projected: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One raw score per window."""
        w = self.weights
        steps = projected[numbers.T]
        forth, back = ([], []) if keep is not None else (None, None)
        states = np.concatenate(
            [
                self._run(steps[:, :, : 3 * HIDDEN], w["forth"], forth),
                self._run(steps[::-1, :, 3 * HIDDEN :], w["back"], back)[::-1],
            ],
            axis=2,
        )
        urge = states @ w["attend"] + np.where(numbers.T > 0, 0, -30).astype(np.float32)
        share = np.exp(urge - urge.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep |= {"forth": forth, "back": back, "states": states, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["level"][0]

    def window_scores(self, words: Words) -> np.ndarray:
        _, projected = self._inputs(words)
        count = len(words.start)
        parts = [self._forward(words.windows(np.arange(k, min(k + BATCH, count))), projected) for k in range(0, count, BATCH)]
        return np.concatenate(parts) if parts else np.empty(0, np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 per text: that of its highest window."""
        if not texts:
            return np.empty(0)
        words = Words(texts)
        best = np.maximum.reduceat(self.window_scores(words), words.first_window).astype(np.float64)
        return 1 / (1 + np.exp(-(best * self.scale + self.shift)))

    def _gradients(self, words: Words, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, keep, numbers = self.weights, {}, words.windows(np.arange(len(words.start)))
        vectors, projected = self._inputs(words)
        raw = self._forward(numbers, projected, keep)
        error = ((_gate(raw) - labels) / len(labels)).astype(np.float32)
        states, share = keep["states"], keep["share"]
        to_pooled = error[:, None] * w["out"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, states)
        to_urge = share * (to_share - (share * to_share).sum(0))
        to_states = share[:, :, None] * to_pooled + to_urge[:, :, None] * w["attend"]
        found = {"out": keep["pooled"].T @ error, "level": np.array([error.sum()]), "attend": np.einsum("tb,tbh->h", to_urge, states)}
        to_steps = []
        for name, upstream in (("forth", to_states[:, :, :HIDDEN]), ("back", to_states[::-1, :, HIDDEN:])):
            total, carried, steps = np.zeros_like(w[name]), 0.0, []
            for (state, hold, reset, fresh, pushed), arriving in zip(reversed(keep[name]), upstream[::-1], strict=True):
                to_state = arriving + carried
                to_fresh = to_state * (1 - hold) * (1 - fresh * fresh)
                to_hold = to_state * (state - fresh) * hold * (1 - hold)
                to_reset = to_fresh * pushed * reset * (1 - reset)
                to_pushed = np.hstack([to_hold, to_reset, to_fresh * reset])
                total += state.T @ to_pushed
                carried = to_state * hold + to_pushed @ w[name].T
                steps.append(np.hstack([to_hold, to_reset, to_fresh]))
            found[name] = total
            to_steps.append(np.stack(steps[::-1] if name == "forth" else steps))
        to_projected = np.zeros_like(projected)
        np.add.at(to_projected, numbers.T, np.concatenate(to_steps, axis=2))
        found |= {"in": vectors.T @ to_projected, "bias": to_projected.sum(0)}
        return found

    def fit(self, texts: list[str | None], labels: np.ndarray, turns: int = 5, steps: int = 80, batch: int = 256) -> RecurrentModel:
        """Train on texts with labels 0 and 1; every fourth of each label only calibrates the scores."""
        labels = labels.astype(np.float32)
        if len(set(labels.tolist())) < 2:
            self.scale, self.shift = 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
            return self
        place = np.where(labels > 0, np.cumsum(labels > 0), np.cumsum(labels == 0))
        learn, check = np.flatnonzero(place % 4 > 0), np.flatnonzero(place % 4 == 0)
        self._count([texts[i] for i in learn], labels[learn])
        words = Words([texts[i] for i in learn])
        wanted = labels[learn]
        strength = self._inputs(words)[0].max(1)
        best_first = np.concatenate(
            [
                np.partition(strength[words.windows(np.arange(k, min(k + BATCH, len(words.start))))], -2, axis=1)[:, -2:].sum(1)
                for k in range(0, len(words.start), BATCH)
            ]
        )
        draw, halves = np.random.default_rng(11), np.repeat(np.float32([0, 1]), batch // 2)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        done, clean = 0, []
        for turn in range(turns):
            scores = best_first if turn == 0 else self.window_scores(words)
            order = np.lexsort((scores, words.text))
            top = words.window_texts(order[np.r_[words.first_window[1:], len(order)] - 1])
            # Windows of clean texts stay, so that none that once misled the network does so again.
            clean += [window for window, label in zip(top, wanted, strict=True) if label == 0]
            marked = [window for window, label in zip(top, wanted, strict=True) if label == 1]
            for _ in range(steps):
                done += 1
                part = [pool[k] for pool in (clean, marked) for k in draw.integers(len(pool), size=batch // 2)]
                for name, g in self._gradients(Words(part), halves).items():
                    first, second = moments[name]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    self.weights[name] -= 0.01 * (first / (1 - 0.9**done)) / (np.sqrt(second / (1 - 0.99**done)) + 1e-6)
        self._calibrate([texts[i] for i in check], labels[check])
        return self

    def _count(self, texts: list[str | None], labels: np.ndarray) -> None:
        """Keep the words and stems that say something about the label, by the texts that have them."""
        seen = [[np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
        for text, label in zip(texts, labels.astype(int).tolist(), strict=True):
            seen[label].append(np.unique(Words([text]).parts))
        digests, which = np.unique(np.concatenate(seen[0] + seen[1]), return_inverse=True)
        split = sum(map(len, seen[0]))
        counts = [np.bincount(part, minlength=len(digests)) for part in (which[:split], which[split:])]
        odds = _sure_odds(*counts, labels.mean())
        kept = np.flatnonzero((odds != 0) & (digests > 0))
        if len(kept):
            self.telling, self.odds = digests[kept], odds[kept]

    def _calibrate(self, texts: list[str | None], labels: np.ndarray) -> None:
        """Fit scale and shift of the raw scores by Newton steps, held near 1 and 0."""
        words = Words(texts)
        raw = np.maximum.reduceat(self.window_scores(words), words.first_window).astype(np.float64)
        inputs, rest = np.stack([raw, np.ones_like(raw)], 1), np.array([1.0, 0.0])
        found = rest.copy()
        for _ in range(30):
            chance = _gate(inputs @ found)
            slope = inputs.T @ (labels - chance) - 0.5 * (found - rest)
            curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.5 * np.eye(2)
            found = found + np.clip(np.linalg.solve(curve, slope), -1, 1)
        self.scale, self.shift = max(0.01, float(found[0])), float(found[1])
