"""Quality rules: fixed limits on repetition and length, then a calibrated classifier.

The classifier is a logistic regression over hashed words, word pairs and byte triples. It
is fitted on labelled rows, its scores are turned into probabilities on rows kept apart from the fit,
and a document is kept when its probability reaches a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cairn.llm.linear import fit_linear, followed, logistic, mean_features, mean_scores, sample_features
from cairn.llm.words import Words, annotate, hash_spans, mix, per_text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.2

RESULT = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, probability double, kept boolean")

_SLOT_BITS = 12
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _slots(words: Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Offsets, positions and slots of the words, the word pairs and the byte triples of each text."""
    first, pairs = words.runs(hashes, 2)
    second = followed(words.data, words.offsets)
    triples = sum(b.astype(np.uint32) << np.uint32(s) for b, s in ((words.data, 16), (second, 8), (followed(second, words.offsets), 0)))
    return [
        (words.offsets, words.starts, (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)),
        (words.offsets, words.starts[first], (pairs >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)),
        (words.offsets, np.arange(len(words.data)), (triples * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)),
    ]


def _features(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    return np.concatenate([mean_features(*part, 1 << _SLOT_BITS) for part in _slots(words, words.hashes())], axis=1)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    intercept: float
    slope: float
    shift: float
    """The probability of a score s is 1 / (1 + exp(-(slope * s + shift)))."""

    def probability(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        parts = zip(_slots(words, hashes), self.weights.reshape(-1, 1 << _SLOT_BITS, 1), strict=True)
        score = sum(mean_scores(*slots, weights) for slots, weights in parts)
        return 1 / (1 + np.exp(-np.clip(self.slope * (score[:, 0] + self.intercept) + self.shift, -50, 50)))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500, key: str = "doc_id",
                        text: str = "text") -> QualityModel:
    """Fit on at most ``per_label`` good and as many bad texts; a fourth of them calibrate.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 bad). Without rows of both labels, every
    text gets probability 1.
    """
    x, label = sample_features(docs, labels, per_label, _features, key, text)
    good = label == "1"
    held = np.zeros(len(x), bool)
    held[np.argsort(good, kind="stable")[::4]] = True
    if min(good[held].sum(), (~good[held]).sum(), good[~held].sum(), (~good[~held]).sum()) == 0:
        return QualityModel(np.zeros(3 << _SLOT_BITS), 0.0, 0.0, 50.0)
    weights, intercept = fit_linear(x, good, logistic, rows=~held)
    score = (x[held] @ weights + intercept)[:, None]
    slope, shift = fit_linear(score, good[held], logistic)
    return QualityModel(weights, intercept, max(0.0, float(slope[0])), shift)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | later, later


def _judge(texts: pa.Array, model: QualityModel) -> list[pa.Array]:
    words = Words(texts)
    hashes, data = words.hashes(), words.data
    char = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))

    full = words.offsets[1:] > words.offsets[:-1]
    bounds = np.unique(np.concatenate((np.flatnonzero(data == 0x0A) + 1, words.offsets[:-1][full])))
    bounds = bounds[bounds < len(data)]
    ends = np.append(bounds[1:], len(data))[: len(bounds)]
    of = np.searchsorted(words.offsets, bounds, "right") - 1
    ends = ends - (data[ends - 1] == 0x0A)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, bounds)
    lines = hash_spans(data, bounds[filled], ends[filled]) ^ mix(of[filled].astype(np.uint64))
    dup_lines = np.bincount(of[filled][_repeated(lines)[1]], minlength=len(texts))

    at, runs = words.runs(hashes, REPEAT_WINDOW)
    at = at[_repeated(runs ^ mix(words.text[at].astype(np.uint64)))[0]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WINDOW, -1)
    repeats = per_text(np.cumsum(edges)[:-1] > 0, words)

    failed = (words.counts < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words.counts)
    probability = model.probability(words, hashes)
    columns = (words.counts, per_text(char[words.ends] - char[words.starts], words), np.diff(symbols[words.offsets]),
               dup_lines, repeats, failed, probability, ~failed & (probability >= MIN_PROBABILITY))
    return [pa.array(c) for c in columns]


def apply_quality_rules(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Judge each whole text; words are separated by ASCII white space.

    Adds ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, how many of
    ``#*$%&|<>``; ``n_dup_lines``, the lines that hold a word and equal an earlier line;
    ``n_repeat_words``, the words in eight-word windows that the text holds twice or more;
    ``base_failed`` (under 20 words, or over 30 % of them repeated); ``probability`` of good
    quality; and ``kept``. Input columns of these names are replaced. A null or empty text has
    no words and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, RESULT, lambda: lambda part: _judge(part.column(text), shared.value), text)
