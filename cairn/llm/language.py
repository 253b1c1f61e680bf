"""Language identification in two steps: the family of languages first, then the language.

A linear support vector machine for each family tells it from all others. Within the chosen
family, one machine for each pair of languages separates the two, and the language that wins
most of its pairs is taken. The features are the shares of a text's letter triples, hashed to a
fixed number of slots; digits, punctuation and case don't count.

The machines choose between the languages they have learnt, whatever the text. Whether a text is in
any of them at all is told by how likely its letter triples are in each.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.linear import fit_linear, followed, mean_features, mean_scores, sample_features, squared_hinge
from cairn.llm.words import annotate, flat_bytes

UNDETERMINED = "und"

# Families of closely related languages by ISO 639-1 code. A language that isn't listed is a
# family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_SLOT_BITS = 13
# Letters keep their lower-case byte, bytes of non-ASCII characters stay, all else is a gap (0).
_LETTERS = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], np.uint32)


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text offsets, and the position and slot of each byte triple around a letter."""
    data, offsets = flat_bytes(texts)
    letters = _LETTERS[data]
    at = np.flatnonzero(letters)
    before = np.append(np.uint32(0), letters)[:-1]
    before[offsets[:-1][offsets[1:] > offsets[:-1]]] = 0
    triples = (before[at] << np.uint32(16)) | (letters[at] << np.uint32(8)) | followed(letters, offsets)[at]
    return offsets, at, (triples * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)


def _features(texts: pa.Array) -> np.ndarray:
    return mean_features(*_triples(texts), 1 << _SLOT_BITS)


@dataclass(frozen=True)
class LanguageModel:
    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    """One column for each family, then one for each pair."""
    intercepts: np.ndarray

    def predict(self, triples: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and a score from 0 to 1. The score is the lesser confidence
        of the two steps; below 0.5, no family accepts the text."""
        margins = mean_scores(*triples, self.weights) + self.intercepts
        names, scores = np.full(len(margins), UNDETERMINED, object), np.zeros(len(margins))
        if not self.families:
            return names, scores
        sure = 1 / (1 + np.exp(-4 * np.clip(margins, -10, 10)))
        chosen = margins[:, : len(self.families)].argmax(axis=1)
        for k, family in enumerate(self.families):
            rows = np.flatnonzero(chosen == k)
            wins, least = np.zeros((len(rows), len(family))), np.ones((len(rows), len(family)))
            for j, (a, b) in enumerate(self.pairs, len(self.families)):
                if a in family:
                    for name, share in ((a, sure[rows, j]), (b, 1 - sure[rows, j])):
                        at = family.index(name)
                        wins[:, at] += (share > 0.5) + share / (2 * len(family))
                        least[:, at] = np.minimum(least[:, at], share)
            best = wins.argmax(axis=1)
            names[rows] = np.array(family, object)[best]
            scores[rows] = np.minimum(sure[rows, k], least[np.arange(len(rows)), best])
        return names, scores


def train_language_model(docs: DataFrame, labels: DataFrame, per_language: int = 300,
                         families: Mapping[str, tuple[str, ...]] = FAMILIES, key: str = "doc_id",
                         text: str = "text") -> LanguageModel:
    """Fit the classifiers on at most ``per_language`` texts of each language.

    ``labels`` holds ``key`` and ``label``, the language of the document with that key.
    """
    x, label = sample_features(docs, labels, per_language, _features, key, text)
    family_of = {language: name for name, members in families.items() for language in members}
    groups: dict[str, list[str]] = {}
    for language in sorted(set(label)):
        groups.setdefault(family_of.get(language, language), []).append(language)
    members = list(groups.values())
    pairs = [pair for group in members for pair in combinations(group, 2)]
    fits = [fit_linear(x, np.isin(label, group), squared_hinge) if len(members) > 1 else (np.zeros(x.shape[1]), 1.0)
            for group in members]
    for a, b in pairs:
        rows = (label == a) | (label == b)
        fits.append(fit_linear(x[rows], label[rows] == a, squared_hinge))
    weights = np.stack([w for w, _ in fits], axis=1) if fits else np.zeros((x.shape[1], 0))
    return LanguageModel(members, pairs, weights, np.array([b for _, b in fits]))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, t)) if t else False for t in texts.to_pylist()], bool)


# A short text says little, so each text counts as if it had this many more triples of usual likelihood.
_USUAL_TRIPLES = 10
# Texts of two languages or with long codes in them lie a little below all texts that set a limit.
_SLACK = 1.5


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    shares: np.ndarray
    """Logarithm of each slot's share, one column for each language."""
    usual: np.ndarray
    """The median likelihood of a language's own texts."""
    limits: np.ndarray
    """The least likelihood at which a text passes as one of the language."""

    def fits(self, triples: tuple[np.ndarray, np.ndarray, np.ndarray], names: np.ndarray) -> np.ndarray:
        """Whether each text passes as one of a known language, or the language named for it has no profile."""
        found = _likelihoods(triples, self.shares)
        passes = _steadied(found[:, :-1], found[:, -1:], self.usual) >= self.limits
        return passes.any(axis=1) | np.array([name not in self.languages for name in names], bool)


def _likelihoods(triples: tuple[np.ndarray, np.ndarray, np.ndarray], shares: np.ndarray) -> np.ndarray:
    """The mean logarithm of each text's triple shares in each language, and the number of triples."""
    offsets, at, slots = triples
    return np.column_stack((mean_scores(offsets, at, slots, shares), np.diff(np.searchsorted(at, offsets))))


def _steadied(likelihood: np.ndarray, n: np.ndarray, usual: np.ndarray) -> np.ndarray:
    return (likelihood * n + usual * _USUAL_TRIPLES) / (n + _USUAL_TRIPLES)


def train_language_profiles(docs: DataFrame, labels: DataFrame, per_language: int = 300, judged: int = 10_000,
                            lost: float = 0.0001, key: str = "doc_id", text: str = "text") -> LanguageProfiles:
    """Learn the triples of each language, and how well a text of the language fits at least.

    ``labels`` is that of ``train_language_model``. The profiles come from at most ``per_language``
    texts of each language among two thirds of the labelled rows. The limits come from at most
    ``judged`` texts of each language among the other third, without those that another language
    fits better, as their labels are doubtful: a limit lies half as far again from their median as the
    lowest of them, not counting the share ``lost``. Raise that share when more texts have a label but
    are in none of the known languages.
    """
    apart = F.crc32(F.col(key).cast("string")) % 3 == 1
    x, label = sample_features(docs, labels.where(~apart), per_language, _features, key, text)
    languages = sorted(set(label))
    if not languages:  # nothing to compare with
        return LanguageProfiles([], np.zeros((x.shape[1], 0)), np.zeros(0), np.zeros(0))
    shares = np.log(np.stack([0.99 * x[label == name].mean(axis=0) + 0.01 / x.shape[1] for name in languages], axis=1))
    found, label = sample_features(docs, labels.where(apart), judged, lambda texts: _likelihoods(_triples(texts), shares), key, text)
    best, kept, usual, limits = found[:, :-1].argmax(axis=1), [], [], []
    for k, name in enumerate(languages):
        own = found[(label == name) & (best == k) & (found[:, -1] > 0)].astype(np.float64)
        if len(own):
            median = np.median(own[:, k])
            lowest = np.quantile(_steadied(own[:, k], own[:, -1], median), lost, method="lower")
            kept.append(k)
            usual.append(median)
            limits.append(median - _SLACK * (median - lowest))
    return LanguageProfiles([languages[k] for k in kept], shares[:, kept], np.array(usual), np.array(limits))


def identify_language(docs: DataFrame, model: LanguageModel, profiles: LanguageProfiles | None = None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged on each whole text.

    A null text, or one without any letter, is ``und`` with score 0, and so is every text when
    the model has seen no language. With ``profiles``, add ``fits`` as well: whether the text passes as
    one of a known language. Any of them counts, so that a text whose language was mistaken for
    another fits. So do texts without letters and those whose predicted language has no profile.
    Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, profiles))

    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        model, profiles = shared.value
        triples = _triples(part.column(text))
        names, scores = model.predict(triples)
        silent = ~_has_letter(part.column(text))
        names[silent], scores[silent] = UNDETERMINED, 0.0
        fits = [pa.array(profiles.fits(triples, names))] if profiles else []
        return [pa.array(names, pa.string()), pa.array(scores), *fits]

    return annotate(docs, "lang_pred string, score double" + (", fits boolean" if profiles else ""), lambda: predict, text)
