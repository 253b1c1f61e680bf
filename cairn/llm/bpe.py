"""Byte-pair encoding by speculation and checking, and decoding.

Every distinct word is first cut greedily into the longest tokens of the vocabulary. That guess
is the true encoding exactly when each token encodes to itself and no merge across any adjacent
pair of tokens would have come before the merges that built the two. This test runs on all
adjacent pairs of a batch at once; only words that fail it go through the merges themselves.

The vocabulary file is that of a lower-casing BPE model with byte-level symbols and word ends.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cairn.llm.words import annotate

_NEVER = np.int64(1) << 40
_CACHED_WORDS = 200_000
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\r\x0b\x0ca-z0-9]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1 characters stand for
    themselves, all other bytes take the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BytePairModel:
    """One vocabulary, with the encodings of the words met most recently."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.end: str = spec["model"]["end_of_word_suffix"]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"[^\s", "[^ "))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.symbols = {chr(b): s for b, s in enumerate(byte_symbols())}
        size = max(chain(self.vocabulary.values(), self.special.values())) + 1
        self.texts = np.full(size, "", object)
        for token, at in chain(self.vocabulary.items(), self.special.items()):
            self.texts[at] = token

        merges = spec["model"]["merges"]
        left, right = (np.array([self.vocabulary[pair[k]] for pair in merges], np.int64) for k in (0, 1))
        self.made = made = np.array([self.vocabulary[a + b] for a, b in merges], np.int64)
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        self.size = size
        order = np.argsort(left * size + right)
        self.pair_keys, self.pair_ranks = (left * size + right)[order], order
        self.whole = np.ones(size, bool)
        self.whole[made] = self.compatible(left, right, np.arange(len(made)))
        for token, a, b in zip(made.tolist(), left.tolist(), right.tolist(), strict=True):
            self.whole[token] &= self.whole[a] and self.whole[b]
        self.longest: dict[str, int] = {}
        for token in self.vocabulary:
            size = len(token.removesuffix(self.end))
            self.longest[token[:4]] = max(size, self.longest.get(token[:4], 1))
        self.cache: dict[str, bytes] = {}

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens a and b stay apart when the text of both is encoded, up to merge ``until``.

        Goes back in time from the finished tokens: at each step the one of the two that was
        merged later is undone, and the pieces then next to each other must not merge before that.
        """
        a_until = np.full(len(a), _NEVER - 1) if until is None else until.copy()
        b_until, fine, live = a_until.copy(), np.ones(len(a), bool), np.arange(len(a))
        a, b = a.copy(), b.copy()
        while len(live):
            x, y = a[live], b[live]
            rank = self._pair_rank(x, y)
            clash = (rank < a_until[live]) & (rank <= b_until[live])
            if until is not None:
                clash &= rank != until[live]
            fine[live[clash]] = False
            x_rank, y_rank = self.rank[x], self.rank[y]
            undo_x = x_rank > y_rank
            a_until[live[undo_x]], a[live[undo_x]] = x_rank[undo_x], self.right[x[undo_x]]
            undo_y = ~undo_x & (y_rank >= 0)
            b_until[live[undo_y]], b[live[undo_y]] = y_rank[undo_y], self.left[y[undo_y]]
            live = live[~clash & (undo_x | undo_y)]
        return fine

    def _guess(self, word: str) -> list[int]:
        """Greedy longest tokens of a word in byte symbols; its end belongs to the last token."""
        found, at, n, vocabulary = [], 0, len(word), self.vocabulary
        whole = vocabulary.get(word + self.end)
        if whole is not None:
            return [whole]
        while at < n:
            upto = min(n, at + self.longest.get(word[at : at + 4], 3))
            while True:
                token = vocabulary.get(word[at:upto] + self.end if upto == n else word[at:upto])
                if token is not None:
                    break
                upto -= 1
            found.append(token)
            at = upto
        return found

    def _merge(self, words: list[str]) -> list[list[int]]:
        """The encodings by definition: the earliest merge a word has is applied, until it has none.
        Each round applies one merge to every word."""
        tokens = np.fromiter((self.vocabulary[c] for w in words for c in (*w[:-1], w[-1] + self.end)), np.int64)
        sizes = np.array([len(w) for w in words])
        of = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(tokens), _NEVER)
        inner = np.flatnonzero(of[1:] == of[:-1])
        rank[inner] = self._pair_rank(tokens[inner], tokens[inner + 1])
        while True:
            least = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            at = np.flatnonzero((rank == np.repeat(least, sizes)) & (rank < _NEVER))
            if not len(at):
                break
            at = at[np.concatenate(([True], of[at[1:]] != of[at[:-1]]))]
            tokens[at] = self.made[rank[at]]
            sizes[of[at]] -= 1
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            tokens, rank, of = tokens[kept], rank[kept], of[kept]
            at = at - np.arange(len(at))
            rank[at] = _NEVER
            for k in (at, at[at > 0] - 1):
                k = k[k + 1 < len(of)]
                k = k[of[k] == of[k + 1]]
                rank[k] = self._pair_rank(tokens[k], tokens[k + 1])
        found = tokens.tolist()
        ends = np.cumsum(sizes).tolist()
        return [found[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words given in byte symbols."""
        guesses = [self._guess(w) for w in words]
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64)
        bounds = np.concatenate(([0], np.cumsum([len(g) for g in guesses], dtype=np.int64)))
        of = np.repeat(np.arange(len(words)), np.diff(bounds))
        inner = np.flatnonzero(of[1:] == of[:-1])
        pairs, which = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        wrong = np.zeros(len(words), bool)
        wrong[of[inner[~self.compatible(pairs // self.size, pairs % self.size)[which]]]] = True
        wrong[of[~self.whole[tokens]]] = True
        failed = np.flatnonzero(wrong).tolist()
        for k, tokens_ in zip(failed, self._merge([words[k] for k in failed]) if failed else [], strict=True):
            guesses[k] = tokens_
        return guesses

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII_WORDS.findall(text.lower())
        return self.words.findall(self.normalize(text))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text, as a list column."""
        cut: list[list[str]] = []
        for text in texts.to_pylist():
            text = text or ""
            if any(s in text for s in self.special):
                pieces = (([p] if p in self.special else self._split(p)) for p in self.special_split.split(text))
                cut.append(list(chain.from_iterable(pieces)))
            else:
                cut.append(self._split(text))
        fresh = set(chain.from_iterable(cut))
        if len(self.cache) > _CACHED_WORDS:
            self.cache = {s: np.int32(at).tobytes() for s, at in self.special.items()}
        elif not self.cache:
            self.cache.update({s: np.int32(at).tobytes() for s, at in self.special.items()})
        fresh = [w for w in fresh if w not in self.cache]
        symbols = self.symbols
        spelled = [w if w.isascii() and w.isprintable() else "".join([symbols[c] for c in w.encode().decode("latin-1")])
                   for w in fresh]
        for word, ids in zip(fresh, self.encode_words(spelled), strict=True):
            self.cache[word] = np.array(ids, np.int32).tobytes()
        packed = [b"".join(map(self.cache.__getitem__, words)) for words in cut]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids: its tokens joined by one space, as this vocabulary has no decoder."""
        tokens = pa.array(self.texts, pa.string()).take(ids.flatten())
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False))))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")


_models: dict[str, BytePairModel] = {}


def _model(path: str) -> BytePairModel:
    """Load a vocabulary once in each Python process."""
    if path not in _models:
        _models[path] = BytePairModel(path)
    return _models[path]


def encode_text(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text (null or empty: no ids), replacing a column of that name.

    ``vocabulary`` is the path of the tokenizer file, present on every machine. Special tokens
    are not added, but their strings in a text become the special tokens.
    """
    return annotate(docs, f"`{ids}` array<int>", lambda: lambda part: [_model(vocabulary).encode(part.column(text))], text)


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each list of token ids (null or empty: the empty text)."""
    return annotate(docs, f"`{text}` string", lambda: lambda part: [_model(vocabulary).decode(part.column(ids))], ids)
