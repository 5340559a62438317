"""Byte-pair encoding of whole texts by proposing tokens greedily and verifying them.

A text is cut at white space and every distinct piece is encoded once per task.  For a new
piece the longest vocabulary entries are proposed from left to right.  A proposal equals the
true encoding exactly when each proposed token encodes to itself and no merge would ever cross
the border of two neighbours.  The second condition depends on the two tokens only, so it is tested for all
neighbours of all new pieces at once with numpy.  Only words that fail are merged step by step.

Null text counts as empty, and an empty text has no tokens.
"""

from __future__ import annotations

import heapq
import json
import pickle
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cellar.llm.workers import release_memory

#: Pieces kept per task; a full cache is emptied, which costs time but changes no result.
CACHE_PIECES = 250_000
#: White space for Python's str.split but not for the tokenizer.
_NO_SPACE = "\x1c\x1d\x1e\x1f"
#: Added to the last symbol of a word, so that a word's end is part of its last symbol.
_END = 0x1000
#: Longer words are merged one at a time with a heap, shorter ones together.
_SHORT = 40
#: Texts encoded and handed on together.
_STEP = 1000
_LATIN = re.compile("[!-\u024f]*", re.ASCII)
_NEVER = np.iinfo(np.int64).max


def _byte_symbols() -> dict[int, int]:
    """Byte-level BPE writes bytes that are no visible Latin-1 character as U+0100 onwards."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 0x100 + n for n, b in enumerate(hidden)}


class PairEncoder:
    """Encoder and decoder for a ``tokenizers`` BPE file with end-of-word marks and no decoder."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        data = json.loads(spec)
        model = data["model"]
        library = Tokenizer.from_str(spec)
        self.normalize = library.normalizer.normalize_str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str
        words = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        characters = sorted({*"".join(map(chr, range(0x30, 0x250))).lower()})
        for kind in "LN":  # Python's own expressions are faster but know no \\p
            words = words.replace(f"\\p{{{kind}}}", "".join(c for c in characters if unicodedata.category(c)[0] == kind))
        self.latin_words = re.compile(words + "|\n")
        hidden = _byte_symbols()
        self.symbols = np.array([hidden.get(b, b) for b in range(256)], dtype="<u4")
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        size = max([*vocabulary.values(), *self.specials.values()]) + 1
        self.size, self.tokens = size, [""] * size
        self.single = np.full(2 * _END, -1, dtype=np.int64)  # token of a lone symbol
        self.longest = ahocorasick.Automaton()
        for text, i in vocabulary.items():
            self.tokens[i] = text
            word = self._ended(text[: -len(suffix)]) if text.endswith(suffix) else text
            self.longest.add_word(word, i)
            if len(word) == 1:
                self.single[ord(word)] = i
        self.longest.make_automaton()
        for text, i in self.specials.items():
            self.tokens[i] = text
        self.rank = np.full(size, -1, dtype=np.int64)  # of the merge that makes a token; -1 for single symbols
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            i, j, k = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merges[i, j] = rank, k
            self.rank[k], self.left[k], self.right[k] = rank, i, j
        table = sorted((i * size + j, r, k) for (i, j), (r, k) in self.merges.items())
        self.pair_keys, self.pair_ranks, self.pair_made = np.array(table, dtype=np.int64).T.copy()
        self.stable = np.zeros(size, dtype=bool)
        symbols = [self._symbols_of(i) for i in range(size)]
        by_length = sorted(range(size), key=lambda i: len(symbols[i]))  # few long ones together keep the tables small
        for n in range(0, size, 2000):
            some = by_length[n:n + 2000]
            lengths = np.array([len(symbols[i]) for i in some])
            _, counts = self._merge_short(np.array([*chain.from_iterable(symbols[i] for i in some)]), lengths)
            self.stable[some] = counts == 1
        self.cache: dict[str, bytes] = {}

    @staticmethod
    def _ended(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _END)

    def _symbols_of(self, token: int) -> list[int]:
        """The single symbols that merges joined into a token."""
        if self.rank[token] < 0:
            return [token]
        return self._symbols_of(self.left[token]) + self._symbols_of(self.right[token])

    def _rank_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging token ``a`` with ``b``; the rank is endless if they do not merge."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (a >= 0) & (b >= 0)
        return np.where(known, self.pair_ranks[at], _NEVER), self.pair_made[at]

    def _merge_short(self, flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding of many words at once: each step applies the first merge of every word that has one.

        Words lie end to end in ``flat``, as do the tokens returned with their number per word.
        """
        ids = np.full((len(lengths), lengths.max() + 1), -1, dtype=np.int64)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = flat
        out, rows = ids.copy(), np.arange(len(lengths))
        ranks, _ = self._rank_of(ids[:, :-1], ids[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            go = ranks[np.arange(len(ranks)), at] != _NEVER
            out[rows[~go]] = -1
            out[rows[~go], :ids.shape[1]] = ids[~go]
            ids, ranks, rows, at = ids[go], ranks[go], rows[go], at[go]
            if not len(rows):
                found = out >= 0
                return out[found], found.sum(axis=1)
            n, keep = np.arange(len(rows)), np.ones(ids.shape, dtype=bool)
            keep[n, at + 1] = False
            _, made = self._rank_of(ids[n, at], ids[n, at + 1])
            ids, ranks = ids[keep].reshape(len(n), -1), ranks[keep[:, :-1]].reshape(len(n), -1)
            ids[n, at] = made
            ranks[n, at] = self._rank_of(made, ids[n, at + 1])[0]
            before = np.maximum(at - 1, 0)
            ranks[n, before] = np.where(at > 0, self._rank_of(ids[n, before], made)[0], ranks[n, before])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Exact encoding of one word: the lowest-ranked merge first, leftmost first, from a heap."""
        ids = [*ids]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(m[0], i, m[1]) for i in range(len(ids) - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            rank, i, made = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or self.merges.get((ids[i], ids[j])) != (rank, made):
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (m := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(heap, (m[0], a, m[1]))
        return [i for i in ids if i >= 0]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border when token ``a`` stands before token ``b``.

        Merges run in rank order.  Undoing the latest merge of either side again and again
        lists every two symbols that meet at the border.  They merge if their rank comes
        before the merges that used them up (at equal rank the leftmost goes first).
        """
        fine, rows = np.ones(len(a), dtype=bool), np.arange(len(a))
        used_a, used_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(rows):
            rank, _ = self._rank_of(a, b)
            crosses = (rank < used_a) & (rank <= used_b) & (rank != _NEVER)
            fine[rows[crosses]] = False
            of_a, of_b = self.rank[a], self.rank[b]
            go = ~crosses & ((of_a >= 0) | (of_b >= 0))
            undo_a = of_a > of_b
            used_a, used_b = np.where(undo_a, of_a, used_a)[go], np.where(undo_a, used_b, of_b)[go]
            a, b, rows = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], rows[go]
        return fine

    def encode_words(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode byte-level words that lie end to end, the last symbol of each marked as a word's end.

        Returns token ids, and where among them each word's tokens start and how many they are.
        """
        if not len(lengths):
            return np.zeros((3, 0), dtype=np.int64)
        proposed = self.longest.iter_long(symbols.tobytes().decode("utf-32-le"))
        at, flat = np.fromiter(chain.from_iterable(proposed), dtype=np.int64).reshape(-1, 2).T
        owner = np.repeat(np.arange(len(lengths)), lengths)[at]
        counts = np.bincount(owner, minlength=len(lengths))
        starts = np.cumsum(counts) - counts
        same = owner[1:] == owner[:-1]
        pairs, back = np.unique(flat[:-1][same] * self.size + flat[1:][same], return_inverse=True)
        failed = np.zeros(len(lengths), dtype=bool)
        failed[owner[1:][same][~self.compatible(pairs // self.size, pairs % self.size)[back]]] = True
        failed[owner[~self.stable[flat]]] = True
        first, parts, size = np.cumsum(lengths) - lengths, [flat], len(flat)
        short = np.flatnonzero(failed & (lengths <= _SHORT))
        short = short[np.argsort(lengths[short], kind="stable")]
        for n in range(0, len(short), 5000):
            some = short[n:n + 5000]
            within = np.arange(lengths[some].sum()) - np.repeat(np.cumsum(lengths[some]) - lengths[some], lengths[some])
            merged, counts[some] = self._merge_short(self.single[symbols[np.repeat(first[some], lengths[some]) + within]], lengths[some])
            starts[some] = size + np.cumsum(counts[some]) - counts[some]
            parts.append(merged)
            size += len(merged)
        for i in np.flatnonzero(failed & (lengths > _SHORT)).tolist():
            merged = self._merge_long(self.single[symbols[first[i]:first[i] + lengths[i]]].tolist())
            starts[i], counts[i] = size, len(merged)
            parts.append(np.array(merged))
            size += len(merged)
        return np.concatenate(parts), starts, counts

    def _words_of(self, piece: str) -> list[str | int]:
        """Byte-level words of one piece by the library's own rules; special tokens come as their ids."""
        return [x for text in self.special.split(piece) if text for x in (
            [self.specials[text]] if text in self.specials
            else [self._ended(w) for w, _ in self.pre_tokenize(self.normalize(text))])]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before and keep them.

        Latin pieces, where Python's case and character rules agree with the library's, are cut all together.
        """
        latin = [p for p in pieces if (p.isascii() and p.isprintable() or _LATIN.fullmatch(p)) and "<|" not in p]
        words = self.latin_words.findall("\n".join([*latin, ""]).lower())
        numbers = {w: i for i, w in enumerate(dict.fromkeys(["\n", *words]))}
        raw = np.frombuffer("\n".join([*[*numbers][1:], ""]).encode(), dtype=np.uint8)
        stops, symbols = np.flatnonzero(raw == 10), self.symbols[raw]
        symbols[stops - 1] += _END
        flat, starts, counts = self.encode_words(symbols[raw != 10], np.diff(stops, prepend=-1) - 1)
        starts, counts = np.append(0, starts), np.append(0, counts)  # the line break has no tokens
        order = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
        stops = np.cumsum(counts[order])
        within = np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - counts[order], counts[order])
        packed = flat[np.repeat(starts[order], counts[order]) + within].astype("<u4").tobytes()
        ends = (4 * stops[order == 0]).tolist()
        self.cache.update(zip(latin, [packed[i:j] for i, j in zip([0, *ends], ends)]))
        others = {p: self._words_of(p) for p in pieces if p not in self.cache}
        words = [w for cut in others.values() for w in cut if isinstance(w, str)]
        symbols, lengths = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4"), np.array([*map(len, words)], dtype=np.int64)
        flat, starts, counts = self.encode_words(symbols, lengths)
        found = (flat[i:i + n].tolist() for i, n in zip(starts.tolist(), counts.tolist()))
        for piece, cut in others.items():
            ids = [*chain.from_iterable([w] if isinstance(w, int) else next(found) for w in cut)]
            self.cache[piece] = np.array(ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts as little-endian unsigned 32-bit integers."""
        out = []
        for n in range(0, len(texts), _STEP):
            cut = [[text] if any(c in text for c in _NO_SPACE) else text.split() for text in texts[n:n + _STEP]]
            if len(self.cache) > CACHE_PIECES:
                self.cache.clear()
            if new := set().union(*cut) - self.cache.keys():
                self._learn([*new])
            out += [b"".join(map(self.cache.__getitem__, pieces)) for pieces in cut]
        return out

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, as the tokenizer file (which names no decoder) asks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encoder_of(tokenizer: Broadcast) -> PairEncoder:
    """A copy of the broadcast encoder.

    Each task takes its own and lets it go with the pieces it met, since Spark keeps more Python workers than tasks run at a time.
    """
    return pickle.loads(tokenizer.value)


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Build the encoder of a tokenizer file once and ship it (a few MB, whatever the corpus) to the workers."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(pickle.dumps(PairEncoder(f.read())))


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(tokenizer)
        for texts in batches:
            yield pd.Series(encoder.encode(texts.tolist()), dtype=object)
        del encoder
        release_memory()

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer: Broadcast) -> Column:
    """Text of a column that :func:`encode` made."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(tokenizer)
        for values in batches:
            yield values.map(encoder.decode)

    return text(ids)


def round_trip(text: Column, tokenizer: Broadcast) -> Column:
    """``ids`` as of :func:`encode` and the text ``decoded`` from them, in one pass through one worker."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(tokenizer)
        for texts in batches:
            for n in range(0, len(texts), _STEP):
                ids = encoder.encode(texts.iloc[n:n + _STEP].tolist())
                yield pd.DataFrame({"ids": ids, "decoded": [*map(encoder.decode, ids)]}, dtype=object)
        del encoder
        release_memory()

    return both(F.coalesce(text, F.lit("")))
