"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a language.  Its score comes from character n-grams (those at a word's edge
are its affixes) and from a lexicon of frequent training words; learned transitions say how
likely neighbours share a language.  Forward-backward gives each word's probabilities, so a
text that switches languages is labelled word by word.  The text's language has the highest mean.

All steps work on arrays of code points, so whole texts are read without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.workers import release_memory

UNKNOWN = "und"
LEXICON_WORDS = 4000
#: Texts are worked through in stretches of this many words, side by side; messages pass from stretch to stretch, so the number changes no result.
STRETCH = 64
BUCKETS = 1 << 15
STEPS = 40
_BLOCK_CHARS = 1 << 20


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


_is_letter: list[np.ndarray] = []


@dataclass
class Words:
    """Words of a block of texts: features of their letters, identity hashes and the text of each."""

    features: np.ndarray  # (3, letters): buckets of the 2-, 3- and 4-grams around each letter
    starts: np.ndarray  # first letter of each word
    hashes: np.ndarray
    text: np.ndarray


def split_words(texts: list[str]) -> Words:
    if not _is_letter:
        _is_letter.append(_letters())
    joined = "  ".join(["", *(t.lower() for t in texts), ""])
    lengths = np.array([len(t.lower()) for t in texts], dtype=np.int64)
    code = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    code = np.where(_is_letter[0][code], code, 0).astype(np.uint64)
    at = np.flatnonzero(code)
    before, here, after = code[at - 1], code[at], code[at + 1]
    later = np.where(after > 0, code[np.minimum(at + 2, len(code) - 1)], 0)
    k1, k2, k3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    two = (before * k1 + here) * k2
    three = (two + after) * k3
    four = (three + later + np.uint64(1)) * k1
    features = np.stack([(x >> np.uint64(49)).astype(np.int64) for x in (two, three, four)])
    starts = np.flatnonzero(before == 0)
    if not len(starts):
        return Words(features, starts, np.empty(0, np.uint64), np.empty(0, np.int64))
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    hashes = np.add.reduceat((here * k2 ^ (here >> np.uint64(3))) * (k1 * (2 * place.astype(np.uint64) + np.uint64(1)) ^ k3), starts)
    return Words(features, starts, hashes, np.searchsorted(np.cumsum(lengths + 2), at[starts] - 1, side="right"))


def _stretches(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and column of each word when every stretch of a text is a row, and each row's number within its text."""
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.empty(0, np.int64)
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    starts = place % longest == 0
    return np.cumsum(starts) - 1, place % longest, place[starts] // longest


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.reshape(len(x), -1).sum(axis=1).reshape(-1, *[1] * (x.ndim - 1))


def messages_between(local: np.ndarray, mask: np.ndarray, move: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch hears from those before and after it in its text.

    The effect of a stretch on any message is one small matrix.  All are computed together; then only they are applied one after the other.
    """
    effect = _normal(local[:, 0, :, None] * np.eye(len(move)))
    for t in range(1, local.shape[1]):
        effect = np.where(mask[:, t, None, None], _normal((effect @ move) * local[:, t, None, :]), effect)
    before, after = np.ones((2, len(local), len(move)))
    order = np.argsort(number, kind="stable")
    bounds = np.searchsorted(number[order], np.arange(1, number.max() + 2)) if len(number) else []
    later = [order[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
    for rows in later:
        before[rows] = _normal(np.einsum("ri,rij->rj", before[rows - 1], effect[rows - 1]) @ move)
    for rows in reversed(later):
        after[rows - 1] = _normal(np.einsum("rij,rj->ri", effect[rows], after[rows]) @ move.T)
    return before, after


def forward_backward(scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward and backward messages, local factors and label probabilities of texts cut into stretches (rows) of label scores."""
    move = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    before, after = messages_between(local, mask, move, number) if number.any() else np.ones((2, len(local), len(move)))
    ahead, back = np.empty_like(local), np.empty_like(local)
    ahead[:, 0], back[:, -1] = _normal(before * local[:, 0]), after
    for t in range(1, local.shape[1]):
        ahead[:, t] = _normal((ahead[:, t - 1] @ move) * local[:, t])
    for t in range(local.shape[1] - 2, -1, -1):
        back[:, t] = np.where(mask[:, t + 1, None], _normal((back[:, t + 1] * local[:, t + 1]) @ move.T), after)
    found = ahead * back
    found /= found.sum(axis=2, keepdims=True)
    return ahead, back, local, found


def expected_transitions(ahead: np.ndarray, back: np.ndarray, local: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one, over all chains."""
    move = np.exp(transitions)
    expected = np.zeros_like(move)
    for t in range(1, local.shape[1]):
        rows = mask[:, t]
        pair = ahead[rows, t - 1][:, :, None] * move * (back[rows, t] * local[rows, t])[:, None, :]
        expected += (pair / np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-300)).sum(axis=0)
    return expected


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # (3, BUCKETS, languages)
    lexicon: np.ndarray  # sorted word hashes
    known: np.ndarray  # (lexicon + 1, languages); the last row is for unknown words
    transitions: np.ndarray

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == hashes, at, len(self.lexicon))

    def word_scores(self, words: Words) -> np.ndarray:
        letters = sum(self.grams[n][words.features[n]] for n in range(3))
        return np.add.reduceat(letters, words.starts, axis=0) + self.known[self._known(words.hashes)]

    def word_labels(self, words: Words) -> np.ndarray:
        """Probabilities of every word's language."""
        row, column, number = _stretches(words.text, STRETCH)
        scores = np.zeros((row[-1] + 1, column.max() + 1, len(self.languages)))
        mask = np.zeros(scores.shape[:2], dtype=bool)
        scores[row, column], mask[row, column] = self.word_scores(words), True
        return forward_backward(scores, mask, self.transitions, number)[3][row, column]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and mean probability of whole texts."""
        labels, scores = [], []
        sizes = np.cumsum([len(t) for t in texts]) // _BLOCK_CHARS
        for block in np.unique(sizes):
            some = [texts[i] for i in np.flatnonzero(sizes == block)]
            words = split_words(some)
            total = np.zeros((len(some), len(self.languages)))
            if len(words.starts):
                found = self.word_labels(words)
                for n in range(len(self.languages)):
                    total[:, n] = np.bincount(words.text, weights=found[:, n], minlength=len(some))
            count = total.sum(axis=1)
            labels += [self.languages[i] if c else UNKNOWN for i, c in zip(total.argmax(axis=1), count)]
            scores += (total.max(axis=1) / np.maximum(count, 1e-9)).clip(0, 1).tolist()
        return labels, scores


def fit(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit the field by gradient ascent.  Half of the passages are cut and joined with another's, to show switches."""
    languages, random = sorted(set(labels)), np.random.default_rng(seed)
    other = random.permutation(len(texts))
    pieces = [(t, l) for t, l in zip(texts, labels)]
    parts: list[tuple[str, int, int]] = []
    for i, (text, label) in enumerate(pieces):
        second, its = pieces[other[i]]
        cut = [(text, label)] if i % 2 else [(text[: len(text) // 2], label), (second[len(second) // 2:], its)]
        parts += [(t, languages.index(l), i) for t, l in cut]
    words = split_words([t for t, _, _ in parts])
    truth = np.array([l for _, l, _ in parts])[words.text]
    row, column, number = _stretches(np.array([i for _, _, i in parts])[words.text], max(len(words.text), 1))
    values, counts = np.unique(words.hashes, return_counts=True)
    lexicon = np.sort(values[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]])
    model = LanguageModel(languages, np.zeros((3, BUCKETS, len(languages))), lexicon, np.zeros((len(lexicon) + 1, len(languages))),
                          np.zeros((len(languages),) * 2))
    known, of_letter = model._known(words.hashes), np.repeat(np.arange(len(words.starts)), np.diff(np.append(words.starts, words.features.shape[1])))
    scores = np.zeros((row[-1] + 1, column.max() + 1, len(languages)))
    mask = np.zeros(scores.shape[:2], dtype=bool)
    mask[row, column] = True
    follows = np.flatnonzero((row[1:] == row[:-1]))
    seen = np.zeros_like(model.transitions)
    np.add.at(seen, (truth[follows], truth[follows + 1]), 1)
    weights = [model.grams, model.known, model.transitions]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(STEPS):
        scores[row, column] = model.word_scores(words)
        *messages, found = forward_backward(scores, mask, model.transitions, number)
        expected = expected_transitions(*messages, mask, model.transitions)
        miss = np.eye(len(languages))[truth] - found[row, column]
        slopes = [np.empty_like(model.grams), np.empty_like(model.known), seen - expected]
        for n in range(len(languages)):
            slopes[1][:, n] = np.bincount(known, weights=miss[:, n], minlength=len(lexicon) + 1)
            for g in range(3):
                slopes[0][g, :, n] = np.bincount(words.features[g], weights=miss[of_letter, n], minlength=BUCKETS)
        slopes[1][-1] = 0
        for w, s, q in zip(weights, slopes, squares):
            s -= 0.05 * w
            q += s * s
            w += 0.2 * s / np.sqrt(q)
    return model


def fit_on(docs: DataFrame, usable: Column, documents: int = 200, passage: int = 500) -> LanguageModel | None:
    """Fit on a bounded sample of labelled documents; None if there are none.

    ``docs`` holds ``doc_id, text, lang``.  The sample takes up to ``documents`` of each language in hash order, and from each a passage of up to
    ``passage`` characters that starts at a place the hash chooses.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    spare = F.greatest(F.length("text") - passage, F.lit(0)) + 1
    part = F.substring(F.col("text"), (F.pmod(F.xxhash64("doc_id"), spare) + 1).cast("int"), F.lit(passage))
    rows = (docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select("doc_id", "lang", part.alias("text")).withColumn("n", F.row_number().over(order)).filter(F.col("n") <= documents)
            .orderBy("lang", "n").collect())
    rows = [r for r in rows if any(c.isalpha() for c in r["text"])]
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def _has_letters(texts: pd.Series) -> pd.Series:
    return pd.Series([any(map(str.isalpha, t)) for t in texts], dtype=bool)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter, without which no language can be told; false for null."""
    return F.pandas_udf(_has_letters, "boolean")(F.coalesce(text, F.lit("")))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from ``text``; null text and text without letters is ``und`` with score 0.

    Columns of these names are replaced; :func:`predicted_language` gives both as one column instead.
    """
    found = docs.withColumn("_found", predicted_language(docs, model))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")


def predicted_language(docs: DataFrame, model: LanguageModel | None) -> Column:
    """Language and score of ``text`` as a column ``struct<lang, score>``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            labels, scores = shared.value.predict(texts.tolist()) if shared.value else ([UNKNOWN] * len(texts), [0.0] * len(texts))
            yield pd.DataFrame({"lang": labels, "score": scores})
            release_memory()

    # Filters on the result would otherwise run the model once more.
    return predicted.asNondeterministic()(F.coalesce("text", F.lit("")))
