"""Language identification by word frequencies, with back-off to character n-grams.

A word that the model knows scores its log frequency in each language.  An unseen word is read
from left to right in the longest known character n-grams, down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import keyed_text, saved, text_features, thinned, utf8

UNDETERMINED = "und"
LONGEST_GRAM = 5
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> Counter[str]:
    """Lower-cased runs of letters, with their counts."""
    return Counter(_WORD.findall(text.lower()))


def _grams(word: str) -> Iterator[str]:
    marked = f" {word} "
    for n in range(1, LONGEST_GRAM + 1):
        for i in range(len(marked) - n + 1):
            yield marked[i : i + n]


def count_grams(counts: Iterable[tuple[str, str, int]]) -> Iterator[tuple[str, str, int]]:
    """(language, n-gram, count) rows of (language, word, count) rows."""
    found: Counter[tuple[str, str]] = Counter()
    for language, word, n in counts:
        for gram in _grams(word):
            found[language, gram] += n
    return ((*key, n) for key, n in found.items())


class LanguageModel:
    """Per-language log frequencies of words and of character n-grams."""

    def __init__(self, languages: list[str], words: dict[str, int], word_scores: np.ndarray, grams: dict[str, int], gram_scores: np.ndarray, prior: np.ndarray) -> None:
        self.languages, self.words, self.word_scores = languages, words, word_scores
        self.grams, self.gram_scores, self.prior = grams, gram_scores, prior
        self.unseen: dict[str, list[int]] = {}

    @classmethod
    def fit(cls, counts: Iterable[tuple[str, str, int]], smoothing: float = 0.5, gram_rows: Iterable[tuple[str, str, int]] | None = None) -> LanguageModel:
        """From (language, word, count) rows, and such rows of n-grams; without these, the words' own are counted."""
        counts = list(counts)
        languages = sorted({x[0] for x in counts})
        column = {x: i for i, x in enumerate(languages)}

        def table(rows: Iterable[tuple[str, str, int]]) -> tuple[dict[str, int], np.ndarray]:
            index: dict[str, int] = {}
            at = [(index.setdefault(key, len(index)), column[language], n) for language, key, n in rows]
            seen = np.zeros((len(index), len(languages)))
            if at:
                i, j, n = zip(*at)
                np.add.at(seen, (i, j), n)
            return index, seen

        words, word_counts = table(counts)
        grams, gram_counts = table(count_grams(counts) if gram_rows is None else gram_rows)
        sizes = np.array([len(x) for x in grams], int)
        gram_scores = np.zeros_like(gram_counts)
        for n in range(1, LONGEST_GRAM + 1):
            of = gram_counts[sizes == n] + smoothing
            gram_scores[sizes == n] = np.log(of / of.sum(axis=0)) if len(of) else 0
        word_scores = np.log((word_counts + smoothing) / (word_counts + smoothing).sum(axis=0)) if words else word_counts
        prior = word_counts.sum(axis=0)
        return cls(languages, words, word_scores, grams, gram_scores, np.log(prior / prior.sum()) if words else prior)

    def back_off(self, word: str) -> list[int]:
        """The longest known n-gram at each place of an unseen word, left to right; unknown characters tell nothing."""
        marked, i, found = f" {word} ", 0, []
        while i < len(marked):
            for n in range(min(LONGEST_GRAM, len(marked) - i), 0, -1):
                if (row := self.grams.get(marked[i : i + n])) is not None:
                    found.append(row)
                    break
            i += n
        return found

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 for a text without a letter."""
        found = words_of(text)
        if not self.languages or not any(char.isalpha() for word in found for char in word):
            return UNDETERMINED, 0.0
        known = [(self.words[w], n) for w, n in found.items() if w in self.words]
        total = self.prior.copy()
        if known:
            rows, times = np.array(known).T
            total += times @ self.word_scores[rows]
        if len(known) < len(found):
            if len(self.unseen) > 300_000:
                self.unseen.clear()
            grams, times = [], []
            for word, n in found.items():
                if word not in self.words:
                    if (rows := self.unseen.get(word)) is None:
                        rows = self.unseen[word] = self.back_off(word)
                    grams += rows
                    times += [n] * len(rows)
            if grams:
                total += np.array(times) @ self.gram_scores[grams]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_language_model(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text", documents: int = 5_000, words: int = 200_000) -> LanguageModel:
    """Learn from ``docs``, rows without a language aside.

    At most about ``documents`` documents of each language are read, chosen by a hash of their
    ids, and the ``words`` most frequent words of each language are kept, so the model's size is
    bounded.  The n-grams are those of all words in the documents that are read.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"), docs[lang].cast("string").alias("lang"))
    rows = thinned(rows.where("lang is not null and text is not null"), "lang", "doc_id", documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            per: dict[str, Counter[str]] = {}
            for language, value in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
                per.setdefault(language, Counter()).update(words_of(value.decode()))
            found = [(language, word, n) for language, seen in per.items() for word, n in seen.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "word", "n"), x)) for x in found], schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(count_grams(zip(*(x.to_pylist() for x in batch.columns))))
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names=["lang", "gram", "n"])

    def local(table: DataFrame) -> list[tuple[str, str, int]]:
        return sorted(zip(*(x.to_pylist() for x in table.toArrow().columns)))

    counts = saved(rows.select("lang", "text").mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    kept = counts.withColumn("place", place).where(F.col("place") <= words).drop("place")
    per_gram = counts.mapInArrow(grams, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return LanguageModel.fit(local(kept), gram_rows=local(per_gram))


def identify_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    ``lang_pred`` is ``und``, with score 0, for null texts and texts without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return text_features(keyed_text(docs, doc_id, text), columns, lambda texts: list(zip(*(shared.value.predict(x.decode()) for x in texts))) or [[], []])
