"""Benchmark decontamination: test items found in documents, with a few characters changed.

An item may differ by an error budget of single-character edits.  Cut into one piece more than the
budget, it has at least one piece untouched wherever it occurs.  One automaton finds all pieces in a
single pass over each document, and Myers' bit-parallel distance verifies the text around each hit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import keyed_text


def normalised(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def closest_end(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Fewest edits between ``pattern`` and any part of ``text``, and where the first such part ends.

    None if that takes more than ``budget`` edits.  Bit ``i`` of the two vectors says whether the
    distance rises or falls from the pattern's first ``i`` characters to its first ``i + 1``.
    """
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        places[char] |= 1 << i
    up, down, score = full, 0, size
    best, end = min(size, budget + 1), 0
    for i, char in enumerate(text, 1):
        same = places.get(char, 0)
        across = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (full & ~(across | up)), up & across
        score += bool(rises & last) - bool(falls & last)
        rises, falls = (rises << 1) & full, (falls << 1) & full
        up, down = falls | (full & ~((same | down) | rises)), rises & (same | down)
        if score < best:
            best, end = score, i
    return (best, end) if best <= budget else None


def _in_word(left: str, right: str) -> bool:
    """Whether no word ends between two neighbouring characters; scripts without spaces have no such borders."""
    return all(x.islower() or x.isdigit() for x in (left, right))


class ItemFinder:
    """Finds near-exact occurrences of test items in normalised text."""

    def __init__(self, items: Iterable[tuple[object, str]], error_rate: float) -> None:
        self.items, places = [], defaultdict(list)
        for item_id, text in items:
            if not (text := normalised(text)):
                continue
            budget = int(len(text) * error_rate)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places[text[a:b]].append((len(self.items), a))
            self.items.append((item_id, text, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            self.automaton.add_word(piece, (len(piece), at))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[object, int, int, int]]:
        """(item id, edits, start, end) of each item's closest occurrence in ``text``."""
        if not self.items:
            return []
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for end, (size, places) in self.automaton.iter(text):
            for item, offset in places:
                _, pattern, budget = self.items[item]
                start = end + 1 - size - offset
                if not budget and (_in_word(text[start - 1 : start] or " ", pattern[0]) or _in_word(pattern[-1], text[end + 1 : end + 2] or " ")):
                    continue  # a short item counts only as words of its own
                lo, hi = max(0, start - budget), start + len(pattern) + budget
                if windows[item] and lo <= windows[item][-1][1]:
                    windows[item][-1][0] = min(lo, windows[item][-1][0])
                    windows[item][-1][1] = max(hi, windows[item][-1][1])
                else:
                    windows[item].append([lo, hi])
        found = []
        for item, spans in windows.items():
            item_id, pattern, budget = self.items[item]
            best = None
            for lo, hi in spans:
                if (hit := closest_end(pattern, text[lo:hi], budget if best is None else best[0] - 1)) is not None:
                    best = hit[0], lo + hit[1]
                if best and not best[0]:
                    break
            if best:
                edits, end = best
                lo = max(0, end - len(pattern) - edits)
                found.append((item_id, edits, end - closest_end(pattern[::-1], text[lo:end][::-1], edits)[1], end))
        return found


def _item_batches(benchmark: DataFrame, item_id: str, item_text: str, batch_chars: int) -> Iterator[list[tuple]]:
    """The items in batches of about ``batch_chars`` characters, at least one batch."""
    items = benchmark.select(benchmark[item_id].alias("item_id"), benchmark[item_text].cast("string").alias("text")).where("length(trim(text)) > 0")
    batches = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / batch_chars))
    for batch in range(batches):
        yield [tuple(x) for x in items.where(F.pmod(F.xxhash64("text"), F.lit(batches)) == batch).collect()]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", batch_chars: int = 20_000_000) -> DataFrame:
    """Documents that hold test items, up to ``error_rate`` edits for each character of the item.

    Case and white space don't count.  Returns a row for each document row and item found in it:
    ``doc_id``, ``item_id``, ``edits``, and ``start`` and ``end`` of the closest occurrence in the
    lower-cased text with single spaces.  Null and empty texts hold nothing, and null or empty items
    are found nowhere.  Items too short for an edit must begin and end where words do.  Items are sent to the executors in batches of about ``batch_chars``
    characters, each of which is one pass over the documents.
    """
    docs = keyed_text(docs, doc_id, text)
    item_type = T.StructField("item_id", benchmark.schema[item_id].dataType)
    columns = [T.StructField("edits", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    schema = T.StructType([docs.schema["doc_id"], item_type, *columns])

    def one_pass(items: list[tuple]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def search(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = ItemFinder(sent.value, error_rate).find
            for record in records:
                hits = [(i, *hit) for i, value in enumerate(record.column("text")) for hit in find(normalised(value.as_py() or ""))]
                if hits:
                    rows, *found = zip(*hits)
                    yield pa.RecordBatch.from_arrays([record.column("doc_id").take(pa.array(rows)), *map(pa.array, found[:1]), pa.array(found[1], pa.int32()), *map(pa.array, found[2:])], names=schema.names)

        return docs.mapInArrow(search, schema)

    return reduce(DataFrame.unionByName, map(one_pass, _item_batches(benchmark, item_id, item_text, batch_chars)))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, text: str = "text", item_id: str = "item_id", item_text: str = "text", batch_chars: int = 20_000_000) -> DataFrame:
    """The rows of ``docs`` that hold none of the test items, by the same rules."""
    for items in _item_batches(benchmark, item_id, item_text, batch_chars):
        docs = docs.where(_holds_none(docs.sparkSession.sparkContext.broadcast(items), error_rate)(docs[text].cast("string")))
    return docs


def _holds_none(items: Broadcast, error_rate: float):
    @F.pandas_udf("boolean")
    def clean(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = ItemFinder(items.value, error_rate).find
        for texts in values:
            yield pd.Series([not find(normalised(x or "")) for x in texts], dtype=bool)

    return clean
