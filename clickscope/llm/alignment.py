"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers split one text.  Where tokens of both end at the same byte, the text is cut, and the
tokens between two such cuts form a group; every token of one side is linked with every token of the
other side of its group.  How many documents link a pair of ids tells which ids stand for each other.

Both vocabularies keep words apart, so a block of documents aligns each distinct stretch of text
once.  It sends each pair of ids once, with the documents that link it, to the corpus-wide counts;
neither pairs nor texts are ever in one place.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import keyed_text, saved

#: A block of documents ends beyond so many text characters, or so many in its distinct chunks, which bound its memory.
BLOCK_CHARACTERS, DISTINCT_CHARACTERS = 16_000_000, 6_000_000
#: Distinct chunks aligned at a time, chunks joined to one text for the tokenizers, and documents' chunks counted at a time.
ALIGNED, JOINED, COUNTED = 20_000, 100, 200_000

# A chunk begins at a space that ends a word and has another word after it.
_CHUNK = re.compile(r"(?<=\S)(?= \s*\S)")


def align(ends_a: Iterable[int], ends_b: Iterable[int]) -> tuple[list[int], list[int], list[int]]:
    """The ends that both sides share, and how many tokens of each side lie before them.

    Between two neighbours in these lists lies one group of each side's tokens.
    """
    shared, at_a, at_b = np.intersect1d(np.asarray(ends_a, np.int64), np.asarray(ends_b, np.int64), assume_unique=True, return_indices=True)
    return shared.tolist(), (at_a + 1).tolist(), (at_b + 1).tolist()


class Groups(dict):
    """Numbers of groups, by both sides' packed ids; a new group's text and links are worked out once."""

    def __init__(self) -> None:
        self.texts: list[bytes] = []
        self.links: list[list[int]] = []  # distinct pairs of ids, as a << 32 | b
        self.times: list[list[int]] = []  # how often each occurs
        self.totals: list[int] = []

    def __missing__(self, packed: tuple[bytes, bytes]) -> int:
        a, b = (np.frombuffer(x, np.int32).tolist() for x in packed)
        times_a, times_b = Counter(a), Counter(b)
        self.texts.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}".encode())
        self.links.append([i << 32 | j for i in times_a for j in times_b])
        self.times.append([n * m for n in times_a.values() for m in times_b.values()])
        self.totals.append(len(a) * len(b))
        self[packed] = number = len(self.texts) - 1
        return number


class Chunks(dict):
    """Numbers of distinct chunks, in the order in which they first occur."""

    characters = 0

    def __missing__(self, chunk: str) -> int:
        self.characters += len(chunk)
        self[chunk] = number = len(self)
        return number


def _within(first: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The positions of all ranges that begin at ``first`` and have ``width`` places, one after the other."""
    return np.arange(width.sum()) + np.repeat(first - (np.cumsum(width) - width), width)


def _sizes(lists: Iterable) -> np.ndarray:
    return np.array(list(map(len, lists)), np.int64)


class Aligner:
    """Aligns texts by a byte-level vocabulary (A) and a sentencepiece vocabulary (B), each given as a file."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        alphabet = sorted(ByteLevel.alphabet())  # a byte's own character if it is visible; the others follow from U+0100 on
        hidden = iter(sorted(set(range(256)) - set(map(ord, alphabet))))
        as_byte = {x: ord(x) if ord(x) < 256 else next(hidden) for x in alphabet}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(as_byte.get(x, 0) for x in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = _sizes(self.bytes_a), _sizes(self.bytes_b)
        self.apart = not any(re.search("[^▁]▁", p) for p in pieces)  # no piece reaches into the next word

    def split(self, text: str) -> list[str]:
        """Chunks of a space and the text, which both sides encode independently of each other."""
        return _CHUNK.split(" " + text) if self.apart else [" " + text]

    def _lines(self, chunks: list[str]) -> Iterator[list[str]]:
        """The chunks in order, in runs that both sides encode like their chunks one by one: white space only ends a run."""
        start = 0
        for i, chunk in enumerate(chunks, 1):
            if i - start == JOINED or i == len(chunks) or chunk[-1].isspace() or not self.apart:
                yield chunks[start:i]
                start = i

    def _spelled(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both sides' ids of each text; None if either side's tokens don't spell it."""
        found_a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        for text, a, b in zip(texts, found_a, self.b.encode([x[1:] for x in texts], num_threads=1)):
            data, a = text.encode(), a.ids
            fits = b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if fits else None

    def align(self, chunks: list[str], groups: Groups) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Numbers of all chunks' groups in order, and per chunk: tokens of A, of B and groups, and the groups' text.

        A chunk that either side's tokens don't spell has no groups.
        """
        ids_a, ids_b, fits = array("i"), array("i"), []
        lines = list(self._lines(chunks))
        for line, found in zip(lines, self._spelled(list(map("".join, lines)))):
            alone = found is None and len(line) > 1
            for ids in self._spelled(line) if alone else [found]:
                fits.extend([ids is not None] * (1 if alone else len(line)))
                if ids:
                    ids_a.extend(ids[0])
                    ids_b.extend(ids[1])
        a, b = np.array(ids_a, np.int32), np.array(ids_b, np.int32)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        shared, cuts_a, cuts_b = align(ends_a, ends_b)
        packed_a, packed_b = a.tobytes(), b.tobytes()
        cuts_a, cuts_b = [0, *(4 * x for x in cuts_a)], [0, *(4 * x for x in cuts_b)]
        numbers = [groups[packed_a[i:j], packed_b[k:m]] for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        ends = np.cumsum(np.where(fits, _sizes(x.encode() for x in chunks), 0))
        last = [np.searchsorted(x, ends, "right") for x in (ends_a, ends_b, np.array(shared, np.int64))]
        counts = np.diff(last, prepend=0).T
        named = list(map(groups.texts.__getitem__, numbers))
        text, stops = b";".join(named), np.append(0, np.cumsum(_sizes(named) + 1))
        starts, stops = stops[last[2] - counts[:, 2]].tolist(), stops[last[2]].tolist()
        return np.array(numbers, np.int32), counts, [text[i : max(i, j - 1)] for i, j in zip(starts, stops)]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(path_a: str, path_b: str) -> Aligner:
    """This process's aligner; later tasks use it again."""
    if (path_a, path_b) not in _aligners:
        _aligners[path_a, path_b] = Aligner(path_a, path_b)
    return _aligners[path_a, path_b]


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Block:
    """Documents that align each of their distinct chunks once; it keeps the chunks' numbers, not the texts."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner, self.number, self.chunks, self.ends, self.characters = aligner, Chunks(), array("i"), [0], 0

    def add(self, text: str) -> None:
        self.chunks.extend(map(self.number.__getitem__, self.aligner.split(text) if text else []))
        self.ends.append(len(self.chunks))
        self.characters += len(text)

    def full(self) -> bool:
        return self.characters > BLOCK_CHARACTERS or self.number.characters > DISTINCT_CHARACTERS

    def aligned(self) -> tuple[dict[str, object], dict[str, object]]:
        """The documents' own columns, and a row for each pair of ids with the places of the documents that link it.

        This uses up the block: chunks are freed as they are aligned.
        """
        groups, distinct, parts = Groups(), list(self.number), []
        self.number.clear()
        for i in range(0, len(distinct), ALIGNED):
            parts.append(self.aligner.align(distinct[i : i + ALIGNED], groups))
            distinct[i : i + ALIGNED] = [""] * len(parts[-1][2])
        numbers = np.concatenate([np.zeros(0, np.int32), *(x[0] for x in parts)])
        counts = np.concatenate([np.zeros((0, 3), np.int64), *(x[1] for x in parts)])
        spelled = list(chain.from_iterable(x[2] for x in parts))
        del distinct, parts
        first = np.cumsum(counts[:, 2]) - counts[:, 2]
        running = np.append(0, np.cumsum(np.array(groups.totals, np.int64)[numbers]))
        counts = np.column_stack([counts, running[first + counts[:, 2]] - running[first]])
        width = _sizes(groups.links)
        begin = np.cumsum(width) - width
        pairs, code = np.unique(np.array(list(chain.from_iterable(groups.links)), np.int64), return_inverse=True)
        each = np.array(list(chain.from_iterable(groups.times)), np.int64)

        digests, sums, held = [], [np.zeros((0, 4), np.int64)], [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64))]
        start, ends = 0, np.array(self.ends)
        while start < len(ends) - 1:
            # Some whole documents at a time: their groups, then their pairs of ids.
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + COUNTED, "right")) - 1)
            size = np.diff(ends[start : stop + 1])
            chunk, doc = np.array(self.chunks[ends[start] : ends[stop]], np.int64), np.repeat(np.arange(len(size)), size)
            broken = np.bincount(doc, counts[chunk, 2] == 0, len(size)) > 0
            chunk, doc = chunk[~broken[doc]], doc[~broken[doc]]
            named, cuts = list(map(spelled.__getitem__, chunk.tolist())), np.searchsorted(doc, np.arange(len(size) + 1)).tolist()
            digests += [hashlib.sha256(b";".join(named[i:j])).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]
            sums.append(np.column_stack([np.bincount(doc, x[chunk], len(size)).astype(np.int64) for x in counts.T]))
            group = numbers[_within(first[chunk], counts[chunk, 2])]
            found, times = np.unique(np.repeat(doc, counts[chunk, 2]) * max(1, len(width)) + group, return_counts=True)
            doc, group = np.divmod(found, max(1, len(width)))
            item = _within(begin[group], width[group])
            found = np.repeat(doc, width[group]) * max(1, len(pairs)) + code[item]
            order = np.argsort(found)
            firsts = np.flatnonzero(np.diff(found[order], prepend=-1))
            if len(firsts):
                times = np.add.reduceat((np.repeat(times, width[group]) * each[item])[order], firsts)
                doc, pair = np.divmod(found[order][firsts], len(pairs))
                held.append((pair.astype(np.int32), (doc + start).astype(np.int32), times))
            start = stop
        docs = {"place": np.arange(len(digests)), "groups_sha256": digests} | dict(zip(_COUNTS, np.concatenate(sums).T))
        pair, doc, times = map(np.concatenate, zip(*held))
        order = np.argsort(pair, kind="stable")
        present, firsts = np.unique(pair[order], return_index=True)
        at, often, ends = doc[order].tobytes(), times[order].tobytes(), np.append(firsts, len(pair)).tolist()
        spans = list(zip(ends, ends[1:]))
        return docs, {"a": pairs[present] >> 32, "b": pairs[present] & 0xFFFFFFFF, "at": [at[4 * i : 4 * j] for i, j in spans], "times": [often[8 * i : 8 * j] for i, j in spans]}


def _linked(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """A row for each document, and a row for each block and pair of ids linked in it (where ``a`` isn't null)."""
    columns = [("block", T.LongType()), ("place", T.IntegerType()), *((x, T.LongType()) for x in _COUNTS), ("groups_sha256", T.StringType())]
    columns += [("a", T.LongType()), ("b", T.LongType()), ("at", T.BinaryType()), ("times", T.BinaryType())]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(*x) for x in columns)])
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        ids: list[pa.Array] = []
        block = Block(aligner)

        def rows(n: int, id_type: pa.DataType, **given: object) -> pa.RecordBatch:
            made = [pa.array(given[x], k) if x in given else pa.nulls(n, k) for x, k in zip(schema.names, [id_type, *kinds])]
            return pa.RecordBatch.from_arrays(made, names=schema.names)

        def aligned() -> Iterator[pa.RecordBatch]:
            own, linked = block.aligned()
            keys = pa.concat_arrays(ids)
            yield rows(len(keys), keys.type, doc_id=keys, block=np.full(len(keys), number), **own)
            for i in range(0, len(linked["a"]), 50_000):
                part = {k: x[i : i + 50_000] for k, x in linked.items()}
                yield rows(len(part["a"]), keys.type, block=np.full(len(part["a"]), number), **part)

        for batch in batches:
            for i, value in enumerate(batch.column("text")):
                ids.append(batch.column("doc_id").slice(i, 1))
                block.add(value.as_py() or "")
                if block.full():
                    yield from aligned()
                    number, ids, block = number + 1, [], Block(aligner)
        if ids:
            yield from aligned()

    return docs.mapInArrow(run, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """``a``, ``b``, ``count`` (documents that link the pair) and ``best``: whether no pair of ``a`` has a higher count."""
    counts = links.groupBy("a", "b").agg(F.sum(F.octet_length("at") / 4).cast("bigint").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How two tokenizers' tokens of every whole text line up, and how usual their links are in all documents.

    ``path_a`` is a byte-level ``tokenizers`` file, ``path_b`` a sentencepiece model that adds a space;
    A gets a space and the text.  Returns a row for each input row: ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` (pairs of token occurrences in one group), ``n_best`` (links
    whose pair of ids no other pair of the same A id beats in documents), ``count_sum`` (over the
    links, the number of documents that link the pair) and ``groups_sha256``, a digest of all groups.
    Null and empty texts, and those that either side's tokens don't spell, have zeros and an empty
    digest.  Repeated rows count as documents of their own.
    """
    found = saved(_linked(keyed_text(docs, doc_id, text), path_a, path_b))
    links = found.where("a is not null").select("block", "a", "b", "at", "times")
    counted = links.join(pair_counts(links), ["a", "b"]).select("block", "at", "times", "count", "best")

    def add(block: pa.Table) -> pa.Table:
        at, times = (np.frombuffer(b"".join(block[c].to_pylist()), k) for c, k in (("at", np.int32), ("times", np.int64)))
        each = [len(x) // 4 for x in block["at"].to_pylist()]
        best, total = np.zeros(at.max() + 1, np.int64), np.zeros(at.max() + 1, np.int64)
        np.add.at(best, at, times * np.repeat(np.array(block["best"]), each))
        np.add.at(total, at, times * np.repeat(np.array(block["count"]), each))
        place = np.flatnonzero(total)
        columns = [np.full(len(place), block["block"][0].as_py()), place.astype(np.int32), best[place], total[place]]
        return pa.Table.from_arrays(list(map(pa.array, columns)), names=["block", "place", "n_best", "count_sum"])

    sums = counted.groupBy("block").applyInArrow(add, "block bigint, place int, n_best bigint, count_sum bigint")
    joined = found.where("a is null").join(sums, ["block", "place"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("doc_id", *_COUNTS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
