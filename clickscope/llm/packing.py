"""Packing tokenised documents into training sequences, in order, by dynamic programming.

Every partition's documents form one token stream.  The cuts between sequences are chosen among
document ends and sentence ends so that padding plus penalties for cut documents is smallest.
A sequence may start at any earlier cut within its capacity; a monotone queue holds the best of
those, so each candidate is looked at a constant number of times.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickscope.llm.common import keyed_text

#: Cost, in padding tokens, of a cut at a document's end, at a sentence's end, and elsewhere.
DOCUMENT_CUT, SENTENCE_CUT, HARD_CUT = 0, 16, 64
#: A stretch without a document or sentence end gets a candidate cut after so many tokens.
STRETCH = 256
#: Tokens that are planned at once; the open end of the plan is carried over.
PLAN_TOKENS = 1 << 20
#: Bytes of text that are encoded together.
BLOCK_BYTES = 8_000_000

# Texts of plain Latin letters, ASCII signs and white space split alike in `re` and in the tokenizer.
_UNUSUAL = re.compile("[^\t-\r\x20-~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ɏ]|<\\|")
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u024f\u2c65\u2c66"
_PIECES = re.compile(rf"[{_LETTERS}]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^\s0-9{_LETTERS}]+")

# Byte-level vocabularies write a byte as its Latin-1 character if that is visible, and the others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = dict(zip(sorted(set(range(256)) - set(_VISIBLE)), map(chr, range(0x100, 0x200))))
_SPELLED = "".join(_BYTE_CHARS.get(x, chr(x)) for x in range(256))  # the character of each byte


class _Words(dict):
    """Packed ids of lower-case words and signs; ``tokenize`` finds them when they are first asked for."""

    def __init__(self, tokenize: Callable[[str], list]) -> None:
        self.tokenize = tokenize

    def __missing__(self, word: str) -> bytes:
        spelled = word if word.isascii() else charmap_decode(word.encode(), "strict", _SPELLED)[0]
        self[word] = ids = array("I", [x.id for x in self.tokenize(spelled)]).tobytes()
        return ids


class WordTokenizer:
    """Encodes whole texts to packed little-endian 32-bit ids, remembering the ids of each word.

    It is for word-level BPE files whose words don't influence each other, so what stands between
    white space is encoded once for many texts.  Where that has characters outside plain Latin, it
    goes through the whole tokenizer.
    """

    def __init__(self, path: str, remembered: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.words = _Words(self.tokenizer.model.tokenize)

    def sentence_ends(self) -> np.ndarray:
        """Ids of the tokens that end a sentence."""
        marks = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in (".", "!", "?", "。"))
        return np.array([ids[-1] for ids in marks if ids], np.uint32)

    def _packed(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end; a null text has none."""
        if len(self.words) > self.remembered:
            self.words.clear()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        known, ids = self.words.get, self.words.__getitem__
        found = [
            known(x) or (self._packed(x) if _UNUSUAL.search(x) else b"".join(map(ids, _PIECES.findall(x.lower()))))
            for x in coded.dictionary.to_numpy(zero_copy_only=False)
        ]
        # Every occurrence takes its stretch of the distinct words' ids.
        sizes, places = np.fromiter(map(len, found), np.int64, len(found)) // 4, coded.indices.to_numpy()
        taken = sizes[places]
        ends = np.append(0, np.cumsum(taken))
        at = np.repeat((np.cumsum(sizes) - sizes)[places] - ends[:-1], taken)
        at += np.arange(len(at))
        return np.frombuffer(b"".join(found), "<u4")[at], ends[np.cumsum(split.value_lengths().to_numpy())]

    def encode_blocks(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``encode_all`` for one stretch of the texts after another, each of about ``BLOCK_BYTES``, with ``end_id`` after each text."""
        blocks = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            ids, ends = self.encode_all(texts.slice(a, b - a))
            yield np.insert(ids, ends, end_id), ends + np.arange(1, b - a + 1)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for ``path``; later tasks reuse the words it has seen."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def plan_cuts(at: np.ndarray, penalty: np.ndarray, capacity: int) -> tuple[list[float], list[int]]:
    """Cheapest plan up to each candidate cut.

    ``at`` has ascending token positions, from 0, no two further apart than ``capacity``.  A
    sequence costs its padding and the penalty of the cut that ends it.  Returns each candidate's
    cost and the candidate where its last sequence starts.
    """
    positions, costs, starts = at.tolist(), [0.0], [0]
    queue = deque([(0.0, 0)])  # (cost + position, candidate), ascending: the front is the best start
    for i, extra in enumerate(penalty.tolist()[1:], 1):
        here = positions[i]
        while positions[queue[0][1]] < here - capacity:
            queue.popleft()
        value, start = queue[0]
        cost = value + capacity - here + extra
        costs.append(cost)
        starts.append(start)
        while queue and queue[-1][0] >= cost + here:
            queue.pop()
        queue.append((cost + here, i))
    return costs, starts


class _Packer:
    """Packs one partition's stream; holds at most one plan's tokens and a document."""

    def __init__(self, capacity: int, sentence_ends: np.ndarray, first_sequence: int) -> None:
        self.capacity, self.sentence_ends, self.sequence = capacity, sentence_ends, first_sequence
        self.docs, self.ids, self.held = [], [], 0  # (doc id, tokens before, tokens in all), packed ids

    def add(self, doc_id: object, ids: bytes) -> list[tuple]:
        self.docs.append((doc_id, 0, len(ids) // 4))
        self.ids.append(ids)
        self.held += len(ids) // 4
        return self._cut(False) if self.held >= PLAN_TOKENS else []

    def finish(self) -> list[tuple]:
        return self._cut(True) if self.held else []

    def _cut(self, last: bool) -> list[tuple]:
        stream = b"".join(self.ids)
        ids = np.frombuffer(stream, "<u4")
        ends = np.cumsum([len(x) // 4 for x in self.ids])
        sentences = np.flatnonzero(np.isin(ids, self.sentence_ends)) + 1
        at = np.union1d(np.append(ends, 0), sentences)
        long = np.flatnonzero(np.diff(at) > STRETCH)
        at = np.union1d(at, np.concatenate([np.arange(at[i], at[i + 1], STRETCH) for i in long])) if len(long) else at
        penalty = np.full(len(at), HARD_CUT)
        penalty[np.searchsorted(at, sentences)] = SENTENCE_CUT
        penalty[np.searchsorted(at, ends)] = DOCUMENT_CUT
        costs, starts = plan_cuts(at, penalty, self.capacity)
        if last:
            end = len(at) - 1
        else:  # the best place from which the next plan can go on
            near = int(np.searchsorted(at, at[-1] - self.capacity))
            end = near + int(np.argmin(np.array(costs[near:]) + at[near:]))
        cuts = []
        while end:
            cuts.append(int(at[end]))
            end = starts[end]
        cuts.append(0)
        cuts.reverse()
        if last:
            cuts[-1:] = self._tail(cuts[-2], cuts[-1])
        return self._emit(stream, ends, np.array(cuts))

    def _tail(self, start: int, end: int) -> list[int]:
        """Ends for the stream's last sequence: power-of-two lengths need no padding, so it is split into those that pay."""
        cuts = []
        while (left := end - start) & (left - 1) and self.capacity - left > HARD_CUT:
            start += 1 << (left.bit_length() - 1)
            cuts.append(start)
        return [*cuts, end]

    def _emit(self, stream: bytes, ends: np.ndarray, cuts: np.ndarray) -> list[tuple]:
        first = ends - np.array([len(x) // 4 for x in self.ids])
        edges = np.union1d(cuts, ends[ends < cuts[-1]])
        doc = np.searchsorted(ends, edges[:-1], "right")
        sequence = np.searchsorted(cuts, edges[:-1], "right") - 1
        rows = []
        for a, b, d, s, f, c in zip(edges[:-1].tolist(), edges[1:].tolist(), doc.tolist(), sequence.tolist(), first[doc].tolist(), cuts[sequence].tolist()):
            doc_id, before, tokens = self.docs[d]
            rows.append((doc_id, before + a - f, b - a, stream[4 * a : 4 * b], tokens, self.sequence + s, a - c))
        self.sequence += len(cuts) - 1
        d = int(np.searchsorted(ends, cuts[-1], "right"))
        if d < len(self.docs):
            (doc_id, before, tokens), done = self.docs[d], int(cuts[-1] - first[d])
            self.docs, self.ids = [(doc_id, before + done, tokens), *self.docs[d + 1 :]], [self.ids[d][4 * done :], *self.ids[d + 1 :]]
        else:
            self.docs, self.ids = [], []
        self.held = int(ends[-1] - cuts[-1])
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Each document is its token ids and then ``end_id``, so an empty or null text has one token.
    Returns a row for each piece of a document: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (packed little-endian 32-bit token ids), ``doc_tokens``, ``sequence_id``
    and ``offset`` (the piece's place in its sequence).  Repeated rows are packed as often as they
    occur.  Sequence ids are unique, not consecutive.  Each partition is packed by itself, and its
    last sequence is split into power-of-two lengths where that saves padding.
    """
    docs = keyed_text(docs, doc_id, text)
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in (("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kinds = tokenizer(tokenizer_path), None
        packer = _Packer(capacity, words.sentence_ends(), TaskContext.get().partitionId() << 33)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=schema.names)

        for batch in batches:
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            keys = iter(batch.column("doc_id").to_pylist())
            for ids, ends in words.encode_blocks(batch.column("text"), end_id):
                stream, ends = ids.tobytes(), (4 * ends).tolist()
                for a, b in zip([0, *ends], ends):
                    if rows := packer.add(next(keys), stream[a:b]):
                        yield table(rows)
        if rows := packer.finish():
            yield table(rows)

    return docs.mapInArrow(pack, schema)
