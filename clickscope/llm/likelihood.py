"""Log probability of documents under a subword lattice.

A word's probability is the sum over all ways to split it into pieces of an existing vocabulary,
found by the forward recursion in log space.  The pieces' probabilities are counted on the training
documents.  Words seen in training are also arcs of the lattice: a whole word has its relative
frequency, and the share that Good and Turing leave to unseen words goes to the splits.

Every block of documents sends its distinct words once, each with the documents that hold it.  The
words' scores are joined to them and summed per document, so neither the vocabulary nor the texts
are ever in one place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import saved, utf8

#: Text bytes of a block of documents.
BLOCK_BYTES = 24_000_000
_SPACE = "▁"
_NO_PIECE = -math.inf
_LN10 = math.log(10)


def _log10_sum(logs: list[float]) -> float:
    """Log10 of the sum of numbers that are given by their log10; they may be far too small for a double."""
    top = max(logs)
    return top + math.log10(sum([math.exp((x - top) * _LN10) for x in logs]))


class PieceLattice:
    """Pieces of a sentencepiece vocabulary with log10 probabilities; bytes stand for characters without a piece."""

    def __init__(self, path: str, counts: dict[int, int] | None = None) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        seen = np.full(size, 0.5)
        for piece, n in (counts or {}).items():
            seen[piece] += n
        scores = np.log10(seen / seen.sum()).tolist()
        self.bytes = [scores[self.model.piece_to_id(f"<0x{x:02X}>")] for x in range(256)]
        usable = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.pieces = {self.model.id_to_piece(i): scores[i] for i in usable}
        for piece in list(self.pieces):  # beginnings of pieces are listed too, so that a search can stop early
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], _NO_PIECE)

    def log10(self, word: str) -> float:
        """Log10 of the summed probability of all splits of ``word``."""
        text, pieces = _SPACE + word, self.pieces
        size = len(text)
        ways: list[list[float]] = [[0.0], *([] for _ in text)]  # log10 probabilities of the ways to each place
        for start, arriving in enumerate(ways[:-1]):
            if not arriving:
                continue
            way = arriving[0] if len(arriving) == 1 else _log10_sum(arriving)
            alone = _NO_PIECE  # the first character as a piece of its own
            for end in range(start + 1, size + 1):
                if (p := pieces.get(text[start:end])) is None:
                    break
                if p != _NO_PIECE:
                    ways[end].append(way + p)
                    if end == start + 1:
                        alone = p
            if alone == _NO_PIECE:
                ways[start + 1].append(way + sum([self.bytes[x] for x in text[start].encode("utf-8", "surrogatepass")]))
        return _log10_sum(ways[-1])


_lattices: dict[tuple, PieceLattice] = {}


def _lattice(path: str, counts: dict[int, int] | None = None) -> PieceLattice:
    """This process's lattice; later tasks of one model reuse it."""
    key = (path, None if counts is None else hash(tuple(sorted(counts.items()))))
    if key not in _lattices:
        _lattices.clear()
        _lattices[key] = PieceLattice(path, counts)
    return _lattices[key]


@dataclass
class CorpusCounts:
    """What the training documents hold: tokens, distinct tokens, and tokens that occur once."""

    tokens: int
    distinct: int
    once: int
    ends: int

    @property
    def unseen(self) -> float:
        """Good-Turing share of the probability for tokens that training lacks."""
        return min(0.5, (self.once + 1) / (self.tokens + 2))


def _words(docs: DataFrame) -> DataFrame:
    """Every distinct word with its count in training; words that only other documents have count 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        others: set[bytes] = set()

        def rows() -> pa.RecordBatch:
            words = [*seen, *(others - seen.keys())]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([seen[x] for x in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text, training in zip(utf8(batch.column("text")), batch.column("training").to_pylist()):
                (seen if training else others).update(text.lower().split())
            if len(seen) + len(others) > 1_500_000:
                yield rows()
                seen, others = Counter(), set()
        yield rows()

    return docs.select("text", "training").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _piece_counts(words: DataFrame, path: str) -> dict[int, int]:
    """In how many distinct training words the vocabulary's own segmentation uses each piece, repeats counted.

    Distinct words resemble unseen ones more than running text does.  There is at most one row for each piece.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _lattice(path).model.encode
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for pieces in encode([x.decode() for x in batch.column("word").to_pylist()], num_threads=1):
                for piece in pieces:
                    seen[piece] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["piece", "n"])

    return dict(map(tuple, words.where("n > 0").select("word").mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n")).collect()))


def _packed(ids: pa.ChunkedArray) -> bytes:
    """Document ids of any type as bytes: a column of them costs Spark more than all else in a row."""
    sink = pa.BufferOutputStream()
    table = pa.table({"ids": ids.combine_chunks()})
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _postings(docs: DataFrame) -> DataFrame:
    """For each block of documents, every distinct word with the places and counts of the documents that hold it.

    One more row lists the block's document ids and their tokens.  It has a space and the block's
    number for a word, which no text holds, so that these rows spread over the tasks of a join.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        index: dict[bytes, int] = {}
        word_at, doc_at, times, ids, held, size = [], [], [], [], [], 0
        names = ["block", "word", "at", "times"]

        def rows() -> Iterator[pa.RecordBatch]:
            word, doc, n = np.array(word_at, np.int32), np.repeat(np.arange(len(doc_at), dtype=np.int32), doc_at), np.array(times, np.int32)
            order = np.argsort(word, kind="stable")
            cuts = (np.searchsorted(word[order], np.arange(len(index) + 1)) * 4).astype(np.int32)
            data = [pa.Array.from_buffers(pa.binary(), len(index), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(x[order]))]) for x in (doc, n)]
            whole = pa.RecordBatch.from_arrays([pa.array(np.full(len(index), block)), pa.array(list(index), pa.binary()), *data], names=names)
            for start in range(0, len(index), 50_000):
                yield whole.slice(start, 50_000)
            listed = [[block], [b" %d" % block], [_packed(pa.chunked_array(ids))], [np.array(held, np.int64).tobytes()]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, listed)), names=names)

        for batch in batches:
            for i, text in enumerate(utf8(batch.column("text"))):
                seen = Counter(text.lower().split())
                word_at.extend([index.setdefault(x, len(index)) for x in seen])
                times.extend(seen.values())
                doc_at.append(len(seen))
                ids.append(batch.column("doc_id").slice(i, 1))
                held.append(seen.total() + 1)
                size += len(text)
                if size > BLOCK_BYTES:
                    yield from rows()
                    block, index, size = block + 1, {}, 0
                    word_at, doc_at, times, ids, held = [], [], [], [], []
        if ids:
            yield from rows()

    return docs.select("doc_id", "text").mapInArrow(run, "block bigint, word binary, at binary, times binary")


def score_documents(docs: DataFrame, training: Column, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows for which ``training`` is true.

    Tokens are the words between ASCII white space, with A-Z in lower case, and one end for each
    document.  ``vocabulary`` is the path of a sentencepiece model file.  Returns one row for each
    input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (a word unigram with half a count added for each distinct token and one unknown)
    and ``score`` (the lattice's).  Null texts count as empty: just an end.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    words = saved(_words(rows))
    ends = rows.where("training").count()
    count = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    corpus = CorpusCounts((count[0] or 0) + ends, count[1] + (ends > 0), count[2] + (ends == 1), ends)
    pieces = docs.sparkSession.sparkContext.broadcast(_piece_counts(words, vocabulary))
    total = corpus.tokens + 0.5 * (corpus.distinct + 1)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(vocabulary, pieces.value)
        unseen = math.log10(corpus.unseen)
        for batch in batches:
            n = np.array(batch.column("n"), np.float64)
            spelled = np.array([lattice.log10(x.decode()) for x in batch.column("word").to_pylist()]) + unseen
            whole = np.log10(np.where(n > 0, n, 1) / max(1, corpus.tokens)) + math.log10(1 - corpus.unseen)
            score = np.where(n > 0, np.logaddexp(whole * math.log(10), spelled * math.log(10)) / math.log(10), spelled)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(score)], names=["word", "n", "score"])

    scored = words.mapInArrow(score_words, "word binary, n bigint, score double")
    found = _postings(rows).join(scored, "word", "left").select("block", "at", "times", "n", "score")
    end_base = math.log10((corpus.ends + 0.5) / total)
    end_score = math.log10((1 - corpus.unseen) * corpus.ends / corpus.tokens) if corpus.ends else math.log10(0.5)
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(x, T.LongType()) for x in ("n_tokens", "n_known", "train_tokens")), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def gather(block: pa.Table) -> pa.Table:
        real = block["n"].is_valid()
        listed = block.filter(pc.invert(real))
        ids = pa.ipc.open_stream(listed["at"][0].as_py()).read_all()["ids"]
        tokens = np.frombuffer(listed["times"][0].as_py(), np.int64)
        words = block.filter(real)
        at, times = (np.frombuffer(b"".join(words[c].to_pylist()), np.int32) for c in ("at", "times"))
        each = np.array(pc.binary_length(words["at"])) // 4
        n, score = np.array(words["n"], np.float64), np.array(words["score"])
        base = np.log10((n + 0.5) / total)
        sums = [np.bincount(at, times * np.repeat(x, each), minlength=len(tokens)) for x in (n > 0, base, score)]
        known = sums[0].astype(np.int64) + (corpus.ends > 0)
        columns = [ids, pa.array(tokens), pa.array(known), pa.array(np.full(len(tokens), corpus.tokens)), pa.array(sums[1] + end_base), pa.array(sums[2] + end_score)]
        return pa.Table.from_arrays(columns, names=schema.names)

    return found.groupBy("block").applyInArrow(gather, schema)
