"""Token files by round trip, and token alignment against a plain computation over whole texts."""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickscope.llm import alignment
from clickscope.llm.alignment import Aligner, Block, align, align_tokens
from clickscope.llm.token_files import Layout, read_token_files, read_token_span, with_checksums, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, x) for x in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made-up texts with unusual white space, signs and scripts.
ODD = ["", None, " ", "a  b ", "one\n two\r\n\tthree", "a b 　c", "\x00 x\x1c y", "<|endoftext|> <s>x</s> <0x41>", "語が 好き \U0001f600\U0001f600 é", "=" * 300, "x " * 3000, "I'll don't; {\r}", "▁ a▁b"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    mixed = ["".join(draw.choice(["the", " ", " ", "\n", "'s", "12", "é", "語", ".", "Walk", "▁", "\t"]) for _ in range(60)) for _ in range(60)]
    rows = [(i, x, 7) for i, x in enumerate([*ODD, *mixed, mixed[0]])]
    return spark.createDataFrame([*rows, (3, "again", 7), (None, "no id", 7)], "doc_id bigint, text string, place int").repartition(5, "text")


def test_token_files_round_trip(spark, docs, scratch):
    folder = write_token_files(docs, scratch, WORDS, end_id=2, files=4)
    stored = read_token_files(spark, folder).orderBy("start").collect()
    encode = Tokenizer.from_file(WORDS).encode
    expected = [(r.doc_id, encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]
    assert sorted(((r.doc_id, r.ids) for r in stored), key=str) == sorted(expected, key=str)
    assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored)])[:-1].tolist()
    assert [r.doc_id or -1 for r in stored] == sorted(r.doc_id or -1 for r in stored) and stored[0].doc_id is None
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in with_checksums(read_token_files(spark, folder)).collect()}
    assert sums == {(r.doc_id, r.start): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in stored}
    stream = [x for r in stored for x in r.ids]
    for start, stop in [(0, 5), (100, 3000), (len(stream) - 3, len(stream) + 9), (7, 7), (10**9, 10**9 + 1)]:
        span = read_token_span(spark, folder, start, stop).orderBy("start").collect()
        assert [x for r in span for x in r.ids] == stream[start:stop]
        assert all(len(r.ids) == r.n_tokens and stream[r.start : r.start + r.n_tokens] == r.ids for r in span)


def test_token_files_can_be_read_in_part(spark, scratch):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 50), x -> hex(xxhash64(id, x)))) AS text")
    folder = write_token_files(docs, scratch, WORDS, end_id=2, files=1, layout=Layout(row_group_bytes=1 << 20, page_bytes=8192, page_rows=500))
    [file] = [x for x in os.listdir(f"{folder}/tokens") if x.endswith(".parquet")]
    meta = pq.ParquetFile(f"{folder}/tokens/{file}").metadata
    assert meta.num_row_groups > 2
    columns = {meta.row_group(0).column(i).path_in_schema: meta.row_group(0).column(i) for i in range(meta.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["place"].encodings
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert all(x.has_offset_index and x.has_column_index for x in columns.values())
    lengths = read_token_files(spark, folder).where("doc_id = 4321").select("n_tokens")
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,4321)" in plan and "ids" not in plan and lengths.count() == 1


def test_token_files_of_nothing(spark, docs, scratch):
    assert with_checksums(read_token_files(spark, write_token_files(docs.limit(0), scratch, WORDS, end_id=2))).count() == 0


def test_shared_ends_cut_groups():
    assert align([2, 3, 6], [1, 3, 4, 6]) == ([3, 6], [2, 3], [2, 4])
    assert align([], []) == ([], [], []) and align([4], [4]) == ([4], [1], [1])


def plain_alignment(texts):
    """All columns by whole-text encoding, a scan over both sides' bytes, and links one by one."""
    a_side, b_side = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    found = []
    for text in texts:
        data, groups = (" " + (text or "")).encode(), []
        a = a_side.encode(" " + (text or ""), add_special_tokens=False)
        b = b_side.encode(text or "")
        # Offsets count characters, so byte lengths come from the byte-level signs, one for each byte.
        size_a = [len(x) for x in a.tokens]
        spelled = [b_side.id_to_piece(i) for i in b]
        size_b = [1 if b_side.is_byte(i) else len(x.replace("▁", " ").encode()) for i, x in zip(b, spelled)]
        joined = b"".join(bytes.fromhex(x[3:5]) if b_side.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b, spelled))
        if text and joined == data:
            i = j = at_a = at_b = 0
            group = ([], [])
            while i < len(size_a) or j < len(size_b):
                if at_a <= at_b:
                    at_a, i = at_a + size_a[i], i + 1
                    group[0].append(a.ids[i - 1])
                else:
                    at_b, j = at_b + size_b[j], j + 1
                    group[1].append(b[j - 1])
                if at_a == at_b:
                    groups.append(group)
                    group = ([], [])
        found.append(groups)
    links = [[(x, y) for g in groups for x in g[0] for y in g[1]] for groups in found]
    docs = Counter(pair for x in links for pair in set(x))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for groups, linked in zip(found, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(linked), sum(docs[p] == best[p[0]] for p in linked), sum(docs[p] for p in linked), hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_equals_a_plain_one(spark, docs, monkeypatch):
    rows = docs.collect()
    expected = [(r.doc_id, *x) for r, x in zip(rows, plain_alignment([r.text for r in rows]))]
    found = align_tokens(docs, BYTES, PIECES)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert align_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def aligned_block(aligner, texts):
    block = Block(aligner)
    for text in texts:
        block.add(text)
    own, linked = block.aligned()
    return [list(own[x]) for x in sorted(own)], sorted(zip(*(list(linked[x]) for x in sorted(linked))))


def test_alignment_is_the_same_in_small_steps(monkeypatch):
    draw, aligner = random.Random(5), Aligner(BYTES, PIECES)
    texts = [x or "" for x in ODD] + [" ".join(draw.choice(["the", "", "\n", "▁", "\x1c", "a\x1c", "語", "walking", "12.5"]) for _ in range(40)) for _ in range(40)]
    whole = aligned_block(aligner, texts)
    for name, size in {"ALIGNED": 7, "JOINED": 3, "COUNTED": 50}.items():
        monkeypatch.setattr(alignment, name, size)
    assert aligned_block(aligner, texts) == whole
    monkeypatch.setattr(alignment, "JOINED", 1)
    assert aligned_block(aligner, texts) == whole


def test_alignment_of_many_words_takes_little_memory():
    draw, aligner = random.Random(6), Aligner(BYTES, PIECES)
    syllables = ["wal", "king", "over", "ta", "ble", "s", "un", "der", "mo", "re", "light", "ing"]  # for made-up words
    texts = [" ".join("".join(draw.choices(syllables, k=5)) for _ in range(1000)) for _ in range(60)]
    tracemalloc.start()
    try:
        aligned_block(aligner, texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 * sum(map(len, texts))


def test_blocks_end_by_their_distinct_text(monkeypatch):
    monkeypatch.setattr(alignment, "DISTINCT_CHARACTERS", 40)
    block = Block(Aligner(BYTES, PIECES))
    for _ in range(9):
        block.add("the same words")
    assert not block.full()
    block.add("x" * 40)
    assert block.full()
