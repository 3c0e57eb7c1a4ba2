import itertools
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from clickscope.llm import packing
from clickscope.llm.packing import WordTokenizer, pack_documents, plan_cuts, tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_plan_is_the_cheapest():
    at, penalty = np.array([0, 3, 5, 6, 9, 13, 14, 16]), np.array([0, 4, 0, 2, 0, 3, 1, 0])
    costs, _ = plan_cuts(at, penalty, 8)
    plans = []
    for n in range(len(at)):
        for inner in itertools.combinations(range(1, len(at) - 1), n):
            cuts = [0, *inner, len(at) - 1]
            lengths = [at[b] - at[a] for a, b in zip(cuts, cuts[1:])]
            if max(lengths) <= 8:
                plans.append(sum(8 - x for x in lengths) + sum(penalty[i] for i in cuts[1:]))
    assert costs[-1] == min(plans)


def test_words_encode_as_whole_texts_do():
    words = tokenizer(PATH)
    for text in ["", "I'd say it's FINE_ 2day; don't!", "ÀÉ ß µ ²³ Ǆ á İx", "語 emoji \U0001f600 <|endoftext|>", "a b\x85c\x1cd", "ȺȾ ŉ"]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_words_are_looked_up_once(monkeypatch):
    words, asked = WordTokenizer(PATH), []
    split = packing._PIECES
    monkeypatch.setattr(packing, "_PIECES", SimpleNamespace(findall=lambda text: asked.append(text) or split.findall(text)))
    monkeypatch.setattr(packing, "BLOCK_BYTES", 5000)
    texts = ["Walking, there and back.\n" * 90, None, "", "back.\tthere 語 \x1c", "x" * 9000, "there"]
    found = [part.tolist() for ids, ends in words.encode_blocks(pa.array(texts), 2) for part in np.split(ids, ends[:-1])]
    assert found == [words.tokenizer.encode(x or "", add_special_tokens=False).ids + [2] for x in texts]
    assert sum(map(len, asked)) < 9100  # the repeated sentence is not split again and again


def test_every_token_is_in_one_gapless_piece(spark):
    texts = {1: "Some words. " * 700, 2: None, 3: "", 4: "word " * 3000, 5: "Hello there.", 6: "One. Two! " * 50}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(5, "Hello there.", 2)], "doc_id bigint, text string, length int").coalesce(1)
    pieces = pack_documents(docs, PATH, end_id=2, capacity=512).orderBy("sequence_id", "offset").toPandas()
    encode = tokenizer(PATH).tokenizer.encode
    for key, text in texts.items():
        mine = pieces[pieces.doc_id == key].sort_values(["start", "sequence_id"])
        whole = encode(text or "", add_special_tokens=False).ids + [2]
        copies = 2 if key == 5 else 1
        assert np.frombuffer(b"".join(mine.ids), "<u4").tolist() == whole * copies
        assert (mine.doc_tokens == len(whole)).all()
    for _, sequence in pieces.groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 512
    held = pieces.groupby("sequence_id").length.sum()
    assert np.where(held & (held - 1) == 0, 0, 512 - held).sum() < 0.1 * held.sum()
    assert pack_documents(docs.limit(0), PATH, end_id=2).count() == 0
