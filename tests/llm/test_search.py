"""Passages, benchmark items, vectors, archives and page texts."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from clickscope.llm import neighbours, passages
from clickscope.llm.archives import decode_record, read_archives, read_record, seek_table, write_archives
from clickscope.llm.decontamination import ItemFinder, closest_end, find_benchmark_items, without_benchmark_items
from clickscope.llm.extraction import extract_text, main_text
from clickscope.llm.neighbours import nearest_neighbours, probe_order
from clickscope.llm.passages import compact_windows, cut_words, passage_cells, repeated_passages, shingle_codes, without_repeats, word_codes


def text_of(draw, words):
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(words))


def test_compact_windows_cover_every_subsequence():
    draw = np.random.default_rng(3)
    hashes = draw.integers(1, 30, 200).astype(np.uint64)
    hashes[[60, 61, 140]] = 0
    starts, lowest = compact_windows(hashes, 7)
    for i in range(len(hashes) - 6):
        if hashes[i : i + 7].min():
            assert lowest[np.searchsorted(starts, i, "right") - 1] == hashes[i : i + 7].min()


def test_compact_windows_do_not_split_where_the_minimum_repeats():
    starts, lowest = compact_windows(np.array([5, 2, 9, 2, 7, 2, 8, 6], np.uint64), 3)
    assert starts.tolist() == [0] and lowest.tolist() == [2]


def test_repeated_passages_are_found_and_cut_once(spark):
    draw = np.random.default_rng(4)
    shared, near = text_of(draw, 60), text_of(draw, 120).split()
    edited = near.copy()
    edited[50] = "changed"
    rows = [(1, f"{text_of(draw, 80)} {shared} {text_of(draw, 30)}"), (2, f"{shared.upper()}\n{text_of(draw, 90)}"), (3, text_of(draw, 200)), (4, None), (5, "short"), (6, "short"), (9, " ".join(near)), (8, " ".join(edited)), (10, text_of(draw, 70))]
    rows += [(11, rows[-1][1]), (None, "")]
    docs = spark.createDataFrame([(*x, "s") for x in rows], "doc_id bigint, text string, start string")
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 8, 9, 10, 11}
    assert all(r.end - r.start >= 51 for r in found)
    kept = without_repeats(docs)
    left = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == docs.columns and left[3] == rows[2][1] and left[5] == left[6] == "short"
    assert sum(shared in (x or "").lower() for x in left.values()) == 1 and (10 in left) and (11 not in left)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_repeats_are_found_beside_texts_that_quote_a_part(spark):
    draw = np.random.default_rng(14)
    rows, whole = [], set()
    for _ in range(6):
        passage = text_of(draw, 60)
        part = " ".join(passage.split()[10:50])
        whole |= {len(rows), len(rows) + 1}
        rows += [(len(rows) + i, f"{text_of(draw, 20)} {passage if i < 2 else part} {text_of(draw, 20)}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in repeated_passages(docs).collect()} == whole


def test_each_round_moves_only_the_words_it_compares(spark, monkeypatch, capsys):
    draw, compared, rounds = np.random.default_rng(14), passages._compared, []

    def watched(pairs, words, *settings):
        rounds.append({r.node for r in words.collect()})
        assert rounds[-1] == {x for r in pairs.collect() for x in (r.node, r.keeper)}
        found = compared(pairs, words, *settings)
        found.collect()
        found.explain()
        return found

    monkeypatch.setattr(passages, "_compared", watched)
    passage = text_of(draw, 60)
    part = " ".join(passage.split()[10:50])
    texts = [f"{text_of(draw, 20)} {passage if i < 2 else part} {text_of(draw, 20)}" for i in range(40)] + [text_of(draw, 70) + " " + passage] + [None, "", "short"]
    repeated_passages(spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id bigint, text string"))
    assert len(rounds) > 1 and len(rounds[-1]) < len(rounds[0])
    assert "ReusedExchange" in capsys.readouterr().out


def test_edited_passages_share_a_cell():
    draw, apart = np.random.default_rng(15), 0
    for _ in range(1000):
        words = text_of(draw, 51).split()
        edited = words.copy()
        edited[draw.integers(51)] = "changed"
        a, b = (set(passage_cells(shingle_codes(word_codes(" ".join(x).encode())), 47)[-1].tolist()) for x in (words, edited))
        apart += not a & b
    assert apart < 10


def test_only_the_shared_words_are_reported_and_cut(spark):
    draw = np.random.default_rng(16)
    shared, around = text_of(draw, 60), [text_of(draw, 30) for _ in range(4)]
    docs = spark.createDataFrame([(i, f"{around[2 * i]} {shared} {around[2 * i + 1]}") for i in range(2)], "doc_id bigint, text string")
    assert {(r.doc_id, r.start, r.end) for r in repeated_passages(docs).collect()} == {(0, 30, 90), (1, 30, 90)}
    left = " ".join(r.text for r in without_repeats(docs).collect())
    assert all(x in left for x in around) and left.count(shared) == 1


def test_passages_equal_a_search_of_all_pairs(spark):
    draw = np.random.default_rng(17)
    pool = [text_of(draw, n).split() for n in (51, 55, 70, 90, 49, 50)]
    rows = []
    for i in range(40):
        parts = [text_of(draw, 40).split(), pool[draw.integers(6)].copy(), text_of(draw, 25).split(), pool[draw.integers(6)].copy()]
        if i % 3 == 0 and len(parts[1]) > 60:
            parts[1][30] = f"edit{i}"
        rows.append((i, " ".join(sum(parts, []))))
    rows += [(50, f"\n{' '.join(pool[5])}\n"), (51, f"\n{' '.join(pool[5])}\n")]  # equal texts of just 50 words
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")

    def held_elsewhere(text, others):
        """Words of ``text`` in stretches of 47 five-word runs that another text has, but for the edits."""
        words = text.split()
        runs, found = [tuple(words[i : i + 5]) for i in range(len(words) - 4)], set()
        for other in others:
            theirs = other.split()
            known = {tuple(theirs[i : i + 5]) for i in range(len(theirs) - 4)}
            shared = [x in known for x in runs]
            for i in range(len(runs) - 46):
                if sum(shared[i : i + 47]) >= 47 * 1.6 / 1.8 - 1e-9:
                    inside = [j for j in range(i, i + 47) if shared[j]]
                    found |= set(range(inside[0], inside[-1] + 5))
        return found

    found = {key: set() for key, _ in rows}
    for r in repeated_passages(docs).collect():
        found[r.doc_id] |= set(range(r.start, r.end))
    for key, text in rows:
        expected = held_elsewhere(text, [x for other, x in rows if other != key])
        assert len(found[key] ^ expected) <= 0.05 * len(expected), key
    left = [r.text for r in without_repeats(docs).collect()]
    assert all(sum(" ".join(x) in y for y in left) == 1 for x in pool[:2])


def test_cut_words_keeps_the_rest():
    assert cut_words("a  b c\nd e", [(1, 3)]) == "a  d e" and cut_words("a b", [(0, 2)]) == "" and cut_words(" a ", []) == " a "


def test_bit_parallel_distance():
    def plain(pattern, text):
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            row, last = [i], row
            for j, t in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != t)))
        return min(row), row.index(min(row))

    draw = np.random.default_rng(5)
    for _ in range(200):
        pattern, text = ("".join(draw.choice(list("abc"), n)) for n in (int(draw.integers(1, 90)), int(draw.integers(0, 120))))
        assert closest_end(pattern, text, 100) == plain(pattern, text)


def test_benchmark_items_with_edits(spark):
    draw = np.random.default_rng(6)
    item = text_of(draw, 25)
    wrong = item[:40] + "zz" + item[43:100] + item[101:]
    bench = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, text_of(draw, 25))], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"x {item.upper()} y", 0), (2, f"{text_of(draw, 9)}\n{wrong}", 0), (3, text_of(draw, 300), 0), (4, None, 0), (None, item[:90], 0)], "doc_id bigint, text string, item_id int")
    found = {r.doc_id: r for r in find_benchmark_items(docs, bench).collect()}
    assert set(found) == {1, 2} and found[1].edits == 0 and (found[1].start, found[1].end) == (2, 2 + len(item)) and 1 <= found[2].edits <= 4
    assert sorted(without_benchmark_items(docs, bench).select("doc_id").toPandas().doc_id.fillna(0)) == [0, 3, 4]
    assert find_benchmark_items(docs, bench, batch_chars=100).count() == 2
    assert find_benchmark_items(docs, bench.limit(0)).count() == 0 and find_benchmark_items(docs.limit(0), bench).count() == 0


def test_probe_order_has_no_two_borders_of_one_function():
    order = probe_order(4, 60)
    assert order[0] == () and len(set(order)) == len(order) and all(7 - j not in chosen for chosen in order for j in chosen)


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(7)
    centres = draw.standard_normal((30, 16))
    points = centres[draw.integers(0, 30, 600)] + 0.3 * draw.standard_normal((600, 16))
    points[100:140] = points[7]  # copies
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (3, points[3].tolist())]
    vectors = spark.createDataFrame([(*x, 1.0) for x in rows], "vec_id bigint, embedding array<double>, score double")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 7"), shard_rows=500).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = total = 0
    for query, mine in found.groupby("query_id"):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(600), -cosine))[:5]
        mine = mine.sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and mine.score.to_numpy() == pytest.approx(cosine[mine.vec_id])
        hits, total = hits + len({*best} & {*mine.vec_id}), total + 5
    assert total == 65 and hits / total >= 0.9
    assert found[found.query_id == 7].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]


def test_site_template_within_articles_is_removed(spark):
    page = "<body><p>Page {0}</p><main><article><p>Story of the day number {1}</p><div>Join our<p>club</div><div>Part {1}</div></article></main></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i, i)) for i in range(6)] + [(i, f"http://again.example/{i}", page.format(i, 0)) for i in range(10, 16)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3] == "Story of the day number 3\nPart 3"
    assert found[12] == "Story of the day number 0\nJoin our\nclub\nPart 0"


def test_only_near_vectors_are_ranked_exactly(monkeypatch):
    draw, near_best, kept = np.random.default_rng(21), neighbours._near_best, []

    def watched(*args):
        kept.append(len(near_best(*args)))
        return near_best(*args)

    def shard(rows, visited, column, ids):
        return pa.table({column: ids, "vector": pa.array(rows.tolist()), "buckets": pa.array([visited] * len(rows))})

    monkeypatch.setattr(neighbours, "_near_best", watched)
    points = draw.standard_normal((300, 24))
    points[200:210] = 3 * points[5]  # equal directions, so equal cosines but for rounding
    for scale in (1.0, 1e-170):
        rows = points * scale
        with np.errstate(all="ignore"):
            found = neighbours._best_in_shard(6, shard(rows[:9], [1], "vec_id", range(9)), shard(rows, [1], "ids", [[i] for i in range(300)]))
            cosine = [(rows * x).sum(axis=1) / (np.linalg.norm(rows, axis=1) * np.linalg.norm(x)) for x in rows[:9]]
        best = [neighbours._top(x, np.arange(300), 6) for x in cosine]
        assert found["ids"].to_pylist() == [[j] for x in best for j in x.tolist()]
        np.testing.assert_array_equal(found["score"].to_numpy(), np.concatenate([x[j] for x, j in zip(cosine, best)]))
    assert len(kept) == 9 and max(kept) < 20


def test_all_candidates_of_a_small_table_are_found(spark):
    points = np.random.default_rng(17).standard_normal((6, 64))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "vec_id bigint, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    for rows in (20_000, 2):
        found = nearest_neighbours(vectors, vectors, shard_rows=rows).orderBy("query_id", "rank").toPandas()
        assert found.vec_id.tolist() == [int(j) for i in range(6) for j in np.argsort(-(unit @ unit[i])) if j != i]


def test_archives_round_trip(spark, scratch):
    same = "<p>" + "same " * 40
    rows = [(5, "http://a/5", same), (2, "http://a/2", same), (3, None, None), (4, "http://a/4", "é" * 30), (6, "http://a/6", "é" * 30), (7, "u\r\nX: y", "\r\n\r\nContent-Length: 9\r\n\r\n" * 9), (None, "n", "no id")]
    pages = spark.createDataFrame([(*x, "d") for x in rows], "page_id bigint, url string, html string, digest string")
    index = write_archives(pages, f"file://{scratch}", frame_bytes=600)
    found = {r.record_id: r for r in read_archives(index).collect()}
    for key, _, html in rows:
        record, payload = found[None if key is None else str(key)], (html or "").encode()
        assert record.payload_digest == hashlib.sha256(payload).hexdigest() and record.payload_bytes == len(payload)
        assert (record.record_type, record.refers_to, record.payload) == (("revisit", "2", None) if key == 5 else ("response", None, payload))
    for place in index.collect():
        assert read_record(place.archive, place.frame_start, place.frame_bytes, place.offset)[0]["WARC-Record-ID"] == f"<urn:record:{place.record_id or ''}>"
    path = index.first().archive
    with open(path.removeprefix("file://"), "rb") as file:
        data = file.read()
    start, packed, plain = seek_table(path)[-1]
    frame = zstandard.ZstdDecompressor().decompress(data[start : start + packed])
    assert len(frame) == plain and decode_record(frame)[0]["WARC-Type"] in ("response", "revisit")
    assert read_archives(write_archives(pages.limit(0), f"file://{scratch}")).count() == 0


def test_main_text_of_odd_markup():
    assert main_text("") == "" and main_text("1 < 2 &amp; 3<br>4<!-- > --> <a href='x") == "1 < 2 & 3 4"
    assert main_text("<body><nav>menu</nav><p>one<b> two\n</b><p>three<ul><li>a<li>b</ul><script>'</p>'</script><div class='reader-comments'>hi<p>ho</div>end") == "one two\nthree\na\nb\nend"
    assert main_text("<div>around</div><article><header><h1>T</h1></header><p>x&nbsp; y</p><aside>no</aside></article>") == "T\nx y"


def test_teasers_do_not_stand_for_the_page():
    story = "<div>A long story in a plain element</div><div>with a second part</div>"
    assert main_text(f"{story}<article>Read this</article>") == "A long story in a plain element\nwith a second part\nRead this"
    assert main_text("<div>around</div><article>A long story</article>") == "A long story"


def test_class_words_do_not_drop_the_page():
    assert main_text("<html class='no-ads'><body class='single has-sidebar'><p>story</p><div class='sidebar'>no</div>") == "story"
    assert main_text("<div class='has-sidebar'><div id='nav-open'><article class='post no-comments'><p>story</p></article></div></div>") == "story"
    assert main_text("<main class='menu-closed'><p>story</p><article class='post'>more<article class='comment'>no</article></article></main>") == "story\nmore"


def test_site_template_is_removed(spark):
    page = "<body><div>Welcome to<p>our site</p></div><p>Story {0}</p><p>Same line</p><div>Last seen {0}</div></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)] + [(7, "http://other.example/", page.format(7)), (8, None, None), (0, "http://h.example/0", page.format(0))]
    pages = spark.createDataFrame([(*x, "t") for x in rows], "page_id bigint, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found[3] == "Story 3\nSame line\nLast seen 3" and found[8] == ""
    assert found[7] == "Welcome to\nour site\nStory 7\nSame line\nLast seen 7"
    assert extract_text(pages.limit(0)).count() == 0


def test_short_items_are_words_of_their_own():
    find = ItemFinder([(1, "the"), (2, "Yes"), (3, "好き")], 0.08).find
    assert find("other eyes, lathe") == [] and [x[:3] for x in find("other, the. yes")] == [(1, 0, 7), (2, 0, 12)]
    assert [x[0] for x in find("猫が好きです")] == [3]
