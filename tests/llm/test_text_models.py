"""Language, quality and likelihood, on held-out documents and against plain recomputation."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.llm.common import held_out
from clickscope.llm.language import LanguageModel, fit_language_model, identify_language
from clickscope.llm.likelihood import PieceLattice, score_documents
from clickscope.llm.quality import GOOD, fit_quality_model, fit_ranking, keep_good, score_quality
from tests.conftest import data_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet")


def odd_docs(spark):
    return spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, "123 !?", 5.0), (None, "word " * 5000, None), (1, None, 5.0)], "doc_id bigint, text string, score double")


def test_languages_of_held_out_documents(spark, docs):
    apart = held_out("doc_id", 4, 2)
    model = fit_language_model(docs.where(~apart))
    found = identify_language(docs.where(apart), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd_docs(spark), model).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0) and odd[None][0] in model.languages
    assert identify_language(docs.limit(5), fit_language_model(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_keep_their_words(spark):
    rows = [(i, "en", f"the {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]} and") for i in range(100)] + [(100, "ja", "猫が好き 犬も好き")]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"), words=2)
    assert set(model.words) == {"the", "and", "猫が好き", "犬も好き"} and {"ak", "jt", "猫が"} <= set(model.grams)
    assert model.predict("猫も")[0] == "ja"


def test_numbers_and_signs_are_no_language():
    model = LanguageModel.fit([("en", "the", 9), ("de", "die", 9)])
    assert {model.predict(x) for x in ("½ ² ①", "Ⅷ", "12 _ !")} == {("und", 0.0)} and model.predict("½ the")[0] == "en"


def test_unseen_words_back_off_to_grams():
    model = LanguageModel.fit([("en", "walking", 5), ("en", "the", 9), ("de", "wanderung", 5), ("de", "die", 9)])
    assert model.predict("talking")[0] == "en" and model.predict("Änderung")[0] == "de"


def test_quality_of_held_out_documents(spark, docs):
    labels, apart = spark.read.parquet(f"{data_dir()}/sf0.01/labels.parquet"), held_out("doc_id", 4, 2)
    model = fit_quality_model(docs, labels.where(~apart))
    found = score_quality(docs, model).join(labels.where(apart), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    odd = score_quality(odd_docs(spark), model).collect()
    assert len(odd) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= GOOD) for r in odd)
    good = keep_good(docs, model)
    assert good.columns == docs.columns and good.count() == score_quality(docs, model).where("predicted = 1").count()


def test_quality_threshold_does_not_depend_on_the_sample(spark):
    draw = np.random.default_rng(8)
    rows = [(i, " ".join("again" if draw.random() < (0.3 if i % 10 else 0.4) else f"w{draw.integers(9999)}" for _ in range(60)), int(i % 10 > 0)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    kept = [keep_good(docs, fit_quality_model(docs, docs, documents=n)).count() / 6000 for n in (6000, 500)]
    assert kept == pytest.approx([0.9, 0.9], abs=0.04)


def test_quality_fit_does_not_multiply_small_partitions(spark):
    rows = [(i, f"word{i % 7} " * (1 + i % 5) + "end", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    context, group = spark.sparkContext, "quality-fit"
    context.setJobGroup(group, "fit over many small partitions")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        fit_quality_model(docs, docs)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages if tracker.getStageInfo(stage)) < 1000


def test_ranking_without_both_labels_accepts_everything():
    model = fit_ranking(np.ones((3, 2)), np.ones(3, bool))
    assert (model.score(np.zeros((2, 2))) >= GOOD - 1e-12).all()


def test_ranking_covers_every_pair():
    draw = np.random.default_rng(5)
    rows, good = draw.normal(size=(300, 3)), draw.random(300) < 0.7
    rows[good] += [1, 0, 0.5]
    model = fit_ranking(rows, good, ridge=0.01)

    def loss(weights):
        worth = model.scaled(rows) @ weights
        return np.log(np.exp(worth[~good][:, None] - worth[good]).mean()) + 0.005 * weights @ weights

    slope = [(loss(model.weights + x) - loss(model.weights - x)) / 2e-4 for x in np.eye(3) * 1e-4]
    assert np.abs(slope).max() < 1e-6 and (model.worth(rows) >= model.threshold).sum() == good.sum()


def test_lattice_sums_over_all_splits():
    lattice = PieceLattice(VOCABULARY)

    def total(text):
        if not text:
            return 1.0
        return sum(10 ** lattice.pieces.get(text[:i], -math.inf) * total(text[i:]) for i in range(1, len(text) + 1))

    for word in ["the", "walking", "xqzt"]:
        assert lattice.log10(word) == pytest.approx(math.log10(total("▁" + word)))
    assert -1e6 < lattice.log10("語\U0001f9ff" * 2000) < lattice.log10("a") < 0


def test_runs_of_rare_signs_stay_finite():
    for seen in (10**5, 10**9):
        lattice = PieceLattice(VOCABULARY, {300: seen})
        for sign in "\U0001f9ff\u1200":
            one, many = lattice.log10(sign), lattice.log10(sign * 40)
            assert math.isfinite(many) and many < 30 * one < 0


def test_likelihoods_against_plain_counts(spark):
    rows = [(1, "The cat the CAT"), (2, "a dog"), (3, None), (4, "the bird"), (4, "the bird"), (None, "cat")]
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id bigint, text string, n bigint")
    found = score_documents(docs, F.col("doc_id") != 4, VOCABULARY).collect()
    seen = Counter(w for k, t in rows if k not in (4, None) for w in [*(t or "").lower().split(), ""])
    size, distinct = sum(seen.values()), len(seen)
    expected = []
    for key, text in rows:
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((seen[w] + 0.5) / (size + 0.5 * (distinct + 1))) for w in tokens)
        expected.append((key, len(tokens), sum(w in seen for w in tokens), size, round(base, 9)))
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in found), key=str) == sorted(expected, key=str)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert score_documents(docs.limit(0), F.lit(True), VOCABULARY).count() == 0
