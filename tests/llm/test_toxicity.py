"""Tests for the toxicity classifier. All insults and labels are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    numbered,
    make_edge_case_corpus,
    generate_text,
    read_stored_rows,
)
from tidetable.llm import jobs
from tidetable.llm.boosting import BoostedTrees, Calibration
from tidetable.llm.toxicity import ToxicityModel
from tidetable.llm.toxicity_features import (
    Lexicon,
    normalize_words,
    extract_text_features,
)
from tidetable.scratch import literal_table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorfin", "blorfat", "quixle", "snarvik"]


def make_toxic_text(seed: int) -> str:
    return " ".join(
        [generate_text(seed, 40), *random.Random(seed).choices(INSULTS, k=3)]
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        make_toxic_text(n) if n % 4 == 0 else generate_text(n, 43) for n in range(200)
    ] + [make_toxic_text(0)] * 100
    labels = [(n, int(n % 4 == 0 or n >= 200)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return ToxicityModel.fit(
        numbered(spark, texts), literal_table(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(large_dir, "labels")
    }
    rows = collect_tuples(jobs.toxicity_scores(spark, large_dir))
    assert len(rows) == len(read_stored_rows(large_dir))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    held_out_rows = [
        (labels.get(doc_id), score) for doc_id, held_out, score, _ in rows if held_out
    ]
    clean_scores, toxic_scores = [
        np.array([score for label, score in held_out_rows if label == y])
        for y in (0, 1)
    ]
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.99
    # About 5% of texts labeled toxic are junk with no abusive words, which limits recall.
    assert (toxic_scores >= 0.5).mean() > 0.9 and (clean_scores >= 0.5).mean() < 0.01


def test_held_out_labels_are_excluded_from_training(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "fit", lambda docs, labels: collect_tuples(labels[["doc_id"]])
    )
    training_ids = jobs.toxicity_model(spark, tiny_dir)
    assert {zlib.crc32(str(doc_id).encode()) % 5 for (doc_id,) in training_ids} == {
        1,
        2,
        3,
        4,
    }


def test_detects_obfuscated_and_inflected_forms_of_learned_words(model):
    suffixes = [
        "quixle snarvik quixle",
        "Bl0rfin! sn4rvik, q.u.i.x.l.e",
        "blorfes blorfo blorfum",
    ]
    assert (
        model.scores(
            pa.array([f"{generate_text('new', 40)} {suffix}" for suffix in suffixes])
        )
        > 0.9
    ).all()
    # The first text is the benign part of the toxic text duplicated 100 times in the training set.
    assert (
        model.scores(pa.array([generate_text(0, 40), generate_text("new", 40), ""]))
        < 0.1
    ).all()


def test_features_match_worked_example():
    texts = pa.array(["YOU are an 1d10t!! really, you", "Moron zork", ""])
    features = extract_text_features(
        texts, Lexicon(("zork",), np.array([[0.25]])), np.zeros(3, int)
    )
    assert {name: values.tolist() for name, values in features.items()} == {
        "lexicon_density": [1 / 6, 1 / 2, 0],
        "weighted_density": [1 / 6, 1.25 / 2, 0],
        "seed_density": [1 / 6, 1 / 2, 0],
        "lexicon_words": [1, 1, 0],
        "largest_burst": [1, 1, 0],
        "aimed_density": [1 / 6, 0, 0],
        "second_person_density": [2 / 6, 0, 0],
        "capitalized_share": [0, 1 / 2, 0],
        "shouted_share": [1 / 6, 0, 0],
        "exclamation_rate": [1 / 6, 0, 0],
        "punctuation_rate": [2 / 6, 0, 0],
        "disguise_rate": [1 / 6, 0, 0],
        "disguised_lexicon_density": [1 / 6, 0, 0],
        "words": [6, 2, 0],
    }
    normalized, is_obfuscated = normalize_words(
        pa.array(["(Stuuupid)", "2024.", "..."])
    )
    assert (normalized.to_pylist(), is_obfuscated.tolist()) == (
        ["stupid", "2024", ""],
        [1, 0, 0],
    )


def test_trees_learn_feature_interaction_and_calibration_is_isotonic():
    x = np.random.default_rng(0).uniform(size=(3000, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0.6)).astype(float)
    margins = BoostedTrees.fit(x[:2000], y[:2000]).margins(x[2000:])
    assert ((margins > 0) == y[2000:]).mean() > 0.97
    calibration = Calibration.fit(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0.0, 1, 0, 0, 1, 1])
    )
    assert calibration(np.array([-9, 1, 3, 4, 9])) == pytest.approx(
        [0, 0, 1 / 3, 2 / 3, 1]
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    docs = make_edge_case_corpus(spark).unionByName(
        numbered(spark, [make_toxic_text(999)]), allowMissingColumns=True
    )
    assert_rows_equal(
        model.score(docs).drop("score"),
        [(0, 1), *[(row[0], 0) for row in EDGE_CASE_ROWS]],
    )
    assert_rows_equal(
        model.drop_toxic(docs), collect_tuples(make_edge_case_corpus(spark))
    )
    assert model.score(numbered(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(4, 1), (2, 1), (99, 0)], 1.0)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, score):
    model = ToxicityModel.fit(
        make_edge_case_corpus(spark), literal_table(spark, labels, LABELS_SCHEMA)
    )
    assert model.scores(pa.array(["anything"])).tolist() == [score]


def test_fits_on_edge_case_rows(spark):
    labels = literal_table(
        spark, [(1, 0), (4, 0), (-(2**63), 1), (2**63 - 1, 1)], LABELS_SCHEMA
    )
    assert (
        0
        <= ToxicityModel.fit(make_edge_case_corpus(spark), labels).scores(
            pa.array([""])
        )[0]
        <= 1
    )
