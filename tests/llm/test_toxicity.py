"""Test toxicity features on hand-computed cases and the model on held-out data. Insults are made up."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from titlemill.llm import jobs
from titlemill.llm.toxic_features import FEATURES, feature_matrix
from titlemill.llm.toxic_lexicon import (
    FULL_VIEW,
    Lexicon,
    learn_lexicon,
    normalise_terms,
)
from titlemill.llm.toxicity import ToxicityModel, fit_toxicity
from titlemill.runtime import create_small_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = [
    "grob",
    "snarf",
    "blight",
    "zorchen",
    "zorchig",
    "zorcher",
    "zorchung",
    "zorchst",
]


def make_synthetic_example(seed):
    """Generate a text, inserting two or three insults at random positions for every fifth seed."""
    rng = Random(seed)
    words = generate_text(seed, rng.randint(5, 200)).split()
    for _ in range(rng.randint(2, 3) if seed % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *((n, make_synthetic_example(n)) for n in range(100, 900))],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100, 900)]
    labels += [
        (1, 0),
        (2, None),
        (8, 0),
        (9, 0),
        (9, 0),
        (None, 1),
        (100, 0),
        (5000, 1),
        (4, 7),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )


def test_normalises_and_flags_obfuscated_terms():
    words = pa.array(
        ["Grob!", "gr0b", "g.r.o.b", "GROOOB", "(good)", "2020", "well-known"]
    )
    terms, is_obfuscated = normalise_terms(words)
    assert terms.to_pylist() == ["grob"] * 4 + ["good", "2020", "well-known"]
    assert is_obfuscated.to_pylist() == [False, True, True, True, False, False, False]


def test_features_match_hand_computed_values():
    weights = np.repeat([[1.0], [0.5]], FULL_VIEW + 1, axis=1).astype(np.float32)
    lexicon = Lexicon(pa.array(["grob ", "zorch"]), weights)
    texts = pa.array(["YOU big gr0b!! zorchen, grobs", "you", "grob", None, " "])
    matrix = feature_matrix(texts, np.full(5, FULL_VIEW), lexicon)
    assert dict(zip(FEATURES, matrix[0])) == {
        **{"weak_hits": 2, "likely_hits": 2, "strong_hits": 1},
        **{"weak_density": 0.4, "likely_density": 0.4, "strong_density": 0.2},
        **{"heaviest_word": 1, "second_heaviest_word": 0.5},
        **{"second_person_rate": 0.2, "second_person_proximity": 0.5},
        **{"capitals_rate": 0.2, "punctuation_rate": 0.6, "exclamation_rate": 0.4},
        **{"obfuscation_rate": 0.2, "obfuscated_hits": 1},
    }
    assert matrix[2, FEATURES.index("second_person_proximity")] == 0
    assert not matrix[3:].any()
    assert not feature_matrix(texts[3:], np.full(2, FULL_VIEW), lexicon).any()


def test_out_of_fold_weights_do_not_leak_labels(spark):
    rows = (
        [("grob", 1, 2)] * 20
        + [("fine", 0, fold) for fold in range(5)] * 20
        + [("", 0, 0)]
    )
    examples_df = create_small_dataframe(
        spark, rows, "text string, label int, fold int"
    )
    lexicon = learn_lexicon(examples_df, 0.2, known_terms=["Snarf"])
    terms = pa.array(["grob", "snarf", "fine"])
    views = np.arange(FULL_VIEW + 1)
    grob_weights, snarf_weights, fine_weights = (
        lexicon.weigh(terms, np.full(len(views), n), views) for n in range(3)
    )
    assert (grob_weights > 0.5).tolist() == [view != 2 for view in views]
    assert snarf_weights.min() == 1 and fine_weights.max() == 0


def test_large_vocabulary_retains_lowest_weight_terms(spark):
    words = [
        "".join(letters) for letters in product("bcdfghjklmnpq", "aeiou", repeat=2)
    ]
    words = [word + suffix for word in words for suffix in "rstvw"]
    rows = [(" ".join(words), 1, fold) for fold in range(5)] * 2
    rows += [("zorch", 1, fold) for fold in range(5)] + [("tidy", 0, 0)] * 60
    lexicon = learn_lexicon(
        create_small_dataframe(spark, rows, "text string, label int, fold int"), 0.2
    )
    terms = pa.array([*words, "zorch", "tidy"])
    weights = lexicon.weigh(
        terms, np.arange(len(terms)), np.full(len(terms), FULL_VIEW)
    )
    assert np.count_nonzero(weights[:-1]) == len(words) + 1
    assert weights[0] > weights[-2] > weights[-1] == 0


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    scored_pdf = model.score(
        make_documents_df(
            spark, [(n, make_synthetic_example(n)) for n in range(1000, 1400)]
        )
    ).toPandas()
    is_toxic = scored_pdf.doc_id % 5 == 0
    assert (scored_pdf.predicted == is_toxic).mean() > 0.98
    assert (
        scored_pdf.score.between(0, 1).all()
        and ((scored_pdf.score - is_toxic) ** 2).mean() < 0.02
    )


def test_detects_unseen_variants_and_insults_at_end_of_long_text(spark, model):
    suffixes = [
        "zorchlich zorchbar",
        "GR0B!! s.n.a.r.f",
        generate_text(1, 20_000) + " grob snarf",
    ]
    docs_df = make_documents_df(
        spark,
        [(n, f"{generate_text(n, 30)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    assert [row.predicted for row in model.score(docs_df).collect()] == [1, 1, 1]


def test_saved_model_reproduces_scores_on_unlabelled_documents(spark, model, tmp_path):
    docs_df = make_documents_df(
        spark,
        [(None, None), *((n, make_synthetic_example(n)) for n in range(2000, 2030))],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name, fitted_model in {"trees": model, "constant": ToxicityModel(0.25)}.items():
        fitted_model.save(spark, f"{tmp_path}/{name}")
        actual_df = jobs.toxicity_scores(
            spark, str(tmp_path), model_dir=f"{tmp_path}/{name}"
        )
        assert sorted_rows(actual_df.drop("held_out")) == sorted_rows(
            fitted_model.score(docs_df).drop("text")
        )


def test_preserves_edge_case_rows_and_all_columns(spark, model):
    clean_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (None, make_synthetic_example(5))])
    )
    assert sorted_rows(model.drop_toxic(docs_df)) == sorted_rows(clean_df)
    scores = {row.text: row.score for row in model.score(docs_df).collect()}
    assert scores[None] == scores[""] < 0.5
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "limit", "scores"),
    [([], 9, [{0}]), ([(1, 0), (2, 0)], 9, [{0}]), ([(1, 0), (2, 1)], 1, [{0}, {1}])],
    ids=["no labels", "one class", "bounded to one row"],
)
def test_score_falls_back_to_base_rate_without_both_classes(
    spark, labels, limit, scores
):
    docs_df = make_documents_df(spark, [(1, "fine"), (2, "grob")])
    fitted_model = fit_toxicity(
        docs_df,
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
        max_training_rows=limit,
    )
    assert {row.score for row in fitted_model.score(docs_df).collect()} in scores


def test_fits_with_only_two_examples(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, "grob")])
    fitted_model = fit_toxicity(
        docs_df, create_small_dataframe(spark, [(1, 0), (2, 1)], LABEL_SCHEMA)
    )
    assert all(0 <= row.score <= 1 for row in fitted_model.score(docs_df).collect())
