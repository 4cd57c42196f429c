import numpy as np
import pytest

from raincheck.llm.language_mixture import (
    Evidence,
    count_ngrams,
    fit_shares,
    identify_languages,
    build_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    column,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return create_documents_df(
        spark,
        [
            (1, text, lang)
            for text, lang in [*texts, ("123", "digits"), ("unlabelled", None)]
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return build_language_model(count_ngrams(labelled))


def get_approx_language_shares(row):
    return {
        entry["lang"]: pytest.approx(entry["share"], abs=0.01)
        for entry in row["languages"]
    }


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["coast", "north", "south"]


def test_classifies_unseen_texts_regardless_of_length_and_case(spark, model):
    cases = [
        (generate_text("new", length, lang).upper(), lang)
        for lang in SYLLABLES
        for length in (1, 5, 2000)
    ]
    predictions_df = identify_languages(
        create_documents_from_texts(spark, [text for text, _ in cases]), model
    )
    assert column(predictions_df, "lang_pred") == [lang for _, lang in cases]
    assert min(column(predictions_df, "score")) > 0.95


def test_estimates_language_shares_in_multilingual_texts(spark, model):
    texts = [
        f"{generate_text(7, 70)} {generate_text(8, 30, 'south')}",
        f"{generate_text(7, 20)} {generate_text(8, 30, 'south')} {generate_text(9, 50, 'coast')}",
        f"{generate_text(7, 20)} {'дождь ' * 80}",
    ]
    predictions = collect_by_doc_id(
        identify_languages(create_documents_from_texts(spark, texts), model)
    )
    assert get_approx_language_shares(predictions[0]) == {"north": 0.7, "south": 0.3}
    assert list(get_approx_language_shares(predictions[1]).items()) == [
        ("coast", 0.5),
        ("south", 0.3),
        ("north", 0.2),
    ]
    assert get_approx_language_shares(predictions[2]) == {"und": 0.8, "north": 0.2}
    assert (predictions[2]["lang_pred"], predictions[2]["score"]) == (
        "north",
        pytest.approx(0.2, abs=0.01),
    )


def test_penalty_suppresses_single_foreign_word(spark, model):
    docs_df = create_documents_from_texts(
        spark, [f"{generate_text(7, 99)} {generate_text(8, 1, 'coast')}"]
    )
    assert get_approx_language_shares(
        collect_by_doc_id(identify_languages(docs_df, model))[0]
    ) == {"north": 1.0}
    unpenalised_df = identify_languages(docs_df, model, penalty=0.5, penalty_per_word=0)
    assert get_approx_language_shares(collect_by_doc_id(unpenalised_df)[0]) == {
        "north": 0.99,
        "coast": 0.01,
    }


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((2, 90), np.float32) ** 4
    shares, log_likelihoods = fit_shares(
        Evidence(likelihoods, np.array([30, 60])), np.ones((2, 2), bool)
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    for doc_index, (likelihoods_a, likelihoods_b) in enumerate(
        np.split(likelihoods, [30], axis=1)
    ):
        grid_log_likelihoods = np.log(
            grid * likelihoods_a + (1 - grid) * likelihoods_b
        ).sum(axis=1)
        assert shares[0, doc_index] == pytest.approx(
            grid_log_likelihoods.argmax() / 1000, abs=0.005
        )
        assert log_likelihoods[doc_index] == pytest.approx(
            grid_log_likelihoods.max(), abs=0.005
        )


def test_texts_without_letters_are_undetermined(spark, model):
    for row in collect_by_doc_id(
        identify_languages(
            create_documents_from_texts(spark, [None, "", " \n", "12 + 3 😀", "́"]),
            model,
        )
    ).values():
        assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_breaks_ties_by_language_name(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 50), "b"), (2, generate_text(1, 50), "a")]
    )
    assert column(
        identify_languages(docs_df, build_language_model(count_ngrams(docs_df))),
        "lang_pred",
    ) == ["a", "a"]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_documents_from_texts(spark, [generate_text(1, 50)])
    assert column(
        identify_languages(docs_df, build_language_model(count_ngrams(docs_df))),
        "lang_pred",
    ) == ["und"]


def test_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        build_language_model(count_ngrams(labelled), max_languages=2)
