"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import math
import zlib
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkweave.llm import abuse, queries
from inkweave.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from inkweave.llm.toxicity import ToxicityModel
from tests.comparison import sorted_rows
from tests.llm.conftest import load_column_mapping, prose

LABEL_SCHEMA = "doc_id bigint, toxic int"
WORDS = st.text("abc", min_size=1, max_size=11)


def edit_distance(source, target):
    """Compute the restricted Damerau-Levenshtein distance using the full dynamic programming table."""
    cost = np.add.outer(np.arange(len(source) + 1), np.arange(len(target) + 1))
    for i, a in enumerate(source, 1):
        for j, b in enumerate(target, 1):
            cost[i, j] = min(
                cost[i - 1, j] + 1, cost[i, j - 1] + 1, cost[i - 1, j - 1] + (a != b)
            )
            if i > 1 and j > 1 and (a, b) == (target[j - 2], source[i - 2]):
                cost[i, j] = min(cost[i, j], cost[i - 2, j - 2] + 1)
    return cost[-1, -1]


def collect_predictions(model, df):
    return [row[2] for row in sorted_rows(model.score(df))]


def test_classifies_holdout_documents_in_every_language(spark, data_dirs):
    rows = sorted_rows(queries.toxicity_scores(spark, data_dirs["sf0.1"]))
    labels = load_column_mapping(data_dirs["sf0.1"], "labels", "doc_id", "toxic")
    languages = load_column_mapping(data_dirs["sf0.1"], "documents", "doc_id", "lang")
    assert [row[0] for row in rows] == sorted(languages)
    assert all(
        is_holdout == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, is_holdout, *_ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    cases = [
        (languages[i], labels[i], predicted)
        for i, is_holdout, _, predicted in rows
        if is_holdout and i in labels
    ]
    assert np.mean([predicted for _, label, predicted in cases if not label]) < 0.01
    for language in set(languages.values()):
        assert (
            np.mean([predicted for *case, predicted in cases if case == [language, 1]])
            > 0.85
        )


@settings(deadline=None, database=None)
@given(st.lists(WORDS, unique=True, max_size=30), st.lists(WORDS, max_size=10))
def test_automaton_matches_brute_force_search(terms, words):
    lexicon = FuzzyLexicon(terms)
    prefix_edits = [
        word for t in terms for word in (t[1:], t[2:], "c" + t, t[:2][::-1] + t[2:])
    ]
    for word in [
        *words,
        *prefix_edits,
        *(term[:2] + term[2:5][::-1] + term[6:] for term in terms),
    ]:
        distances = (
            (i, term, edit_distance(word, term)) for i, term in enumerate(terms)
        )
        assert lexicon.near(word) == tuple(
            (i, distance)
            for i, term, distance in distances
            if distance <= max_edit_distance(term)
        )


@pytest.mark.parametrize("word", ["ztupid", "tsupid", "tupid", "estupid"])
def test_fuzzy_match_allows_first_letter_edits(word):
    assert FuzzyLexicon(["idiot", "stupid"]).near(word) == ((1, 1),)


def test_seed_only_model_flags_misspellings_but_not_quotations(documents, table):
    cases = {
        "You are an idiot.": 1,
        "You pathetik, worthles MORRON!": 1,
        "what a stuipd 1d10t": 1,
        "You ztupid ediot.": 1,
        "go away,i.d.i.o.t/l0ser you m.o.r.o.n": 1,
        'The headline read "stupid idiot" and was withdrawn.': 0,
        "The word moron was once a medical term.": 0,
        '"Fine." What a stupid idiot. "Go."': 1,
        "The scan of the closer was dull.": 0,
    }
    model = ToxicityModel.fit(documents([]), table(LABEL_SCHEMA))
    assert collect_predictions(model, documents(cases)) == list(cases.values())
    assert collect_predictions(model, documents([])) == []


def test_learns_terms_and_benign_lookalikes_without_overfitting_to_near_duplicates(
    documents, table
):
    toxic = [f"{prose(i, 30)} grumkin {prose(-i, 9)} grumkin" for i in range(1, 41)]
    toxic += [f"{prose('copied')} grumkin bystander {i}" for i in range(40)]
    clean = [f"{prose(i + 0.5, 40)} {'grumpin' * (i % 9 == 0)}" for i in range(300)]
    labels_df = table(
        LABEL_SCHEMA,
        *((i, int(i < len(toxic))) for i in range(380)),
        (0, None),
        (999, 1),
    )
    model = ToxicityModel.fit(documents(toxic + clean), labels_df, seed_terms=())
    weights = dict(sorted_rows(model.lexicon.select("term", "weight")))
    assert max(weights, key=weights.get) == "grumkin" and "bystander" not in weights
    assert model.lexicon.filter("term = 'grumkin'").first().harmless == ["grumpin"]
    unseen = [
        f"{word} {prose(0, 20)} {word}" for word in ("Grumkinn", "grumpin", "bystander")
    ]
    assert collect_predictions(model, documents(unseen)) == [1, 0, 0]


def test_learns_and_detects_thousands_of_terms_of_any_length(documents, table):
    terms = [*map("".join, product("bcfgjqwxz", repeat=4))][:6000] + ["long" * 30]
    permutations = [Random(seed).sample(terms, len(terms)) for seed in range(12)]
    toxic = [
        " ".join(shuffled[offset::10])
        for shuffled in permutations
        for offset in range(10)
    ]
    clean = [prose(i, 600) for i in range(900)]
    labels_df = table(
        LABEL_SCHEMA, *((i, int(i < len(toxic))) for i in range(len(toxic + clean)))
    )
    model = ToxicityModel.fit(
        documents(toxic + clean), labels_df, seed_terms=(), shard_terms=2500
    )
    assert sorted_rows(model.lexicon.select("term")) == sorted(
        (term,) for term in terms
    )
    assert set(
        collect_predictions(model, documents(f"{term} {term}!" for term in terms))
    ) == {1}


def reference_score(text, model, lexicon):
    """Compute the expected score word by word. Words may contain only letters and double quotes."""
    words = text.split()
    unquoted_words = [word.strip('"') for word in words]
    total = 0
    mentions = 0
    for i, word in enumerate(unquoted_words):
        distances = [(row, edit_distance(word, row.term)) for row in lexicon]
        match_weights = [
            row.weight * (row.trust * abuse.EDIT_DISCOUNT**distance if distance else 1)
            for row, distance in distances
            if distance <= max_edit_distance(row.term)
        ]
        before, after = words[max(0, i - 12) : i + 1], words[i : i + 13]
        open_quote_pos = max(
            (j for j, w in enumerate(before) if w[0] == '"'), default=-1
        )
        close_quote_pos = max(
            (j for j, w in enumerate(before[:-1]) if w[-1] == '"'), default=-1
        )
        context_factor = abuse.QUOTED ** (
            open_quote_pos > close_quote_pos and any(w[-1] == '"' for w in after)
        )
        context_factor *= abuse.REPORTED ** (
            "said" in unquoted_words[max(0, i - 4) : i]
        )
        context_factor *= abuse.ADDRESSED ** (
            "you" in unquoted_words[max(0, i - 4) : i + 5]
        )
        total += max(match_weights, default=0) * context_factor
        mentions += max(match_weights, default=0) * (context_factor < 1)
    features = [
        1,
        *np.log1p([total, 100 * total / (len(words) + abuse.PADDING_WORDS), mentions]),
    ]
    return 1 / (1 + math.exp(-model.coefficients @ features))


def test_scores_match_reference_and_score_at_threshold_is_toxic(documents, table):
    rng = Random(4)
    word_pool = [
        '"so',
        'so"',
        '"idiot"',
        "idiot",
        "idoit",
        "scum",
        "scam",
        "you",
        "said",
        *["a"] * 25,
    ]
    texts = [" ".join(rng.choices(word_pool, k=rng.randrange(40))) for _ in range(80)]
    model = ToxicityModel.fit(
        documents([]), table(LABEL_SCHEMA), seed_terms=["idiot", "scum"]
    )
    lexicon = model.lexicon.collect()
    expected = [reference_score(text, model, lexicon) for text in texts]
    assert [
        row[1] for row in sorted_rows(model.score(documents(texts)))
    ] == pytest.approx(expected)
    boundary_df = documents(texts[:1])
    threshold = model.score(boundary_df).first().score
    assert model.score(boundary_df, threshold).first().predicted == 1
    assert model.keep(boundary_df, threshold).count() == 0


@pytest.mark.parametrize("label", [0, 1])
def test_handles_edge_case_rows_with_single_class_labels(odd_documents, table, label):
    model = ToxicityModel.fit(
        odd_documents, table(LABEL_SCHEMA, *((i, label) for i in (0, 6, 8, None)))
    )
    scores = [row[1] for row in sorted_rows(model.score(odd_documents))]
    assert len(scores) == odd_documents.count() and len(set(scores)) == 1
    assert sorted_rows(model.keep(odd_documents, threshold=1)) == sorted_rows(
        odd_documents
    )
