"""Tests for cross-parsing against a naive substring search, and for its accuracy on held-out documents."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import queries
from starload.llm.language_id import build_parser, identify_languages, sample_references
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    open_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Two synthetic languages for testing.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ren tu sha".split(),
    "bb": "жу ор ik zz op ñe".split(),
}


@settings(deadline=None)
@given(st.text("abc ", min_size=1, max_size=60), st.text("abcd ", max_size=40))
def test_automaton_finds_longest_matches(reference, suffix):
    text = reference[0] + suffix
    phrase_count = 1
    phrase = ""
    for char in text:
        if phrase + char in reference:
            phrase += char
        else:
            phrase_count = phrase_count + 1
            phrase = char if char in reference else ""
    padded = np.frombuffer(text.encode() + bytes(3), np.uint8)
    assert build_parser(reference.encode()).count_phrases(padded[:, None]).tolist() == [
        phrase_count
    ]


def test_identifies_language_of_held_out_documents(spark, medium_store):
    labels = dict(
        open_corpus(medium_store).sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    predictions = queries.language_id(spark, medium_store).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_handles_edge_case_texts_and_imbalanced_references(spark):
    rng = Random(0)
    langs = ["aa"] * 80 + ["bb"] * 2
    texts = [generate_text(rng, 100, SYLLABLES_BY_LANGUAGE[lang]) for lang in langs]
    labelled_df = documents(
        spark, [*texts, "words", "123", None], lang=[*langs, None, "cc", "dd"]
    )
    references = sample_references(
        with_conflicting_columns(labelled_df), reference_bytes=8_000
    )
    assert (
        references.keys() == SYLLABLES_BY_LANGUAGE.keys()
        and len(references["aa"]) == 8_000
    )

    mostly_bb = f"{generate_text(rng, 5_000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(rng, 90_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    cases = [
        ("KALO!! MIREN!!", "aa"),
        ("ЖУОР", "bb"),
        ("ЖУОР", "bb"),
        (mostly_bb, "bb"),
    ]
    cases += [("12 + 3 😀", "und"), (None, "und")]
    docs_df = documents(
        spark,
        [*[text for text, _ in cases], *EDGE_CASE_TEXTS],
        [None] * (len(cases) + len(EDGE_CASE_TEXTS)),
    )
    predictions = identify_languages(
        with_conflicting_columns(docs_df), references
    ).collect()
    assert [row.lang_pred for row in predictions[: len(cases)]] == [
        lang for _, lang in cases
    ]
    assert all(
        (row.lang_pred != "und")
        == (row.score > 0)
        == any(map(str.isalpha, row.text or ""))
        for row in predictions
    )


def test_ties_are_broken_alphabetically(spark):
    predictions_df = identify_languages(
        documents(spark, ["abc"]), {"zz": b"abc", "aa": b"abc"}
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("aa", 0.5)]


def test_language_is_undetermined_without_labelled_text(spark):
    references = sample_references(documents(spark, [], lang=[]))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["abc"]), references), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identify_languages(documents(spark, []), references).collect() == []
