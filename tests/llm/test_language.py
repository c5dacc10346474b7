"""Tests for language identification against held-out labels, and for each signal on synthetic rows."""

from __future__ import annotations

import pytest

from offblock.checks import CheckFailed
from offblock.llm import jobs, language
from offblock.operators.sizes import MIN_CHUNK_ROWS_SETTING, SMALL_BYTES_SETTING
from offblock.sources.local import from_rows
from tests.llm.made_up import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import settings

# The two synthetic languages share one word, which is equally frequent in both.
GERMAN = "nicht " * 20
FRENCH = "jamai " * 20
EITHER = "taxi"


@pytest.fixture(scope="module")
def profiles(spark) -> language.LanguageProfiles:
    return language.fit(
        make_documents(
            spark,
            [(1, GERMAN + EITHER, "de"), (2, FRENCH + EITHER, "fr"), (3, "x", None)],
        )
    )


def identified(spark, profiles, rows) -> list:
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = from_rows(spark, indexed_rows, "id int, text string, url string, said string")
    result_df = language.identify_language(
        df, profiles, address="url", declared="said"
    ).orderBy("id")
    return [row.identified for row in result_df.collect()]


def test_identifies_language_of_held_out_documents(documents):
    profiles = language.fit(documents.filter("doc_id % 2 = 0"))
    result_df = language.identify_language(
        documents.filter("doc_id % 2 = 1"), profiles, address="source"
    )
    assert (
        result_df.selectExpr("avg(int(identified.language = lang))").first()[0] > 0.98
    )


def test_hints_resolve_ambiguous_text_but_do_not_override_clear_text(spark, profiles):
    cases = {
        (EITHER, None, "fr"): "fr",
        (EITHER, None, "de"): "de",
        (EITHER, "http://one.fr/", None): "fr",
        (EITHER, "http://two.at/", "zz"): "de",
        (EITHER, "http://three.de/", "fr"): "fr",
        (GERMAN, "http://four.fr/", "fr"): "de",
        (None, None, "fr"): "fr",
        (None, "http://five.org/", None): "und",
        ("漢字だけの文章です", None, None): "und",
    }
    assert [
        prediction.language for prediction in identified(spark, profiles, cases)
    ] == list(cases.values())


def test_priors_back_off_from_host_to_domain_to_corpus(spark, profiles):
    expected_by_host = {
        "de.site.org": "de",
        "new.site.org": "fr",
        "elsewhere.org": "de",
    }
    prior_examples = (
        [(GERMAN, "de.site.org")] * 10
        + [(FRENCH, "www.site.org")] * 30
        + [(GERMAN, "large.com")] * 90
    )
    rows = [
        (text, host, None)
        for text, host in [
            *[(EITHER, host) for host in expected_by_host],
            *prior_examples,
        ]
    ]
    with settings(spark, {SMALL_BYTES_SETTING: 0, MIN_CHUNK_ROWS_SETTING: 20}):
        predictions = identified(spark, profiles, rows)
    assert [row.language for row in predictions[:3]] == list(expected_by_host.values())
    corpus_prior = 102.5 / 136
    domain_prior = (10.5 + 5 * corpus_prior) / 46
    assert predictions[0].confidence == pytest.approx(
        (10 + 5 * domain_prior) / 15, abs=0.002
    )


def test_tie_resolves_to_first_language(spark, profiles):
    (prediction,) = identified(spark, profiles, [(EITHER, None, None)])
    assert (prediction.language, prediction.confidence) == (
        "de",
        pytest.approx(0.5, abs=0.001),
    )


def test_extracts_declared_language_and_visible_text_from_html(spark):
    cases = {
        "<HTML class=x LANG='FR-ca'><script>var a = '<p>';</script>un<!-- deux -->&nbsp;trois": (
            "fr",
            ["un", "trois"],
        ),
        '<meta content="de" http-equiv="Content-Language"><style>p {}': ("de", []),
        '<html lang="english"><p lang="es">a < b': (None, ["a", "<", "b"]),
        None: (None, []),
    }
    df = from_rows(spark, zip(cases), "html string")
    results = df.select(
        "html",
        language.extract_declared_language("html"),
        language.extract_visible_text("html"),
    ).collect()
    assert {page: (declared, text.split()) for page, declared, text in results} == cases


def test_filter_handles_edge_case_rows_and_preserves_columns(spark, profiles):
    df = with_clashing_columns(
        make_edge_case_documents(spark).union(
            make_documents(spark, [(20, GERMAN), (21, FRENCH)] * 2)
        )
    )
    assert (
        language.identify_language(df, profiles, address="source").count() == df.count()
    )
    filtered_df = language.filter_by_language(
        df, profiles, address="source", languages=["de"]
    )
    assert filtered_df.columns == df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [20, 20]
    assert_clashing_columns_preserved(filtered_df)
    assert language.filter_by_language(df.limit(0), profiles).isEmpty()
    assert language.filter_by_language(df, language.fit(df.limit(0))).isEmpty()


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(CheckFailed, match="labels"):
        language.fit(spark.range(257).selectExpr("'a' AS text", "string(id) AS lang"))


def test_job_covers_pages_and_documents(spark, medium, documents):
    results = jobs.languages(spark, medium).collect()
    pages = [row for row in results if row.page_id is not None]
    assert len(results) - len(pages) == documents.count()
    assert sum(row.language == row.declared for row in pages) > 0.98 * len(pages) > 0
