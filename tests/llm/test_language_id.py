import pytest
from pyspark.sql.functions import avg, col, xxhash64

from rollcall.llm import queries
from rollcall.llm.language_id import identify_languages
from rollcall.llm.language_model import fit_language_model
from tests.llm.corpus import documents, make_edge_case_rows, records

PAGE_SCHEMA = "page_id long, url string, html string"

# All sentences and URLs are synthetic test data.
ENGLISH = "the weather was fine and the children were playing with their friends in the garden"
GERMAN = (
    "das Wetter war schön und die Kinder spielten mit ihren Freunden draußen im Garten"
)
FRENCH = "il faisait très beau et les enfants jouaient avec leurs amis dans le jardin de l'école"

BACKGROUND_PAGES = [
    *[("https://news.english.com/a", f"<html lang=en>{ENGLISH}")] * 60,
    *[("https://www.deutsch.com/a", f"<html lang='de-DE'>{GERMAN}")] * 20,
    *[("https://fr.deutsch.com/a", f'<html lang="fr">{FRENCH}')] * 8,
    *[("https://lazy.org/a", f'<html lang="en">{GERMAN}')] * 20,
]
CASES = {
    "clear text beats all else": (
        "https://news.english.com",
        f'<html lang="en">{FRENCH}',
        "fr",
    ),
    "host": ("HTTP://user@FR.deutsch.com.:80/x", "<p>12345</p>", "fr"),
    "domain of a new host": ("https://shop.deutsch.com/", "", "de"),
    "country suffix": ("inconnu.fr/page", None, "fr"),
    "declared language": (None, "<HTML class=x LANG=fr-CA>", "fr"),
    "a claim that is often false": ("https://lazy.org/b", '<html lang="en">', "de"),
    "a claim that is unknown": ("https://www.deutsch.com", '<html lang="tlh">', "de"),
    "markup is no text": (
        None,
        f"<script>{ENGLISH * 5}</script>{GERMAN}<!-- {FRENCH * 5}",
        "de",
    ),
    "entities": (None, "sch&ouml;n drau&#223;en &#" + "9" * 5000, "de"),
    "no evidence": (None, None, "en"),
    "long and broken": ("://?", "<" * 100_000 + f" {FRENCH}" * 10_000, "fr"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "DE"),
        (3, FRENCH, "fr_FR"),
        (4, GERMAN, None),
        (5, None, "es"),
    ]
    return fit_language_model(documents(spark, rows, clashing=True))


@pytest.fixture(scope="module")
def identified(spark, model):
    rows = [(None, *page) for page in BACKGROUND_PAGES]
    rows += [(n, url, html) for n, (url, html, _) in enumerate(CASES.values())]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS lang", "3 AS vote"
    )
    return records(identify_languages(pages_df, model))


@pytest.mark.parametrize(("page_id", "case"), list(enumerate(CASES)))
def test_identifies_language_from_each_signal(identified, page_id, case):
    assert [row["lang"] for row in identified if row["page_id"] == page_id] == [
        CASES[case][2]
    ]


def test_posterior_follows_bayes_rule(spark, model):
    rows = [
        (1, "a.site.com", GERMAN),
        (2, "b.site.com", ENGLISH),
        (3, "a.site.com", "<html lang=de>"),
    ]
    result_df = identify_languages(
        spark.createDataFrame(rows, PAGE_SCHEMA), model, smoothing=3
    )
    prior_de, prior_en, prior_fr = 2 / 5, 2 / 5, 1 / 5
    for page_counts in ([1, 1], [1, 1], [1, 0]):
        prior_de, prior_en, prior_fr = (
            (n + 3 * p) / (sum(page_counts) + 3)
            for n, p in zip([*page_counts, 0], [prior_de, prior_en, prior_fr])
        )
    p_match, p_mismatch = 0.9 + 0.1 / 3, 0.1 / 3
    expected = (
        prior_de * p_match / (prior_de * p_match + (prior_en + prior_fr) * p_mismatch)
    )
    assert result_df.where("page_id = 3").first()["probability"] == pytest.approx(
        expected
    )


def test_every_row_has_valid_probability(identified):
    assert len(identified) == len(BACKGROUND_PAGES) + len(CASES)
    assert all(1 / 3 <= row["probability"] <= 1 for row in identified)


def test_classifies_held_out_documents_from_text_alone(spark, larger_dir):
    docs_df = spark.read.parquet(f"{larger_dir}/documents.parquet")
    is_held_out = xxhash64("text") % 2 == 0
    pages_df = docs_df.where(is_held_out).selectExpr(
        "lang AS page_id", "CAST(NULL AS STRING) AS url", "text AS html"
    )
    result_df = identify_languages(
        pages_df, fit_language_model(docs_df.where(~is_held_out), docs_per_language=30)
    )
    assert (
        result_df.agg(avg((col("lang") == col("page_id")).cast("int"))).first()[0]
        > 0.98
    )


def test_most_sample_pages_match_declared_language(spark, sample_dir):
    result = records(queries.page_languages(spark, sample_dir))
    assert (
        sum(row["lang"] == row["declared"] for row in result) >= 0.95 * len(result) > 0
    )


def test_training_handles_edge_case_rows(spark):
    assert fit_language_model(documents(spark, make_edge_case_rows())).languages == (
        "en",
        "fr",
    )


def test_handles_empty_inputs(spark, model, no_documents):
    assert (
        identify_languages(spark.createDataFrame([], PAGE_SCHEMA), model).count() == 0
    )
    page_df = spark.createDataFrame([(1, "a.de", GERMAN)], PAGE_SCHEMA)
    assert (
        identify_languages(page_df, fit_language_model(no_documents)).first()["lang"]
        == "und"
    )
