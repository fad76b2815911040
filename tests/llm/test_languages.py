import os
import random

from trailwatch.llm.languages import document_languages, fit_languages, identify_languages
from trailwatch.tables import load

WORDS = {"en": "the and of to that with this from have which".split(), "de": "der die und nicht mit eine ist auf für sich".split(),
         "fr": "le les des est une dans que pour avec sur".split()}


def test_mixtures(table):
    rng = random.Random(1)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    model = fit_languages(table("text string, lang string", [(text(k, 200), k) for k in WORDS for _ in range(5)] + [(None, "en"), ("x", None)]))
    assert model.languages == ["de", "en", "fr"]
    rows = [(text("en", 300) + " " + text("de", 150), 1), (text("fr", 80), 1), (None, 1), ("", 1), ("12 ² !", 1), ("die " * 20_000, 1), ("é", 1)]
    got = identify_languages(table("text string, score int", rows, 1), model).collect()
    by_text = {r.text: r for r in got}
    both, one = by_text[rows[0][0]], by_text[rows[1][0]]
    assert both.lang_pred == "en" and set(both.lang_mixture) == {"en", "de"} and 0.55 < both.score < 0.78
    assert one.lang_pred == "fr" and one.lang_mixture == {"fr": 1.0}
    assert all(by_text[t].lang_pred == "und" and by_text[t].score == 0 for t in (None, "", "12 ² !"))
    assert by_text[rows[5][0]].lang_pred == "de" and by_text["é"].lang_pred in model.languages


def test_a_text_is_judged_alike_in_any_batch(table):
    model = fit_languages(table("text string, lang string", [(" ".join(w), k) for k, w in WORDS.items()]))
    rows = [(" ".join(w[k:]),) for w in WORDS.values() for k in range(9)]
    results = [{r.text: (r.lang_pred, r.score) for r in identify_languages(table("text string", rows, n), model).collect()} for n in (1, 5)]
    assert results[0] == results[1]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = document_languages(spark, folder).where("held_out").join(load(spark, folder, "documents"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.97 * len(got)


def test_empty_tables(table):
    model = fit_languages(table("text string, lang string", []))
    assert identify_languages(table("text string", [("a",)]), model).first().lang_pred == "und"
