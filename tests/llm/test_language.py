import random

from riskloom.llm import language

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["sch", "lich", "ung", "ver", "ein"], "cc": ["eau", "oux", "ment", "que", "é"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_pages_and_pages_without_text(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(lang, invented(rng, lang, 40)) for lang in SYLLABLES for _ in range(30)] + [(None, "x"), ("aa", None)],
                                 "lang string, text string")
    languages, models = language.fit_language_models(docs)
    assert languages == list(SYLLABLES)
    truth = [(rng.choice(list(SYLLABLES)), i) for i in range(150)]
    rows = [(i, f"http://www.{lang}.example/{i}", f'<html lang="{rng.choice([lang, "aa"])}"><script>{invented(rng, "aa", 30)}</script>'
             f"<p>{invented(rng, lang, rng.choice([2, 30]))}</p>", "x") for lang, i in truth]
    rows += [(1000, "http://www.bb.example/empty", "", "x"), (1001, None, None, None), (1001, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, score string")
    found = language.detect_languages(pages, languages, models).collect()
    by_id = {r.page_id: r.language for r in found}
    assert len(found) == len(rows) and all(0 < r.probability <= 1.0000001 for r in found)
    assert sum(by_id[i] == lang for lang, i in truth) >= 145
    assert by_id[1000] == "bb" and by_id[1001] in SYLLABLES
    assert language.detect_languages(pages.limit(0), languages, models).count() == 0


def test_a_language_with_one_document_among_many_is_known(spark):
    docs = spark.range(60_000).selectExpr("if(id = 41234, 'bb', 'aa') AS lang", "if(id = 41234, 'schlichung', 'katomi') AS text")
    assert language.fit_language_models(docs)[0] == ["aa", "bb"]


def test_without_labelled_documents_languages_are_null(spark):
    docs = spark.createDataFrame([(None, "some text"), ("aa", None)], "lang string, text string")
    pages = spark.createDataFrame([(1, "http://a.example/", '<html lang="DE">x</html>'), (2, None, None)], "page_id bigint, url string, html string")
    found = language.detect_languages(pages, *language.fit_language_models(docs))
    assert sorted(map(tuple, found.collect())) == [(1, None, None, "de"), (2, None, None, None)]
