"""Languages of texts, and how declarations and hosts decide where a text says little."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm.language import UNKNOWN, identify_languages, page_documents

# Made-up prose: common words of each language in random order.
WORDS = {"en": "the and with from house water this that morning which would", "de": "der und mit aus haus wasser dieser nicht morgen welche würde",
         "fr": "le et avec depuis maison eau cette pas matin laquelle serait", "es": "el y con desde casa agua esta no mañana cual sería"}


def text(language: str, words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[language].split()) for _ in range(words))


@pytest.fixture(scope="module")
def found(spark):
    rows = [(100 * k + n, text(x, 30, 100 * k + n), x if n % 10 else "en", f"www.site{k}.{x if k else 'com'}") for k, x in enumerate(WORDS) for n in range(40)]
    rows += [(900, "xqzj kkvw zzqx wqjk xxzv qqkj vvwz jjxq " * 5, None, None), (901, None, "de", "www.site1.de"), (902, "12 34", "fr", None),
             (903, "radio", None, "www.site1.de"), (904, "radio", None, "www.site3.es"), (905, text("fr", 40, 1), "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return {r.doc_id: r for r in identify_languages(docs, F.col("lang"), F.col("source")).collect()}


def test_texts_win_over_wrong_declarations(found):
    assert len(found) == 166
    assert all(found[100 * k + n].language == x and found[100 * k + n].kept for k, x in enumerate(WORDS) for n in range(40))
    assert found[905].language == "fr"


def test_what_reads_like_no_language_is_rejected(found):
    assert (found[900].language, found[900].kept) == (UNKNOWN, False)
    assert not found[901].kept and not found[902].kept


def test_host_decides_short_texts(found):
    assert (found[903].language, found[904].language) == ("de", "es")


def test_odd_rows_and_nothing(odd_docs, odd_rows, no_docs):
    assert identify_languages(odd_docs, F.col("lang"), F.col("source")).count() == len(odd_rows)
    assert identify_languages(no_docs, F.col("lang"), F.col("source")).count() == 0


def test_pages(spark):
    # A made-up page.
    page = "<html LANG='de-AT'><head><style>p{}</style><script>var a='<p>';</script></head><body><!-- x --><p>Guten&nbsp;Tag</p></body></html>"
    pages = spark.createDataFrame([(1, "http://www.Ort.de:80/a?b", page), (2, None, None)], "page_id long, url string, html string")
    one, two = page_documents(pages).orderBy("doc_id").collect()
    assert (one.text.split(), one.declared, one.host) == (["Guten", "Tag"], "de", "www.ort.de")
    assert two.text == ""
