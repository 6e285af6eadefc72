"""Operations that judge each row by itself, on small texts made up for the tests."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from statewright.llm.host_reputation import Rule, host_reputations, judge_urls
from statewright.llm.language_model import score_texts
from statewright.llm.main_text import extract_main_text, main_text
from statewright.llm.token_counts import TokenCounter, token_count

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies on this site, as all sites do.</div>
<article><h1>A  title</h1><p><b>Short.<br><p>The first long paragraph of the article, with a <a href="x">link</a> and caf&eacute;s &amp; more.</p>
<ul><li>one</li><li>two</li></ul><form>Your name <input></form><p>The second long paragraph says as much as the first one did.</p></article>
<aside>Elsewhere</aside><section id="comments"><p>A reader's comment that is at least as long as any paragraph of the article above.</p></section>
<footer>&copy; nobody</footer></body></html>"""
ARTICLE = (
    "A title Short. The first long paragraph of the article, with a link and cafés & more. one two "
    "The second long paragraph says as much as the first one did."
)


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == ARTICLE
    assert main_text(PAGE.replace("article>", "div>")) == ARTICLE


@pytest.mark.parametrize("names", ['class="content has-sidebar"', 'class="post comments-open"', 'class="layout share"', 'id="sidebar-layout"'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_in_a_wrapper_named_after_a_part(tag, names):
    assert main_text(PAGE.replace("<article>", f"<{tag} {names}>").replace("</article>", f"</{tag}>")) == ARTICLE
    around = PAGE.replace("<article>", f"<div {names}><{tag}>").replace("</article>", f"</{tag}></div>")
    assert main_text(around) == ARTICLE


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_of_a_page_inside_one_form(tag):
    page = PAGE.replace("<form>Your name <input></form>", "<label>Your name <input></label>").replace("article>", f"{tag}>")
    assert main_text(page.replace("<body>", '<body><form method="post">').replace("</body>", "</form></body>")) == ARTICLE
    terms = "By sending this form you agree that we keep your name and address for as long as the law allows. " * 2
    assert main_text(PAGE.replace("article>", f"{tag}>").replace("Your name", terms)) == ARTICLE


def test_main_text_found_by_the_ratio_of_text_to_tags_alone(monkeypatch):
    teasers = "".join(f"<div>Story {k} that other readers liked</div>" for k in range(30))
    text = "<p>" + "A sentence of the article without any tag in it. " * 5 + "</p>"
    page = f"<body><div>{teasers}</div><div>{text * 6}</div><div>{teasers}</div></body>"
    article = " ".join(["A sentence of the article without any tag in it."] * 30)
    assert main_text(page) == article
    monkeypatch.setattr("statewright.llm.main_text._threshold", lambda ratios: 0)
    assert main_text(page) != article


def test_main_text_without_comments_longer_than_the_article():
    comment = "<p>A reader's comment that is at least as long as any paragraph of the article above.</p>"
    long = PAGE.replace(comment, 20 * comment)
    assert main_text(long) == main_text(long.replace("article>", "div>")) == ARTICLE


@pytest.mark.parametrize("paragraphs", [1, 20])
def test_main_text_of_an_article_in_several_elements(paragraphs):
    lead, text = "lead " * 40, "text " * (1000 // paragraphs)
    body = f"<p>{text}</p>" * paragraphs
    page = f'<body><div>Site</div><div><div class="lead">{lead}</div><h2>Heading</h2><div class="text">{body}</div></div><div>Imprint</div></body>'
    assert main_text(page).split() == ["lead"] * 40 + ["Heading"] + ["text"] * 1000


@pytest.mark.parametrize("html", [None, "", "<nav>Menu</nav>", "<p></p>", "<", "</div></p>"])
def test_main_text_of_pages_without_any(html):
    assert main_text(html) in ("", "<")


def test_main_text_column(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (2, "plain words")], "page_id long, html string")
    assert [r[0] for r in df.select(extract_main_text("html")).collect()] == [ARTICLE, "", "plain words"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [
    "", "   ", "Hello, world! It's 2024 and they'll see.", "naïve CAFÉ ΣΑΣ İstanbul", "a" * 3000, "<|endoftext|>one<|endoftext|>", "日本語 emoji 🙂🙂", "x́ é\n\ttab",
    "letters of newer Unicode: a\u0558b р\u0558 \ua7cb\ua7dc \U00032808\U0003285c",
]


def test_tokens_equal_the_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    counter = TokenCounter(json.load(open(vocabulary, encoding="utf-8")))
    for text in TEXTS:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text[:40]


def test_token_column(spark, vocabulary):
    df = spark.createDataFrame([(None,), ("",), ("the cat",)], "text string")
    assert [r[0] for r in df.select(token_count(spark, F.col("text"), vocabulary)).collect()] == [0, 0, 2]


def test_longest_rule_wins_and_hosts_decide_the_rest(spark):
    urls = [
        (1, "http://WWW.good.com/en/x?q#f"), (2, "https://good.com/en/"), (3, "https://good.com"), (4, None), (5, "no address"),
        *[(10 + k, f"http://bad.org/{k}") for k in range(30)], *[(50 + k, f"http://fine.org/{k}") for k in range(30)], (90, "http://bad.org/new"),
    ]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    outcomes = spark.createDataFrame([*[(10 + k, True) for k in range(30)], *[(50 + k, False) for k in range(30)], (None, True), (51, None)], "page_id long, bad boolean")
    rules = [Rule("allow", "com/"), Rule("block", "good.com/en/")]
    rows = {r.page_id: r for r in judge_urls(spark, pages, outcomes, rules).collect()}
    assert len(rows) == len(urls)
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("www.good.com", "/en/x", "good.com/en/", "block")
    assert (rows[2].rule, rows[3].rule, rows[3].path) == ("good.com/en/", None, "")
    assert (rows[4].host, rows[5].host, rows[4].path) == ("", "", "")
    assert (rows[90].verdict, rows[50].verdict) == ("block", "allow")


def test_few_outcomes_stay_near_the_domain(spark):
    hosts = [(k, f"h{k % 20}.site.org") for k in range(200)] + [(999, "new.site.org")]
    pages = spark.createDataFrame(hosts, "page_id long, host string")
    outcomes = spark.createDataFrame([(k, k % 10 == 0) for k in range(200)] + [(999, True)], "page_id long, bad boolean")
    rates = {r.host: r for r in host_reputations(spark, pages, outcomes).collect()}
    assert rates["new.site.org"].rate < 0.9
    assert rates["new.site.org"].lower < rates["new.site.org"].rate < rates["new.site.org"].upper
    empty = host_reputations(spark, pages, outcomes.limit(0)).collect()
    assert {r.rate for r in empty} == {0.5}


def test_language_model_counts_and_improves(spark):
    texts = [(k, "the cat sat on the mat" if k % 2 else "The dog ran to the park", k < 40) for k in range(50)] + [(50, None, True), (51, "unseen words", False)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, training boolean")
    rows = {r.doc_id: r for r in score_texts(spark, docs, F.col("training")).collect()}
    assert len(rows) == 52
    n, v = 40 * 7 + 1, 10
    assert {r.train_tokens for r in rows.values()} == {n}
    assert (rows[51].n_tokens, rows[51].n_known, rows[50].n_tokens) == (3, 1, 1)
    base = lambda *counts: sum(math.log10((c + 1) / (n + v + 1)) for c in counts)
    assert rows[51].base_score == pytest.approx(base(0, 0, 41))
    assert rows[41].base_score == pytest.approx(base(80, 20, 20, 20, 80, 20, 41))
    assert rows[41].score > rows[41].base_score + 2
    assert score_texts(spark, docs.limit(0), F.col("training")).count() == 0
