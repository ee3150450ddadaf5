"""Main texts of made-up pages whose marks, nesting and rare layouts mislead."""

from __future__ import annotations

from tabfit.llm import extraction


def texts(spark, pages):
    rows = [(i, f"https://a.example/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def page(body):
    return f"<html><body class='no-sidebar'><nav>menu</nav>{body}<footer>foot</footer></body></html>"


def test_ids_made_of_headings_and_classes_of_words_keep_their_text(spark):
    body = ("<article class='post comments-open'><h2 id='related-work'>Related work</h2><section id='search'>On search.</section>"
            "<p class='share-price'>It rose.</p><div id='comments'>Nice!</div><div class='share-buttons'>Share</div><p class='ad'>Buy</p></article>")
    assert texts(spark, [page(body)] * 3) == dict.fromkeys(range(3), "Related work On search. It rose.")


def test_a_rare_second_article_is_kept(spark):
    pages = [page(f"<article class='story'><p>Story {i}.</p></article>") for i in range(200)]
    pages[137] = page("<article class='story'><p>One.</p></article><div><article class='extra'><p>Two.</p></article></div>")
    got = texts(spark, pages)
    assert got.pop(137) == "One. Two." and got == {i: f"Story {i}." for i in range(200) if i != 137}


def test_deep_pages_keep_order_and_lose_no_text(spark):
    deep = "".join(f"<b>{i} " for i in range(5000))
    nested = "<div>" * 3000 + "in<script>no()</script><p>side</p>" + "</div>" * 3000 + "after"
    got = texts(spark, [page(f"<article>{deep}</article>"), page(f"<article>start {nested} end</article>")])
    assert got == {0: " ".join(map(str, range(5000))), 1: "start in side after end"}


def test_pages_without_an_article_are_told_by_what_differs(spark):
    pages = [page(f"<div class='box'>Always the same words stand here.</div><div class='text'><p>Own words {i} of this page, {i * i} of them.</p><p>More {i}.</p></div>") for i in range(12)]
    assert texts(spark, pages) == {i: f"Own words {i} of this page, {i * i} of them. More {i}." for i in range(12)}


def test_wrappers_beyond_the_size_that_is_sent_are_joined(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SENT_BYTES", -1)
    assert texts(spark, [page("<article>Text</article>"), None, ""]) == {0: "Text", 1: "", 2: ""}
