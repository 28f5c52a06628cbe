"""Main text of small made-up pages, and of stored ones against a plain reading of their article element."""

from __future__ import annotations

import html
import re
import time

from ledgerflow.llm.pages import branch_contents, extract_main_text, page_blocks, style_tree


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body>{body}</body></html>"


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as host", "1 as text")
    return {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}


def test_elements_that_name_themselves(spark):
    article = ("<article><header><h1>Title &amp; more</h1></header><p>One\n two&nbsp;<b>bo</b>ld.<br>x<p>Three &lt;b&gt;"
               "<div class='share-bar'>Share</div><ul><li>a<li>b</ul><!-- <p>no</p> --><section id=comments>C</section></article>")
    got = texts(spark, [
        (1, "http://a.example/1", page(f"<nav>Menu</nav><div class=ad>Buy</div>{article}<footer>F</footer>")),
        (2, None, None), (3, "not a url", ""), (4, "http://a.example/4", "plain text, no markup"),
        (5, "http://a.example/5", page("<form>f</form><p>Only this</p><aside>no</aside>")),
        (6, "http://a.example/6", "<p>open <a href='x>y'>link</a> tail"), (6, "http://a.example/6", "<p>again"),
        (7, None, "<p>a <span class=ad>x<span>y</span>z</span> b</p><p>c <b class=ad>d</p><p>e")])
    assert got[1] == "Title & more\nOne two bold. x\nThree <b>\na\nb"
    assert got[2] == got[3] == ""
    assert got[4] == "plain text, no markup"
    assert got[5] == "Only this"
    assert got[7] == "a b\nc\ne"


def test_site_frame_is_found_by_its_sameness(spark):
    rows = [(i, f"http://b.example/{i}", page(f"<div class=top>Welcome to B</div><div class=body><p>Story {i}</p></div>"))
            for i in range(12)]
    rows += [(100 + i, f"http://c.example/{i}", page("<article><p>The same story</p></article>")) for i in range(12)]
    got = texts(spark, rows)
    assert all(got[i] == f"Story {i}" for i in range(12))
    assert all(got[100 + i] == "The same story" for i in range(12))
    hosts = spark.createDataFrame([(u.split("/")[2], h) for _, u, h in rows], "host string, html string")
    assert {round(r["importance"], 3) for r in style_tree(hosts).collect()} == {0.0, 1.0}


def test_stored_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    for row in pages.collect():
        inside = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", inside)]
        assert got[row["page_id"]] == "\n".join(b for b in blocks if b)


def test_copied_pages_are_no_frame_and_articles_hold_one(spark):
    same = page("<div class=body><p>The only story</p></div>")
    rows = [(i, f"http://d.example/{i}", same) for i in range(40)]
    rows += [(100 + i, f"http://e.example/{i}", same) for i in range(90)]
    rows += [(200 + i, f"http://e.example/new{i}", page(f"<div class=body><p>Story {i}</p></div>")) for i in range(8)]
    rows += [(300 + i, f"http://f.example/{i}", page(f"<article><div class=terms>Terms of F</div><p>Story {i}</p></article>")) for i in range(8)]
    got = texts(spark, rows)
    assert all(got[i] == "The only story" for i in range(190) if i in got)
    assert all(got[k + i] == f"Story {i}" for k in (200, 300) for i in range(8))


def test_names_that_only_mention_a_frame_element(spark):
    story = "<article class='share-price-report'><p>Main story text.</p><div class='related-work'>Earlier work</div><div class='comment-list'>C</div></article>"
    got = texts(spark, [(k, f"http://f.example/{k}", f"<html><body class='{c}'><div class='site-footer'>F</div>{story}</body></html>")
                        for k, c in enumerate(["single has-sidebar", "post no-comments", "sidebar", ""])])
    assert set(got.values()) == {"Main story text.\nEarlier work"}


def test_deep_pages_take_little_time():
    page = "".join(f"<div>{k}" for k in range(5000))
    begin = time.time()
    assert len(branch_contents(page_blocks(page))) == 5000
    assert time.time() - begin < 5
