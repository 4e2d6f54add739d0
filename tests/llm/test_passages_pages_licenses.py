"""Shared passages, page texts, licences and the whole pipeline on small tables."""

import random
import time

import pytest

import corpus_pipeline
from stationlake.llm.licenses import scan_licenses
from stationlake.llm.page_text import extract_pages, main_texts
from stationlake.session import new_work_dir

SCHEMA = "doc_id bigint, text string, place string, chunks string"


def sentences(rng, n):
    return "".join(" ".join(rng.choices(["sun", "moon", "star", "sea", "hill", "tree", "bird", "stone"], k=7))
                   + rng.choice([". ", ", ", ".\n"]) for _ in range(n))


# Made up for the test: pages of one site with a menu, notices and reader comments.
PAGE = ("<!DOCTYPE html><html><head><title>Site</title><script>var t='</p>';</script></head><body><nav><ul><li>"
        "<a href='/{n}'>Menu {n}</a></ul></nav><div class='cookie-notice'>We use cookies {n}</div>{body}"
        "<form><input name=q>Search</form><div id='comments'><p>Nice {n}</p></div><footer>&copy; {n}</footer></body></html>")


def test_main_text_of_pages():
    article = "<article><h1>T{n} &amp; more</h1><p><b>One<br>two\n {n}<p>Thr<i>ee</i>&nbsp;</article>"
    pages = [PAGE.format(n=n, body=article.format(n=n)) for n in range(6)]
    assert main_texts(pages) == [f"T{n} & more\nOne two {n}\nThree" for n in range(6)]
    # Without an article element, texts that all pages share belong to the template.
    plain = "<div><span>Our daily news</span></div><div><p>Story {n}</p><p>Goes on {n}</p></div>"
    pages = [PAGE.format(n=n, body=plain.format(n=n)) for n in range(6)]
    assert main_texts(pages) == [f"Story {n}\nGoes on {n}" for n in range(6)]
    assert main_texts([pages[0]] * 6) == ["Our daily news\nStory 0\nGoes on 0"] * 6


def test_site_texts_inside_an_article_are_template():
    # Made up for the test: an advert that moves between paragraphs, and a box for readers at the end.
    advert = "<div class='qx7'>Buy two, get one</div>"
    body = ["<p>Story {n}</p>", "<p>Goes on {n}</p>", "<p>Ends {n}</p>"]
    pages = []
    for n in range(8):
        parts = [*body[:n % 3 + 1], advert, *body[n % 3 + 1:]]
        pages.append(PAGE.format(n=n, body=f"<article><h1>T{n}</h1>{''.join(parts).format(n=n)}"
                                           "<div class='zz'><p>Tell your friends</p><p>Print</p></div></article>"))
    assert main_texts(pages) == [f"T{n}\nStory {n}\nGoes on {n}\nEnds {n}" for n in range(8)]


def test_parts_beside_the_article():
    # All pages are made up for the test.
    story = "<article><p>Story</p></article>"
    assert {
        "Story": main_texts([story + after for after in (
            "<section id='comments'><article><p>Nice</p></article></section>",
            "<aside><article><p>Read on</p></article></aside>",
            "<div class='siteSidebar'><main>Read on</main></div>",
            "<ol><li class=comment>Nice</ol>".join(["<div id=main-comments>", "</div>"]))]),
        "We like it": main_texts([f"<article><p>We <span class='ad'><span>Buy</span> two now</span>{x}like it</p></article>"
                                  for x in ("", " ")]),
        "You can send it on to friends": main_texts(["<p>You can <a class='share' href='/s'>send it on</a> to friends</p>"]),
        "We looked\nand found\nit": main_texts(["<article><p class=search-party>We looked<p class='related'>and found"
                                                "<p class=widget>it</article>"]),
        "Title\nStory": main_texts(["<div class=has-sidebar><div class='post-header'><h1>Title</h1></div><p>Story</div>"
                                    "<div class=social><a class=share>Send</a></div><a class=share>Send</a> | "]),
        "Late": main_texts(["<nav><ul><li>Menu<article><p>Late</article>"]),
    } == {"Story": ["Story"] * 4, "We like it": ["We like it"] * 2,
          "You can send it on to friends": ["You can send it on to friends"],
          "We looked\nand found\nit": ["We looked\nand found\nit"], "Title\nStory": ["Title\nStory"], "Late": ["Late"]}


@pytest.mark.parametrize("part", [
    "<a ", "<script", "<!", "<div class='x", "<a '\"", "<div>x", "<li>x</div>", "<span class=share>x", "<b class=ad><b>"])
def test_broken_pages_take_time_in_proportion(part):
    def seconds(size):
        page = (part * (size // len(part)))[:size // 2] + "</p>x" * (size // 10)
        start = time.process_time()
        main_texts([page])
        return time.process_time() - start

    assert seconds(800_000) < 20 * seconds(100_000) + 0.5


def test_pages_table(spark):
    body = "<article><p>Text {n}</p></article>"
    rows = [(n, f"http://a.example/{n % 70}", PAGE.format(n=n, body=body.format(n=n)), "x") for n in range(150)]
    rows += [(200, None, None, "x"), (201, "no url", "", "x"), (None, "http://b.example", "just text < 3", "x")]
    docs = spark.createDataFrame(rows + rows[:1], "page_id bigint, url string, html string, host string")
    got = sorted((-1 if r.page_id is None else r.page_id, r.text) for r in extract_pages(docs).collect())
    assert got == sorted([(n, f"Text {n}") for n in range(150)] + [(0, "Text 0"), (200, ""), (201, ""), (-1, "just text < 3")])
    assert extract_pages(docs.where("false")).count() == 0


def test_every_page_of_a_large_host_loses_the_template(spark):
    # Two pages more than fill whole groups.
    body = "<div><span>Our daily news</span></div><div><p>Story {n}</p></div>"
    rows = [(n, f"http://a.example/{n}", PAGE.format(n=n, body=body.format(n=n))) for n in range(130)]
    docs = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(docs).collect()} == {n: f"Story {n}" for n in range(130)}


def test_licenses_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain words"), ("a/b/c/y.txt", None),
        ("a/b/z.txt", "words\nLicensed under the Apache License, Version 2.0.\nmore words"),
        ("d/LICENSE", "no notice here"), ("d/e.txt", "a licence to sail the seven seas was all he ever wanted"),
        ("f/g/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("f/h.txt", ""),
        ("f/g/i/j.txt", "x"), (None, "x"), ("a/x.txt", "plain words"),
    ]
    got = {r.path: (r.license, r.found_in) for r in scan_licenses(
        spark.createDataFrame([(*f, "k") for f in files], "path string, text string, license string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x.txt": ("MIT", "a"), "a/b/c/y.txt": ("MIT", "a"),
        "a/b/z.txt": ("Apache-2.0", "a/b/z.txt"), "d/LICENSE": (None, None), "d/e.txt": (None, None),
        "f/g/COPYING": ("GPL-3.0", "f/g/COPYING"), "f/h.txt": (None, None), "f/g/i/j.txt": ("GPL-3.0", "f/g"),
        None: (None, None)}


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = new_work_dir(spark, "pipeline-test")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and 0.5 * before < docs.count() <= before, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
