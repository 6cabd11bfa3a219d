"""Fingerprints, toxicity, archives, main text and licences. All texts, pages and notices are
made up for the tests."""

from __future__ import annotations

import hashlib
import pathlib
import textwrap

import numpy as np

from halfstar.llm import fingerprints, licenses, main_text, warc


def test_fingerprints_follow_edits_and_meet_across_ranges(spark):
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("abcdefghij klmnopé"), rng.integers(0, 4000))) for _ in range(60)]
    texts[7], texts[30] = "", texts[31]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = [*range(59, -1, -1), None]
    text_of = lambda i: "" if i is None else texts[i]
    for i, after in zip(order, order[1:] + order[:1]):
        half = len(text_of(i)) // 2
        edited = text_of(i)[: len(text_of(i)) - half] + text_of(after)[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text_of(i)) > 800 and len(text_of(after)) > 800 and i != 31:
            assert 0.25 < rows[i].near_edited < 0.75 and rows[i].near_next < 0.1
    assert rows[30].fingerprint == rows[31].fingerprint and rows[31].near_next == 1.0
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0


def test_archives_give_pages_back(spark, tmp_path):
    long = "é<p>long page</p>\r\n\r\nWARC/1.1\r\n" * 6000
    html = ["", None, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "y" * 1000, long, long + "z"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    rows = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert sorted(rows) == list(range(len(html))) and all(r.complete for r in rows.values())
    for i, text in enumerate(html):
        if i in (4, 5):
            assert rows[i].record_type == "revisit" and rows[i].refers_to.split(":")[2] == "6"
        else:
            assert warc.http_payload(bytes(rows[i].block)) == (text or "").encode()


def test_main_text_leaves_out_what_surrounds_an_article():
    words = [f"Some words, number {i}, of a paragraph that says a little more than nothing." for i in range(60)]
    model = main_text.train([words[i : i + 6] for i in range(0, 60, 6)])
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        f"<div class=ad>Buy now</div><article><h1>Head &amp; line</h1><p>{words[0]}<br>more\n  <b>bold</b>er<p>{words[1]}</article>"
        "<section id=comments><div class=comment><p>I disagree.</p></div></section><footer>&copy; me</footer></body></html>"
    )
    got = main_text.extract(model, main_text.Reader(), [page, "", "<p", "<" * 3000])
    assert got[0] == f"Head & line\n\n{words[0]} more bolder\n\n{words[1]}"
    assert got[1] == ""


def test_training_counts_copies_of_a_page_once(spark):
    page = "<p>Paragraph {} of a page that is copied hundreds of times, as front pages are.</p>"
    pages = spark.range(6000).selectExpr("id % 12 as n").toPandas()["n"]
    texts = main_text.training_texts(spark.createDataFrame([(page.format(n),) for n in pages], "html string"))
    assert len(texts) == 12


def test_main_text_of_tables_with_only_long_or_only_terse_pages(spark):
    article = "<nav><a href=/>Home</a></nav><article><p>{}</p></article><footer>&copy; me</footer>"
    long = " ".join(f"Sentence {i} of a long text, which goes on." for i in range(2000))
    for text in (long, "Closed today, open again on Monday."):
        pages = spark.createDataFrame([(article.format(text),), (None,)], "html string")
        got = main_text.extract_main_text(pages, main_text.fit(pages)).collect()
        assert [r.text for r in got] == [text, ""]


def test_files_inherit_the_nearest_licence(spark):
    files = [
        ("r/LICENSE", "The MIT License (MIT)\n\nmore"),
        ("r/a/x.py", "import os"),
        ("r/a/b/y.py", "# Licensed under the Apache License, Version 2.0.\nx = 1"),
        ("r/a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("r/a/b/c/z.py", None),
        ("q/x.py", "a driver's license on the road"),
        (None, "x"),
        ("top.txt", ""),
    ]
    rows = licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    got = {r.path: (r.license, r.origin, r.directory) for r in rows}
    assert got["r/a/x.py"] == ("MIT", "directory", "r")
    assert got["r/a/b/y.py"] == ("Apache-2.0", "notice", None)
    assert got["r/a/b/c/z.py"] == ("GPL-3.0", "directory", "r/a/b")
    assert got["q/x.py"] == got["top.txt"] == got[None] == (None, None, None)
    assert len(rows) == len(files)


def test_whole_licence_texts_and_headers(spark):
    folder = pathlib.Path(licenses.__file__).parent / "license_texts"
    body = {p.stem: p.read_text().split("\n\n", 1)[1] for p in folder.glob("*.txt")}  # without the title
    files = [(f"{name}/{kind}", text) for name, text in body.items() for kind, text in (("LICENSE", text), ("x.py", "x = 1"))]
    for name, text in licenses.HEADERS.items():
        lines = textwrap.wrap(" ".join(text.split()), 60)
        files.append((f"{name}/hash.py", "#!/bin/python\n# Copyright 2020 A. Nobody\n#\n# " + "\n# ".join(lines) + "\n\nx = 1"))
        files.append((f"{name}/block.c", "/*\n" + "\n".join(lines) + "\n*/\nint x;"))
        files.append((f"{name}/quoted.py", '"""' + "\n".join(lines) + '"""\nx = 1'))
    prose = "The house of the family is in the middle of the town, and the garden behind it is open to all. " * 50
    files += [("prose/COPYING", prose), ("prose/y.py", "# " + prose)]
    rows = licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    wrong = [r for r in rows if r.license != (None if r.path.startswith("prose") else r.path.split("/")[0])]
    assert len(rows) == len(files) and not wrong
