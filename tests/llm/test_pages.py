"""WARC archives and page texts, on small made-up pages."""

from __future__ import annotations

import hashlib
import random

from vesselflow.llm import html_text, warc

SCHEMA = "page_id long, url string, html string"


def test_archives_round_trip_in_small_ranges(spark, work_dir):
    rng = random.Random(2)
    noise = lambda n: "".join(chr(rng.randrange(32, 0x2FF)) for _ in range(n))
    big = noise(1500)
    made = [(i, f"http://h/{i}", noise(rng.randrange(4000))) for i in range(60)]
    made += [(100, "http://h/a", big), (101, None, big), (102, "http://h/c", big), (103, "http://h/d", None), (104, "http://h/e", "x"), (105, "http://h/f", "x")]
    pages = spark.createDataFrame(made, SCHEMA)
    folder = f"{work_dir}/archives"
    warc.write_archives(pages, folder, date="2024-01-01T00:00:00Z")
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {int(r.record_id): r for r in warc.read_archives(spark, folder, payloads=True).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert len(found) == len(made)
    for page_id, _, html in made:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (100, 101)
        assert (r.record_type, r.refers_to and int(r.refers_to)) == (("revisit", 102) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == data


def test_no_pages_give_no_records(spark, work_dir):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{work_dir}/none", date="2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{work_dir}/none").count() == 0
    assert html_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_main_text_without_surroundings(spark):
    page = """<html><head><title>T</title><style>p {}</style></head><body><nav><a href="/">Home</a></nav>
        <div class="content-%d"><h1>Head &amp; line</h1><p>First <b>bold</b>
        text &lt;here&gt;.</p><script>var x = "<p>no</p>";</script><p>Second text, long enough to matter.</p></div>
        <div class="comments"><p>I disagree with all of it, at great length and in many words.</p></div><footer>Imprint</footer></body></html>"""
    made = [(i, f"http://h.example/{i}", page % i) for i in range(4)] + [(8, None, None), (9, "http://h.example/9", ""), (10, "x", "bare text <p")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(made, SCHEMA)).collect()}
    want = "Head & line\n\nFirst bold text <here>.\n\nSecond text, long enough to matter."
    assert {found[i].text for i in range(4)} == {want} and found[0].n_chars == len(want)
    assert found[8].text == found[9].text == "" and found[10].text.startswith("bare text")


def test_class_words_do_not_remove_parts_of_the_article(spark):
    page = """<body><div class="story"><p>Opening words of the story.</p><div class="search-and-rescue"><p>The crew was found.</p></div>
        <div class="cookie-notice"><p>We use cookies.</p></div><div id="related-posts"><p>More stories</p></div></div></body>"""
    assert html_text.main_text(page, None) == "Opening words of the story.\n\nThe crew was found."


def test_deep_and_unclosed_markup_takes_no_time():
    import time

    began = time.monotonic()
    page = "".join(f"<div>text {i}</p></span>" for i in range(3000))
    assert html_text.vote(page).count("div") > 0 and html_text.main_text(page, None).startswith("text")
    assert time.monotonic() - began < 1
