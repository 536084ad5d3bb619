"""Quality and language models on held-out documents, licences, fingerprints, page text and archives."""

import hashlib
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from postpulse.llm import html_text, jobs, language, licenses, quality, warc, winnowing
from postpulse.llm.license_texts import FULL_TEXTS, LONG_TEXTS, long_text_forms
from postpulse.sources.tables import read_table


def test_quality_on_held_out_documents(spark):
    tables_dir = sf_dir("sf0.1")
    scored = jobs.document_quality(spark, tables_dir).filter("held_out").join(read_table(spark, tables_dir, "labels"), "doc_id")
    rows = scored.select("predicted", "quality").collect()
    assert len(rows) > 500 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_language_on_held_out_documents(spark):
    tables_dir = sf_dir("sf0.01")
    found = jobs.document_languages(spark, tables_dir).filter("held_out").join(read_table(spark, tables_dir, "documents"), "doc_id")
    rows = found.select("lang", "lang_pred").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_models_on_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, None), (None, 1)], "doc_id long, quality int")
    weights = quality.train_quality(odd_docs, labels)
    scores = odd_docs.select(quality.quality_score(F.col("text"), weights).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    blank = quality.train_quality(no_docs, labels)
    assert odd_docs.select(quality.quality_score(F.col("text"), blank).alias("s")).distinct().collect()[0].s == 0.5
    model = language.train_languages(odd_docs)
    found = odd_docs.select("text", language.language(F.col("text"), model).alias("l")).collect()
    assert all((r.l.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in found)
    assert language.train_languages(no_docs) is None
    assert {r.l.lang for r in odd_docs.select(language.language(F.col("text"), None).alias("l")).collect()} == {"und"}


def test_licence_copies_are_recognised_and_changes_are_not(spark):
    mit = FULL_TEXTS["MIT"]
    variant = "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace("\n", "\n  * ")
    rows = [(1, mit), (2, variant), (3, mit.replace("free of charge", "for a fee")), (4, "Prose.\nReleased under the MIT Licence!\nMore."),
            (5, "He was released under the MIT License plan."), (6, None), (7, ""), (8, "Copyright 2020 X"), (6, mit)]
    got = {r.doc_id: (r.license_id, r.notices) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: ("MIT", []), 3: (None, []), 4: (None, ["MIT"]), 5: (None, []), 6: ("MIT", []), 7: (None, []), 8: (None, [])}


def test_long_licences_are_recognised_however_they_are_wrapped(spark):
    rows = []
    for name in LONG_TEXTS:
        text = long_text_forms(name)[0]
        paragraphs = re.split(r"\n\s*\n", text.replace("[yyyy] [name of copyright owner]", "2020 Some One"))
        narrow = [p if "Copyright" in p else textwrap.fill(" ".join(p.split()), 50, break_long_words=False) for p in paragraphs]
        rows += [(name, text), (name, "\n\n".join(" ".join(p.split()) for p in paragraphs)), (name, "\n\n".join(narrow))]
        rows += [(None, text.replace(" not ", " ", 1))]
    apache, gpl = (long_text_forms(i)[0] for i in ("Apache-2.0", "GPL-2.0"))
    clause = apache[apache.index("      (c) You must retain"):apache.index("      (d) If the Work")]
    rows += [(None, apache.replace(clause, "")), (None, apache.replace("(c) You must retain", "(c) You may remove"))]
    rows += [("Apache-2.0", apache[:apache.index("   APPENDIX")]), ("GPL-2.0", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"))]
    rows += [("MIT", "(c) Some One and Partners\n" + FULL_TEXTS["MIT"]), ("MIT", "(c) 2020 by some people\n" + FULL_TEXTS["MIT"])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_licences_of_odd_rows(odd_docs, no_docs):
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.select("doc_id").distinct().count()
    assert licenses.scan_licenses(no_docs).count() == 0


def winnowed(grams, window):
    """Places of each window's smallest value, the rightmost where several are equal."""
    if len(grams) < window:
        return [max(i for i, g in enumerate(grams) if g == min(grams))] if grams else []
    out = []
    for at in range(len(grams) - window + 1):
        part = grams[at:at + window]
        place = at + max(i for i, g in enumerate(part) if g == min(part))
        if place not in out:
            out.append(place)
    return out


def test_winnowing_selects_the_rightmost_minima(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (0, 1, 4, 5, 7, 12, 13, 40, 200)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    every = df.select("i", winnowing.fingerprint(F.col("t"), window=1).alias("all"), winnowing.fingerprint(F.col("t")).alias("own"))
    rows = every.select("i", winnowing.hashes(F.col("all")).alias("grams"), winnowing.positions(F.col("own")).alias("places")).collect()
    for r in rows:
        assert len(r.grams) == (max(1, len(texts[r.i].split()) - 4) if texts[r.i] else 0)
        assert r.places == winnowed(r.grams, winnowing.WINDOW)


def test_shared_passages_share_a_hash(spark, odd_docs):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for _ in range(50):
        shared = words(winnowing.WINDOW + winnowing.GRAM_WORDS - 1)
        rows.append((" ".join(words(30) + shared + words(9)), " ".join(words(3) + shared + words(50))))
    df = spark.createDataFrame(rows, "a string, b string")
    own = [winnowing.fingerprint(F.col(c)) for c in "ab"]
    assert df.filter(winnowing.likeness(*own) > 0).count() == 50
    same = odd_docs.select(winnowing.likeness(winnowing.fingerprint(F.col("text")), winnowing.fingerprint(F.col("text"))).alias("s"))
    assert {r.s for r in same.collect()} == {1.0}


PAGE = "<html><body><nav>Menu</nav>{}<p>{}</p><form><input value=x>Mail</form></body></html>"


def test_article_is_kept_whole_and_templates_are_deleted(spark):
    frame = "<div>Site name</div>"
    rows = [(i, f"http://h.example/a/{i}", PAGE.format(frame, f"Story&nbsp;{i} &amp;  more")) for i in range(6)]
    rows += [(10, "http://h.example/b", "<body><div>Site name</div><article><h1>T</h1>one<br>two<p>Site name</article></body>")]
    rows += [(11, None, None), (12, "x", ""), (13, "http://alone.example/", "plain <b>te</b>xt"), (13, "http://alone.example/", "plain <b>te</b>xt")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = sorted((r.page_id, r.text) for r in html_text.main_text(pages).collect())
    assert got == [(i, f"Story {i} & more") for i in range(6)] + [(10, "T\none two\nSite name"), (11, ""), (12, ""), (13, "plain text"), (13, "plain text")]
    assert html_text.main_text(pages.filter("false")).count() == 0


def test_pages_with_a_declared_article_are_compared_too(spark):
    body = "<body><div>Site name</div><h1>Title {0}</h1><div class=entry-content><p>Story {0} as told<p>Read on</div><p>All rights reserved"
    rows = [(i, f"http://h.example/{i}", body.format(i)) for i in range(3)]
    # The template of this page, which declares no article, shows only beside pages that do; what it quotes from them stays.
    rows += [(3, "http://h.example/3", "<body><div>Site name</div><p>A page without an article, which quotes:<p>Story 2 as told<p>All rights reserved")]
    rows += [(4, "http://alone.example/", body.format(4))]
    # Adverts outlast a comparison in which they are not repeated, so their container counts, also where the article is shorter.
    advert = "<body><div class=ad>Buy {0} now, it is cheaper than ever</div><article>Short {0}</article><p><a href=/>Next: {0}</a>"
    rows += [(i, f"http://ads.example/{i}", advert.format(i)) for i in (5, 6)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        **{i: f"Title {i}\nStory {i} as told\nRead on" for i in range(3)},
        3: "A page without an article, which quotes:\nStory 2 as told", 4: "Story 4 as told\nRead on", 5: "Short 5", 6: "Short 6",
    }


def test_pages_are_compared_as_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(html_text, "RANGE", 7)
    rng, rows = random.Random(3), []
    for i in range(300):
        # Made-up pages: a few template lines around a story that the next pages may copy.
        if rng.random() < 0.6:
            story = [f"Line {rng.randrange(10**6)} of a story" for _ in range(rng.randrange(1, 4))]
        frame = [f"<div>Frame {rng.randrange(12)}</div>" for _ in range(4)]
        body = "".join(f"<p>{line}</p>" for line in story)
        body = f"<article>{body}</article>" if rng.random() < 0.5 else body
        rows.append((i, f"http://{'abc'[i // 140]}.example/{i:03}", "".join(frame[:2]) + body + "".join(frame[2:])))
    read = [html_text.page_lines(html) for _, _, html in rows]
    marked, sizes = [list(zip(*page)) for page in read], [[len(line) for line in lines] for lines, _ in read]
    near = lambda i, j: 0 <= min(i, j) and max(i, j) < len(rows) and rows[i][1][:8] == rows[j][1][:8]
    copies = lambda i, j: near(i, j) and html_text.are_copies(marked[i], sizes[i], marked[j], sizes[j])
    expected, lost = {}, 0
    for i, (lines, inside) in enumerate(read):
        before, after = i - 1, i + 1
        while copies(before + 1, before):
            before -= 1
        while copies(after, after - 1):
            after += 1
        own = html_text.own_lines(marked[i], sizes[i], inside, [marked[j] if near(i, j) else None for j in (before, after)])
        expected[i] = "\n".join(lines[k] for k in own)
        lost += len(own) < len(lines)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    assert {r.page_id: r.text for r in html_text.main_text(pages).collect()} == expected
    assert 50 < lost < 300


@pytest.mark.parametrize("width", [2, 1000])
def test_near_copies_keep_their_article(spark, monkeypatch, width):
    monkeypatch.setattr(html_text, "RANGE", width)
    story = [f"Paragraph {i} of the story that several pages carry" for i in range(4)]
    texts = [["The only report of the day before"]] + [[*story, f"Printed on day {i}"] for i in range(5)] + [["Another report, of the day after"]]
    rows = [(i, f"http://h.example/{i}", "<body><p>Site name<p>" + "<p>".join(text)) for i, text in enumerate(texts)]
    rows += [(i + 10, f"http://only.example/{i}", "<body><p>" + "<p>".join(texts[i + 1])) for i in range(2)]
    got = {r.page_id: r.text.split("\n") for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict(enumerate(texts)), 10: texts[1], 11: texts[2]}


@pytest.mark.parametrize("wrapper", [
    "<form>{}</form>", "<div class='content-sidebar-wrap'>{}</div>", "<div class='has-sidebar'>{}</div>", "<div class='no-sidebar'>{}</div>",
    "<div class='page-widget'><form>{}</form></div>",
])
def test_an_article_is_found_in_its_wrapper(wrapper):
    teaser = "<div class=related><article>Other story</article></div>"
    article = "<article><h1>Title</h1><p>Text of the story<div class=share>Share</div></article>"
    assert html_text.page_blocks("<body>Top" + wrapper.format("<p>Menu</p>" + article + teaser)) == (["Title", "Text of the story"], True)
    assert html_text.page_blocks("<body>" + article + wrapper.format("") + teaser) == (["Title", "Text of the story"], True)
    assert html_text.page_blocks("<body><p>A story without mark-up</p>" + teaser) == (["A story without mark-up"], False)
    assert html_text.page_blocks("<div id=comments>" + wrapper.format("<article>I agree</article>") + "</div>") == ([], False)


@pytest.mark.parametrize("wrapper", [
    "<form>{}</form>", "<div class='menu-left'>{}</div>", "<div class='search-enabled'>{}</div>", "<div class='has-comments'>{}</div>",
    "<div class='post comments-open'>{}</div>", "<div class='widget'><div id=banner>{}</div></div>",
])
def test_a_wrapper_is_judged_by_its_content(wrapper):
    story = ["A title", "The first paragraph of a story", "and the second one"]
    menu = "<div class=menu><a href=/a>First section</a> <a href=/b>Second</a></div>"
    notice = "<div class='cookie-notice'>We store things</div>"
    for tag in ("article", "div"):
        page = f"<body>{wrapper.format(menu + notice + f'<{tag}><p>' + '<p>'.join(story) + f'</{tag}>')}"
        assert html_text.page_blocks(page) == (story, tag == "article")
    # Parts of a line are left out by themselves.
    assert html_text.page_blocks("<p>One <span class=share>Share</span><i hidden>secret</i>two <b class=x>three</b>")[0] == ["One two three"]
    # Nothing but links is a menu, however much of the page it is.
    assert html_text.page_blocks("<body>" + menu)[0] == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_round_trip(spark, scratch_dir, compression):
    long = "é<p>\r\nWARC/1.1\r\n" * 200
    rows = [(1, "http://a/", long), (7, "http://b/\nx", long), (3, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (8, "u", ""),
            (None, "n", long), (7, "again", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.register(spark)
    path = f"file://{scratch_dir}/{compression}"
    warc.page_records(pages).write.format("warc").mode("append").option("compression", compression).option("rollBytes", 5000).save(path)
    records = spark.read.format("warc").option("partitionBytes", 4000).load(path)
    digest = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_length) for r in records.collect())
    want = []
    for page_id, _, html in rows:
        revisit = html == long and page_id != 7
        want.append((f"urn:page:{page_id or ''}", "revisit" if revisit else "response", "urn:page:7" if revisit else None, digest(html), len((html or "").encode())))
    assert got == sorted(want)
    responses = records.filter((F.col("record_type") == "response") & (F.col("record_id") == "urn:page:7"))
    assert [bytes(r.payload).decode() for r in responses.collect()] == [long, long]
    assert {r.payload for r in spark.read.format("warc").option("payload", "false").load(path).collect()} == {None}
