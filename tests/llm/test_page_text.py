import random
import re
import time
from html import unescape

from bookpulse.llm.page_text import common_lines, main_text, page_lines

#: Pages made up for the test.
MARKED = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-nav">
<header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>We use cookies</div>
<article><header><h2>A &amp; B</h2></header><p>One<br>two <b>th</b>ree&nbsp; four<p>Next<!-- <p>not this</p> -->
<script>document.write("</p>no")</script><div class="ad">Buy</div><aside>Other</aside><form>Name</form>
<section id="comments"><p>First!</p></section><ul><li>x<li>y</ul></article><footer>&copy; me</footer>"""


def test_marked_article():
    assert page_lines(MARKED)[0] == ["A & B", "One two three four", "Next", "x", "y"]


def test_labels_count_as_a_whole():
    kept = """<section id="related-work">A</section><p class="social-science">B</p><div class="share-price">C</div>"""
    junk = """<div class="share-buttons">D</div><div id="related_articles">E</div><p class="big ad-slot">F</p>"""
    assert page_lines(f"<article>{kept}{junk}</article>")[0] == ["A", "B", "C"]


def test_broken_markup_takes_time_in_proportion():
    for part in ("<a ", "<!x ", "<a '\" ", "<i>", "</b>", "<b><div><i></b>"):
        began = time.process_time()
        assert page_lines(f"<p>Text</p><b>{part * 200_000}")[1] == ["Text"]
        assert time.process_time() - began < 20


def plain(path, own):
    return f"<div>Home of pages</div><p>Read on</p><p>{own} is written here at some length</p><p>Bye</p>"


def test_pages_without_marks_lose_what_neighbours_share(spark, run):
    rows = [(i, f"http://h{i % 3}.example.com/a/{i:02d}", plain(i, f"Text {i}")) for i in range(30)]
    rows += [(99, "http://alone.example.com/", plain(0, "Alone")), (98, "http://[", None), (None, None, "<p>hi"), (97, "x", "")]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, text string")
    for together in (500, 4):
        found = {r["page_id"]: r for r in main_text(pages, run, together).collect()}
        assert len(found) == len(rows)
        assert all(found[i]["text"] == f"Text {i} is written here at some length" for i in range(30))
        assert found[99]["text"].startswith("Home of pages\n\nRead on\n\nAlone")
        assert (found[98]["text"], found[97]["n_chars"], found[None]["text"]) == ("", 0, "hi")
    assert main_text(pages.limit(0), run).count() == 0


def test_short_pages_and_runs_of_copies_lose_a_long_template(spark, run):
    template = "".join(f"<p>Line {k} of what every page of this site says</p>" for k in range(20))
    own = ["One", "Two", "Two", "Two", "Two", "Three"]
    rows = [(i, f"http://site.example.com/{i}", f"{template}<p>{text}</p>") for i, text in enumerate(own)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r["text"] for r in main_text(pages, run).orderBy("page_id").collect()] == own


def test_marked_teasers_of_the_site_go_and_articles_stay_whole(spark, run):
    teaser = "<article><h3>Win a trip</h3><p>Take part today</p></article>"
    story = "<article><h1>Story {0}</h1><p>References</p><p>What happened on day {0} in the old town</p></article>"
    column = "<div>Column {0}, which its author put outside of any mark, at some length</div>"
    shared = "<article><p>One report, printed by this site under several of its addresses</p></article><p>Seen {0} times</p>"
    hosts = {"stories": story + teaser, "columns": teaser + column, "reports": shared, "plain": story}
    rows = [(f"http://{host}.example.com/{i}", html.format(i)) for host, html in hosts.items() for i in range(5)]
    pages = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id long, url string, html string")
    for together in (500, 2):
        found = {r["url"]: r["text"] for r in main_text(pages, run, together).collect()}
        for i in range(5):
            whole = f"Story {i}\n\nReferences\n\nWhat happened on day {i} in the old town"
            assert found[f"http://stories.example.com/{i}"] == found[f"http://plain.example.com/{i}"] == whole
            assert found[f"http://columns.example.com/{i}"] == re.sub("<.*?>", "", column).format(i)
            assert found[f"http://reports.example.com/{i}"] == re.findall("<p>(.*?)</p>", shared)[0]


def test_articles_of_the_sample_pages(spark, sf01, run):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    found = main_text(pages, run).collect()
    assert len(found) == len(html)
    for r in found:
        article = html[r["page_id"]].split("<article>")[1].split("</article>")[0]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r["text"] == "\n\n".join(filter(None, blocks))
        assert r["n_chars"] == len(r["text"])


def test_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randrange(9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        kept = [a[i] for i in sorted(common_lines(a, b))]
        rest = iter(b)
        assert len(kept) == best[-1][-1] and all(x in rest for x in kept)
