"""Web archives and text extraction on small made-up pages."""

import hashlib
import zlib

from cyclestat.llm import html_text, warc


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def archived(spark, rows, folder):
    warc.write_warc(warc.page_records(pages(spark, rows)).coalesce(1), str(folder))
    return {int(r.record_id[9:]): r for r in warc.read_warc(spark, str(folder)).collect()}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\0 WARC/1.1\r\n\r\n</p>" * 20
    rows = [(3, "http://a/ b\r\n", long), (1, None, long), (2, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "x" * 17_000_000)]
    got = archived(spark, rows, tmp_path / "w")
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[i].record_type == ("revisit" if i == 3 else "response") and (i == 3 or bytes(got[i].payload) == data)
    assert got[3].refers_to == "urn:page:1" and got[3].target_uri == "http://a/%20b%0D%0A"


def records_of(content):
    found = list(warc.salvage(content))
    return [r["record_id"] for r in found if "reason" not in r], [(g["offset"], g["length"]) for g in found if "reason" in g]


def test_reader_salvages_what_follows_damage():
    plain = [warc._record(f"r{i}", "u", b"payload %d" % i, "d", None, "2020-01-01T00:00:00Z") for i in range(4)]
    for parts in (plain, [warc._member(p) for p in plain]):
        whole = b"".join(parts)
        assert records_of(whole) == (["r0", "r1", "r2", "r3"], [])
        at = len(parts[0])
        damaged = bytearray(whole)
        damaged[at + len(parts[1]) // 2] ^= 0xFF
        assert records_of(bytes(damaged)) == (["r0", "r2", "r3"], [(at, len(parts[1]))])
        assert records_of(whole[:-9]) == (["r0", "r1", "r2"], [(len(whole) - len(parts[3]), len(parts[3]) - 9)])
        assert records_of(b"junk" + whole)[1] == [(0, 4)]
    assert records_of(b"") == ([], []) and records_of(b"\x1f\x8b\x08") == ([], [(0, 3)])
    assert zlib.decompress(warc._member(b""), 31) == b""


def test_blocks_follow_broken_markup():
    html = '<body><p>a&nbsp;b <b>c</b><br>d<p title="x>y">e &amp; f<script>var a="</p>"</script><ul><li>1<li>2</ul><div class="ad q">z</div>end<!-- no'
    assert [(path[-1], text) for path, text, _ in html_text.blocks(html)] == [
        ("p", "a b c d"), ("p", "e & f"), ("li", "1"), ("li", "2"), ("q", "z"), ("body", "end"),
    ]
    assert list(html_text.blocks("<p" * 50_000 + '"')) is not None


def test_only_elements_that_end_hide_text():
    texts = lambda html: [text for _, text, _ in html_text.blocks(html)]
    assert texts("<html><head><title>T</title><meta name=a><body><p>one</p>") == ["one"]
    assert texts("<head><title>T</title><style>x</style><p>one</p><p>two</p>") == ["one", "two"]
    assert texts("<video-player></video-player><p>one</p><iframe/><p>two</p><svg><p>three</p>") == ["one", "two", "three"]
    assert texts("<p>one</p><video>no<p>two</p><video>no <b>no</b></video><object><object>no</object>no</object><p>three") == ["one", "no", "two", "three"]
    assert texts("<p>one</p><script>var a = '<p>no</p>'") == ["one"]
    assert texts("<svg>" * 50_000 + "one") == ["one"]


def test_main_text_without_its_surroundings(spark):
    def page(i, body="article"):
        text = f"<h1>Title {i}</h1><p>First sentence number {i}, rather long.</p><p>Second   one &lt;{i}&gt;.</p>"
        return (
            f"<html><head><title>T</title></head><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class=ad>Buy {i} now.</div>"
            f"<{body}>{text}</{body}><section class='comments'><p>Nice text, thanks {i}.</p></section><form>Search <input></form><footer>&copy; {i}</footer></body></html>"
        )

    rows = [(i, "u", page(i)) for i in range(60)] + [(100, "u", None), (101, "u", ""), (102, "u", "<nav>only</nav>")]
    table = pages(spark, rows)
    got = {r.page_id: r for r in html_text.extract_text(table, html_text.learn_blocks(table)).collect()}
    for i in range(60):
        assert got[i].text == f"Title {i}\n\nFirst sentence number {i}, rather long.\n\nSecond one <{i}>."
        assert got[i].n_chars == len(got[i].text)
    assert {got[i].text for i in (100, 101, 102)} == {""}
    assert html_text.learn_blocks(table.where("page_id = 101")) is None and html_text.extract_text(table.limit(0), None).count() == 0


def test_layout_names_do_not_hide_pages(spark):
    """Half of the pages name their layout on the body, the others mark nothing at all."""

    def page(i):
        body, article = ("<body class='single-post right-sidebar'>", "<article class='with-sidebar'>") if i % 2 else ("<body>", "<div>")
        menu = "<ul><li><a href=x>Home</a><li><a href=y>News</a><li><a href=z>About us</a></ul>"
        menu = f"<nav>{menu}</nav>" if i % 2 else f"<div>{menu}</div>"
        text = f"<p>The value <math><mi>x</mi></math> is {i}, as <my-term>some terms</my-term> of this sentence say.</p><p>Here is another sentence, number {i}, to read.</p>"
        return f"<html>{body}{menu}{article}{text}</{article[1:4] if i % 2 == 0 else 'article'}><footer><a href=q>Imprint</a></footer></body></html>"

    table = pages(spark, [(i, "u", page(i)) for i in range(80)])
    got = {r.page_id: r.text for r in html_text.extract_text(table, html_text.learn_blocks(table)).collect()}
    assert got == {i: f"The value x is {i}, as some terms of this sentence say.\n\nHere is another sentence, number {i}, to read." for i in range(80)}
    assert html_text.element_names("div", ' class="with-sidebar main" id=top') == ("with-sidebar", "main", "top", "-with", "-sidebar")


def test_very_long_page_among_short_ones(spark):
    short = "<nav><a href=x>Home</a></nav><article><p>A sentence that is long enough to read.</p></article>"
    long = "<nav><a href=x>Home</a></nav><article>" + "<p>A sentence that is long enough to read.</p>" * 100_000 + "</article>"
    table = pages(spark, [(i, "u", short if i else long) for i in range(130)] + [(7, "u", short)]).coalesce(1)
    got = html_text.extract_text(table, html_text.learn_blocks(table)).collect()
    assert len(got) == 131 and {r.n_chars for r in got if r.page_id} == {39}
    assert next(r.text for r in got if r.page_id == 0).count("\n\n") == 99_999
