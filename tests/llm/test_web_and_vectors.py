"""Archives, page texts, URL verdicts and embedding groups. All pages and URLs are made up for the tests."""

import hashlib
import random
import time

import numpy as np
import pytest
import zstandard

from thali.llm import html_text, url_filter, vector_dedup, warc

LONG = "Grüße " * 40
PAGES = [
    (5, "http://a.example/x", LONG), (3, "http://b.example/y\r\nz", LONG), (9, None, LONG), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"),
    (7, "http://a.example/big", "<p>" + "long text " * 60_000), (8, "u", "a\r\n\r\nb" * 30),
]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    archive = warc.write_archive(pages, str(tmp_path / "archive"))
    rows = {int(r.record_id): r for r in warc.read_archive(archive).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        r = rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "3") if page_id in (5, 9) else ("response", None))
        assert r.payload == (None if r.refers_to else data)
    one = warc.fetch_records(archive, ["7"]).collect()
    assert [(r.record_id, len(r.payload)) for r in one] == [("7", 600_003)]
    for b in archive.collect():  # any Zstandard reader can decompress a bundle from start to end
        plain = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(bytes(b.content))
        assert plain.count(b"WARC/1.1\r\n") == len(b.records)
    assert warc.read_archive(warc.write_archive(pages.limit(0), str(tmp_path / "none"))).collect() == []


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><div class="top-menu"><a href="/">Home</a> | <a href="/x">More</a></div>
<div id=cookie-notice>We use cookies to make this page work as it should, please accept all of them now.</div>
%s
<section class='comments'><p>First! This is a long reader comment that should not be part of the text at all.</p></section>
<form><p>Subscribe</p><input name=q></form><footer><p>&copy; Example</footer></body></html>"""


def test_main_text_is_the_article_alone():
    story = "The mill stood by the river for two hundred years before anyone thought of painting it."
    article = f"<article><h1>The  mill</h1><p>{story}<p>Short.<p>Fish &amp; chips<br>for &pound;5 <!-- x --></article>"
    assert html_text.main_text(PAGE % article) == f"The mill\n{story}\nShort.\nFish & chips for £5"
    plain = f"<div>{story}</div><div>Short.</div><div>{story}</div>"
    assert html_text.main_text(PAGE % plain) == f"{story}\nShort.\n{story}"
    assert html_text.main_text("") == html_text.main_text(PAGE % "") == html_text.main_text("<script>x") == ""


STORY = [f"Part {i}: the mill stood by the river for two hundred years before anyone thought of painting it." for i in range(6)]


@pytest.mark.parametrize("around", [
    "<div class='site-content has-sidebar'>%s</div>", "<form id=page action=x>%s</form>", "<form><div class='has-sidebar'>%s</div></form>",
    "<p class=notice>Closed on Monday.<div>%s</div>",
])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_do_not_hide_the_text(around, tag):
    side = "<div class=sidebar><p>Ten more stories about mills, rivers and the people who paint them.</div>"
    body = f"<{tag}><h1>The mill</h1>{''.join(f'<p>{x}</p>' for x in STORY)}</{tag}>{side}"
    page = f"<html><body><div class=menu><a href=/>Home</a></div>{around % body}<footer>Example</footer></body></html>"
    assert html_text.main_text(page) == "\n".join(["The mill", *STORY])


def test_text_in_many_marked_blocks_is_whole():
    blocks = "".join(f"<div class='block-widget widget-{i}'><p>{x}</p></div>" for i, x in enumerate(STORY))
    assert html_text.main_text(PAGE % blocks) == "\n".join(STORY)


def test_short_texts_and_long_comments():
    assert html_text.main_text(PAGE % "<div>The mill is closed today.</div>") == "The mill is closed today."
    comments = f"<div class=comments>{''.join(f'<p>{x}</p>' for x in STORY)}</div>"
    assert html_text.main_text(PAGE % f"<article><p>{STORY[0]}</p></article>{comments}") == STORY[0]


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", f"<main><p>é {'x' * 99}</main>"), (3, "u", "<")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in html_text.extract_pages(pages).collect()) == [(1, 0), (2, 0), (3, 0), (3, 101)]


RULES = {"org/": "allow", "a.org/es/": "block", "com/de/": "block"}


def test_urls_follow_rules_then_templates(spark):
    urls = {
        1: ("HTTP://x.A.ORG/es/1?q", "x.a.org", "/es/1", "a.org/es/", "block"), 2: ("http://ba.org/es/1", "ba.org", "/es/1", "org/", "allow"),
        3: ("//a.org/", "", "", None, "allow"), 4: (None, "", "", None, "allow"), 5: ("http://s.com/de/7#x", "s.com", "/de/7", "com/de/", "block"),
        6: ("http://a.org", "a.org", "", None, "allow"), 7: ("x://É.org/a://b/" + "s/" * 5000, "É.org", "/a://b/" + "s/" * 5000, "org/", "allow"),
    }
    rows = [(i, u[0]) for i, u in urls.items()]
    rows += [(100 + i, f"http://spam.com/de/{i}") for i in range(40)] + [(200 + i, f"http://spam.com/xx/{i}") for i in range(40)] + [(1, urls[1][0])]
    rows += [(300 + i, f"http://fine.org/p/{i}") for i in range(100)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()
    assert len(got) == len(rows)
    found = {r.page_id: tuple(r)[1:5] for r in got}
    assert {i: found[i] for i in urls} == {i: u[1:] for i, u in urls.items()}
    # /xx/ goes on like /de/, which rules block, so both are one template.
    assert {found[200 + i][3] for i in range(40)} == {"block"} and {r.template for r in got if r.page_id >= 200 and r.page_id < 300} == {"/de|xx/#"}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []


def test_rare_segments_become_wildcards(spark):
    rows = [(i, f"http://shop.net/item/name{chr(97 + i % 26)}{chr(97 + i // 26)}/view") for i in range(300)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()
    assert {r.template for r in got} == {"/item/*/view"}


def test_embedding_groups_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    centres = pick.standard_normal((30, 16))
    x = np.concatenate([centres[pick.integers(0, 30, 400)] + 0.12 * pick.standard_normal((400, 16)), pick.standard_normal((300, 16))])
    vectors = [v.tolist() for v in x] + [x[0].tolist()] * 3 + [(1e-200 * x[1]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int")).collect()}
    unit = np.array(vectors)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = near.sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.98 * want.sum()
    assert all(got[i].n_links <= want[i] for i in range(len(vectors)))
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        new = np.where(near, root, len(root)).min(axis=1)
        if (new == root).all():
            break
        root = new
    assert np.mean([got[i].component_id == root[i] for i in range(len(vectors))]) >= 0.98
    n = len(vectors)
    assert all((got[n + i].n_links, got[n + i].component_id, got[n + i].kept) == (0, n + i, True) for i in range(6))
    assert got[n + 7].component_id == n + 6 and not got[n + 7].kept
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_dedup.near_duplicates(empty).collect() == []


def test_large_components_are_counted_by_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 50)
    pick = random.Random(5)
    rows = [(i, i, 1, [1.0, 0.001 * pick.random(), 0.0], 0) for i in range(180)]
    members = spark.createDataFrame([(r[0], r[2] + r[0] % 2, r[3], 0) for r in rows], "id long, n long, v array<double>, component long")
    got = {r.id: r.n_links for r in vector_dedup.count_links(members, 0.95).collect()}
    assert got == {i: 270 - (1 + i % 2) for i in range(180)}


def test_passes_grow_with_rows():
    spread = lambda n: np.eye(1, vector_dedup.ANGLES, vector_dedup.ANGLES // 2) * n
    passes = lambda n: vector_dedup.passes_needed(spread(n), np.ones(1), 0.95)[0]
    assert passes(10**4) < passes(10**7)
    assert passes(1) == pytest.approx(4)


@pytest.mark.parametrize("most_passes", [0, 10**9])
def test_links_are_found_in_a_crowd(spark, monkeypatch, most_passes):
    monkeypatch.setattr(vector_dedup, "MOST_PASSES", most_passes)  # 0: all pairs are compared
    pick = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    x = unit(unit(pick.standard_normal((6000, 32))) + 1.5 * unit(np.ones(32)))  # mutual cosine about 0.7
    step = unit(pick.standard_normal((300, 32)))
    step = unit(step - (step * x[:300]).sum(axis=1, keepdims=True) * x[:300])
    x = np.concatenate([x, 0.955 * x[:300] + np.sqrt(1 - 0.955**2) * step])
    a, b = np.nonzero(np.triu(x @ x.T >= 0.95, 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    group = {r.vec_id: r.component_id for r in vector_dedup.near_duplicates(rows).collect()}
    assert len(a) >= 300 and np.mean([group[i] == group[j] for i, j in zip(a, b)]) >= 0.98


@pytest.mark.parametrize("part", ["<a ", '<a "', "<script ", "<!x", "<div>", "</x", "<p><b>", "<"])
def test_broken_pages_are_read_in_one_pass(part):
    started = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 5


def test_text_behind_an_open_quote_is_found():
    text = "A long enough sentence stands here to be taken for the main text of this short page. " * 2
    assert html_text.main_text(f'<article><p>{text}</p><p><a href="x>more</a> {text}</p></article>') == f"{text.strip()}\nmore {text.strip()}"
