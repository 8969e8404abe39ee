"""Made-up pages and vectors with odd rows."""

import hashlib

import numpy as np

from reelstar.llm import page_text, vector_index, warc


def page(body, menu="Home"):
    return f"<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><li>{menu}</li></nav>{body}<footer>f</footer>"


def text_of(source):
    return "\n".join(text for _, text in page_text.parse(source).content())


def test_text_of_single_pages():
    assert text_of(page("<article><h1>A &amp; B</h1><p><b>one<br><p>two\n  <i>th</i>ree</p><form>no</form></article>")) == \
        "A & B\none\ntwo three"
    assert text_of(page("<p>a<p>b<div class='ad box'>no</div><ul><li>c<li>d</ul>")) == "a\nb\nc\nd"
    assert text_of("<article><p>kept</p><div id=comments><p>no</p></div></article><aside>no</aside>") == "kept"
    assert text_of("1 < 2 <!-- <p>no --> &lt;b&gt;") == "1 < 2 <b>"
    assert text_of("") == ""


def test_layout_classes_around_the_text_keep_it():
    story = "<p>a story of some length</p><div class=sidebar>no</div>"
    assert text_of(f"<body class='has-sidebar'>{story}</body>") == "a story of some length"
    assert text_of(f"<p>top</p><div class='content with-sidebar'>{story}</div>") == "top\na story of some length"
    assert text_of(f"<main class='no-sidebar'>{story}</main>") == "a story of some length"


def test_attributes_end_as_in_browsers():
    assert text_of("<article style='overflow: hidden' title=\"hidden gems\"><p>kept</p><p hidden>no</p></article>") == "kept"
    assert text_of("<p class=it's>one</p><p don't>two</p><p>three's</p>") == "one\ntwo\nthree's"
    assert text_of("<p class=\"a\"\">one</p><p title='a > b'>two</p><p data-x = y>three</p>") == "one\ntwo\nthree"
    assert text_of("<div title='class=sidebar'>kept</div><p>more text than that</p><div class = sidebar>no</div>") == "kept\nmore text than that"
    assert text_of("<p>one</p><p class='never closed") == "one"


def test_deep_long_and_repeated_pages(spark):
    deep = "<div>" * 3000 + "deep text" + "</div>" * 3000
    long = "".join(f"<p>paragraph {i}</p>" for i in range(1500))
    rows = [(i, "http://a.example/", html) for i, html in enumerate([deep, deep + "<p>more</p>", long, long, long])] * 2
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    lines = "\n".join(f"paragraph {i}" for i in range(1500))
    texts = ["deep text", "deep text\nmore", lines, lines, lines]
    assert sorted((r["page_id"], r["text"]) for r in found) == sorted(list(enumerate(texts)) * 2)


def test_align_prefers_the_larger_match():
    tree = ((-1, "html"), (0, "div"), (0, "p"), (0, "p"), (1, "p"))
    assert page_text.align(tree, tree) == {i: i for i in range(5)}
    assert page_text.align(tree, ((-1, "html"), (0, "p"))) in ({0: 0, 2: 1}, {0: 0, 3: 1})
    assert page_text.align(tree, ((-1, "body"),)) == {}


def test_template_text_is_left_out(spark):
    rows = [(i, f"http://a.example/{i}", page(f"<div><p>Read more news here</p><p>story {i}</p></div>")) for i in range(20)]
    rows += [(100, "http://b.example/", page("<div><p>Read more news here</p></div>")), (101, None, None), (102, "no url", "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert found == {**{i: f"story {i}" for i in range(20)}, 100: "Read more news here", 101: "", 102: "plain"}
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_archives_read_back(spark, scratch_dir):
    long, short = "é" * 600, "same"
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c/", short), (4, "http://d/", short), (5, "http://e/", None), (6, "http://f/", "x\r\n\r\ny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{scratch_dir}/warc"
    index = warc.write(pages.repartition(2), folder)
    found = {r["page_id"]: r for r in warc.read(index, folder).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert row["payload"] == (None if page_id == 1 else payload)
    assert [r["page_id"] for r in warc.read(index.where("page_id = 3"), folder).collect()] == [3]
    assert warc.read(warc.write(pages.limit(0), folder), folder).count() == 0


def test_nearest_vectors(spark):
    points = np.random.default_rng(3).normal(size=(900, 8)).astype(np.float32)
    points[500:560] = points[0]  # copies
    rows = [(i, [float(x) for x in point]) for i, point in enumerate(points)]
    odd = [(2000, None), (2100, [0.0] * 8), (2200, [float("nan")] + [1.0] * 7), (2300, [None] + [1.0] * 7), (2400, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_index.nearest(vectors.where("vec_id % 100 = 0"), vectors).collect()
    assert {r["query_id"] for r in found} == set(range(0, 900, 100))
    right = 0
    for query in range(0, 900, 100):
        score = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(900), score)) if i != query][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _, _ in got] == list(range(1, 11))
        assert np.allclose([s for _, _, s in got], [score[i] for _, i, _ in got])
        right += len({i for _, i, _ in got} & set(best))
    assert right >= 0.9 * 90
    assert vector_index.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
