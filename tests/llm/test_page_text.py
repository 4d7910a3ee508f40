from pyspark.sql import functions as F

from courtline.llm.page_text import PageReader, extract_text, host_of


def test_markup_gives_clean_text():
    html = """<!DOCTYPE html><html><head><title>no</title><script>var t="</p>no";</script></head><body>
      <nav><a href="/">no</a></nav><form><article><header><h1>Fish &amp; chips</h1></header>
      <p>One  <b>bo</b>ld<br>line<p>Two &lt;3&nbsp;<!-- no --><div class="ad banner">no</div>
      <ul><li>a<li>b</ul><section id="comments"><article>no</article></section></article>no</form>
      <div class="cookie-notice">no</div><footer>&copy; no"""
    assert PageReader().read(html) == "Fish & chips One bold line Two <3 a b"


def test_articles_stay_whatever_surrounds_them():
    # Made-up pages whose wrappers have class names that tell about the layout.
    for start in ('<body class="right-sidebar"><p>', '<html class="has-cookie"><body id="menu"><div>',
                  '<div id="content" class="with-sidebar"><p>', '<div id="page" class="right-sidebar"><p>',
                  '<div class="post category-social"><p>', '<div class="right-sidebar">no<article>',
                  '<main class="social"><div class="sidebar">no<article class="post promo">',
                  '<main><form>no<article>', '<article class="post category-social sponsored">'):
        assert PageReader().read(f'{start}Story<div class="sidebar">no</div><aside>no</aside>') == "Story", start
    comments = '<div id="comments"><article>no</article></div>'
    assert PageReader().read(f"<article>Story<article class='comments'>no</article></article>{comments}") == "Story"


def test_formulas_stay():
    html = """<article><p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>
      <annotation encoding="application/x-tex">no</annotation></semantics></math> holds"""
    assert PageReader().read(html) == "So x = 1 2 holds"


def test_recurring_elements_go_and_repeated_articles_stay(spark):
    # Made-up sites: one repeats a box without any telling name, the other shows it once.
    box = "<div><b>Our</b> partners</div>"
    article = "<article><p>The same story</p></article>"
    rows = [(i, f"http://a.example/{i}", f"<body>{box}<p>Story {i}</p><div><i>x</i>{i}</div>{article}</body>")
            for i in range(8)]
    rows += [(8, "http://b.example/", f"<body>{box}<p>Only story"), (9, None, None), (10, "no address", ""),
             (11, "http://c.example/", "<p>" * 3000 + "deep" + "<div>" * 3000), (12, "http://c.example/", "&amp < >")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("own"))
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [found[i] for i in range(8)] == [f"Story {i} x{i} The same story" for i in range(8)]
    assert [found[i] for i in range(8, 13)] == ["Our partners Only story", "", "", "deep", "& < >"]
    assert extract_text(pages.limit(0)).count() == 0


def test_templates_need_no_more_pages_on_a_large_host(spark):
    # A made-up site with a box on 5 of its 1,500 pages, and another on 4.
    boxes = {**dict.fromkeys(range(5), "<div>Our partners</div>"), **dict.fromkeys(range(5, 9), "<div>Rare</div>")}
    rows = [(i, "http://a.example/", f"{boxes.get(i, '')}<p>Story {i}") for i in range(1500)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Rare Story {i}" if 5 <= i < 9 else f"Story {i}" for i in range(1500)}


def test_boxes_beside_the_article_go_from_the_main_element(spark):
    # Made-up pages: the first site has articles within main, the second has main alone.
    box = "<div>Our partners</div>"
    rows = [(i, "http://a.example/", f"<main>{box}<h1>Title {i}</h1><article>Story {i}{box}</article></main>")
            for i in range(6)]
    rows += [(i, "http://b.example/", f"{box}<p>{i}</p><main><p>Same story</p>{box}<ol class='comment-list'>"
                                      "<li><article>no</article></ol></main>") for i in range(6, 12)]
    found = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Story {i} Our partners" if i < 6 else f"{i} Same story Our partners"
                     for i in range(12)}


def test_reader_comments_go():
    # Made-up comment areas, none within a marked parent.
    for area in ('div class="comment"', 'ol class="comment-list"', 'div id="disqus_thread"', 'ul class="replies"'):
        assert PageReader().read(f"<main><p>Story</p><{area}><article>no</article>") == "Story", area
    assert PageReader().read('<div class="post comments-open">Story') == "Story"


def test_host_of_addresses(spark):
    urls = {"http://A.example:80/x": "a.example", "https://me@b.example?q": "b.example", "c.example/x": "", None: ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of(F.col("url")).alias("host"))
    assert {r.url: r.host for r in rows.collect()} == urls


def test_templates_are_found_by_structure_when_their_words_differ(spark):
    # Made-up site: every page has its own menu, footer and box, and no name gives them away.
    def page(i):
        links = "".join(f"<li><a href='/{i}-{n}'>word{i}x{n}</a></li>" for n in range(3 + i % 4))
        return (f"<body><div><ul>{links}</ul></div><h1>Story {i}</h1><article><p>Text {i} <a href='/x'>and</a> more.</p>"
                f"<ul><li>item {i}</li></ul></article><div class='z9'>Box {i}</div></body>")
    rows = [(i, "https://site.example/" + str(i), page(i)) for i in range(8)]
    # Another host with too few pages, and a page without any article.
    rows += [(20, "https://small.example/", page(20)),
             *((30 + i, f"https://plain.example/{i}", f"<body><div class='t'><p>Plain {i}</p></div></body>") for i in range(9))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(pages, by_name=False).collect()}
    assert all(texts[i] == f"Story {i} Text {i} and more. item {i}" for i in range(8))
    assert texts[20].startswith("word20x0") and texts[20].endswith("Box 20")
    assert all(texts[30 + i] == f"Plain {i}" for i in range(9))
