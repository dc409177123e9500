from presswatch.functions import markup as M
from presswatch.operators import extraction

# Made-up pages with the kinds of damage stored crawls have.
RESULT_PAGE = (
    '<html><head><script>var s="</p>";</script></head><body>'
    '<div class="teaser-inner"><h2><a href="/s/1">One</a></h2><p>x</div>'
    '<div class="teaser-inner big"><a href="/s/2">Two</a></div>'
    '<!-- <div class="teaser-inner"><a href="/s/3">hidden</a></div> -->'
    '<div class="teaser-inner"><a href="https://other.example/s/4?a=1&amp;b=2">Four</a>'
    '<a href="/s/1">again</a><a name="no-href">none</a></div>'
    '</body></html>'
)

ARTICLE_PAGE = (
    '<html><head><style>p{margin:0}</style><script>if(a<b){document.write("</p>")}</script></head><body>'
    '<h1 class="article-title">Titel &amp; Mehr</h1>'
    '<div class="article-origins">Anna Autorin</div>'
    '<aside><time>1. Jänner 2000, 00:00</time></aside>'
    '<div class="article-pubdate"><time>5. Jänner 2016, 09:07</time></div>'
    '<div class="article-body"><p>kurz</p></div>'
    '<div class="article-body"><p>Erster <b>fett Absatz.<p>Zweiter &quot;Absatz&quot;.</p>'
    '<!-- <p>kommentiert</p> --><p>Dritter&middot;Absatz<br>mit Umbruch.</div>'
    '<div class="article-postingcount">1.234 Postings</div><div class="ad">Anzeige</div>'
    '<footer>&copy; Blatt</footer></body></html>'
)


def links_below(root, url):
    return [M.absolute_url(url, href) for href in M.texts_at(root, [M.result_links()])[0]]


def first_texts(root, places, missing=None):
    return {name: next(iter(texts), missing) for name, texts in zip(places, M.texts_at(root, list(places.values())))}


def article_fields(root):
    return first_texts(root, M.ARTICLE_FIELDS)


def page_metadata(root):
    return first_texts(root, M.PAGE_METADATA, "N/A")


def body_paragraphs(root):
    return M.texts_at(root, [M.BODY_PARAGRAPHS])[0]


def class_texts(root, token):
    return M.texts_at(root, [M.Place(token=token, take="all", plain=True)])[0]


def test_links_exact_container_and_resolution():
    root = M.parse(RESULT_PAGE)
    links = links_below(root, "https://news.example/search?query=x")
    assert links == ["https://news.example/s/1", "https://other.example/s/4?a=1&b=2", "https://news.example/s/1"]


def test_article_fields_first_time_last_body():
    fields = article_fields(M.parse(ARTICLE_PAGE))
    assert fields["time"] == "1. Jänner 2000, 00:00"
    assert fields["commentno"] == "1.234 Postings"
    assert fields["title"] == "Titel & Mehr"
    assert fields["article"] == 'Erster fett Absatz.\nZweiter "Absatz".\nDritter·Absatz\nmit Umbruch.'


def test_missing_page_and_elements():
    assert article_fields(None) == {"commentno": None, "time": None, "article": None, "title": None}
    bare = M.parse("<html><body><p>nichts</p></body></html>")
    assert article_fields(bare)["article"] is None
    assert page_metadata(bare) == {"title": "N/A", "author": "N/A", "pubdate": "N/A"}
    assert page_metadata(None)["title"] == "N/A"


def test_body_paragraphs_of_first_body():
    assert body_paragraphs(M.parse(ARTICLE_PAGE)) == ["kurz"]
    page = '<div class="article-body"><p>a<p> b <p></p><div><p>c</div></div>'
    assert body_paragraphs(M.parse(page)) == ["a", "b", "", "c"]


def test_metadata_and_classes():
    root = M.parse(ARTICLE_PAGE)
    assert page_metadata(root) == {"title": "Titel & Mehr", "author": "Anna Autorin", "pubdate": "5. Jänner 2016, 09:07"}
    assert class_texts(root, "ad") == ["Anzeige"]
    assert class_texts(root, "article-body")[0] == "kurz"


def test_extraction_jobs_in_spark(spark):
    pages = spark.createDataFrame(
        [(1, "https://news.example/story/1/x", ARTICLE_PAGE), (2, "https://news.example/search?p=1", RESULT_PAGE),
         (3, "https://news.example/story/3/y", None)],
        "page_id long, url string, html string")
    fields = {r.page_id: r for r in extraction.extract_article_fields(pages, keys=["page_id"]).collect()}
    assert fields[1].commentno == "1.234 Postings" and fields[3].article is None
    links = extraction.extract_links(pages, keys=["page_id"]).collect()
    assert [(r.page_id, r.pos, r.link) for r in links if r.page_id == 2][0] == (2, 0, "https://news.example/s/1")
    paras = extraction.extract_body_paragraphs(pages, keys=["page_id"]).collect()
    assert [(r.page_id, r.pos, r.text) for r in paras] == [(1, 0, "kurz")]
    by_class = extraction.extract_by_class(pages, keys=["page_id"], classes=("ad", "article-body")).collect()
    assert sorted((r.page_id, r.selector, r.pos) for r in by_class) == [
        (1, "ad", 0), (1, "article-body", 0), (1, "article-body", 1)]


def test_unclosed_paragraph_keeps_following_figure():
    # Made-up body: the last paragraph is unclosed and a captioned figure follows.
    page = ('<div class="article-body"><p>Erster.<p>Zweiter.<figure><img src="x.jpg">'
            '<figcaption>Foto: APA/Erfunden</figcaption></figure></div>')
    root = M.parse(page)
    assert body_paragraphs(root) == ["Erster.", "Zweiter.Foto: APA/Erfunden"]
    assert article_fields(root)["article"] == "Erster.\nZweiter.\nFoto: APA/Erfunden"


def test_containers_keep_what_they_hold():
    page = M.parse('<p>intro<div class="article-body"><p>One<p>Two</div>')
    assert body_paragraphs(page) == ["One", "Two"]
    page = M.parse('<ul><li><div class="teaser-inner"><ul><li><a href="/a">a</a><li><a href="/b">b</a></ul><a href="/c">c</a></div></ul>')
    assert links_below(page, "https://x.example/") == [f"https://x.example/{n}" for n in "abc"]


def test_no_page_ends_the_job():
    page = M.parse('<![ if IE]><div class="teaser-inner"><a href="http://[x/">x</a><a href="/y">y</a></div>')
    assert links_below(page, "https://x.example/") == ["http://[x/", "https://x.example/y"]
    deep = M.parse('<div class="article-body">' + "<b>" * 5000 + "text</div>")
    assert article_fields(deep)["article"] == "text"
    assert article_fields(M.parse('<div class="article-body"><noscript>seen</noscript></div>'))["article"] == "seen"


def test_an_unclosed_paragraph_ends_at_the_next_one_inside_a_container():
    root = M.parse('<div class="article-body"><p>one<div><p>two</p></div><p>three</div>')
    assert body_paragraphs(root) == ["one", "two", "three"]
    assert article_fields(root)["article"] == "one\ntwo\nthree"


def test_places_pick_by_name_class_container_and_order():
    root = M.parse('<h1>Paper</h1><ARTICLE class="story big"><div><h1>One</h1><h1>Two</h1><p>a<p> <p>b</div></article><p class="Big">c</p>')
    inside = M.Place("article")
    places = [M.Place("H1", inside=inside), M.Place("h1", inside=inside, take="last"), M.Place("p", inside=inside, take="all"),
              M.Place("p", token="big"), M.Place(classes="story big", take="all", plain=True), M.Place(classes="big story"), M.Place("p", inside=M.Place("aside"))]
    assert M.texts_at(root, places) == [["One"], ["Two"], ["a", "", "b"], [], ["OneTwoa b"], [], []]
    assert M.texts_at(None, places) == [[]] * 7
