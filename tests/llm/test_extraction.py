"""Article texts of hand-made pages, with and without telling element names."""

from ecospark.llm.extraction import extract_texts, host_of, text_of

SCHEMA = "page_id long, url string, html string, text string"


def named(i):
    return f"""<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style></head><body><header><p>Site</p></header>
<nav><ul><li><a href="/">Home {i}</a></li></ul></nav><div class="cookie-notice">We use cookies</div><aside>Side {i}</aside>
<article><header><h1>Head &amp; {i}</h1></header><p>One  <b>bold
 word</b> a&lt;b<p>Two<br>lines &eacute;<script>var t="</p>";</script><div class="ad">Buy {i}</div>
<form><input> Send</form><section id="comments"><p>I agree {i}</p></section></article><footer>&copy; {i}</footer></body></html>"""


def plain(i):
    return (f"<html><body><div><a href=/a>Menu</a> <a href=/b>About</a></div><div class=x><p>Story {i} begins.</p><p>It ends {i}.</p></div>"
            f"<div><p>All rights reserved, whoever asks.</p></div></body></html>")


def test_named_elements(spark):
    rows = [(i, "http://A.example/x", named(i), "clash") for i in range(6)] + [(9, "http://b.example/", named(9), "clash")]
    got = {r.page_id: r for r in extract_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in (0, 1, 2, 3, 4, 5, 9):
        assert got[i].text == f"Head & {i}\nOne bold word a<b\nTwo lines é"
        assert got[i].n_chars == len(got[i].text)


def test_template_of_unnamed_elements(spark):
    rows = [(i, f"http://c.example/{i}", plain(i), None) for i in range(8)]
    got = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"Story {i} begins.\nIt ends {i}." for i in range(8)}


def test_copies_of_one_article_keep_their_text(spark):
    rows = [(i, f"http://d.example/{i}", named(1), None) for i in range(8)]
    assert {r.text for r in extract_texts(spark.createDataFrame(rows, SCHEMA)).collect()} == {"Head & 1\nOne bold word a<b\nTwo lines é"}


def test_odd_pages(spark):
    long = "<p>" + "word " * 50_000
    rows = [(1, None, None, None), (2, "", "", None), (3, "nonsense", "just text &am", None), (None, "http://e.example", "<p>a</p", None),
            (4, "http://e.example", long, None), (4, "http://e.example", "<article><p>cut &amp", None)]
    got = [(r.page_id, r.text) for r in extract_texts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, ""), (2, ""), (3, "just text &am"), (None, "a"), (4, ("word " * 50_000).strip()), (4, "cut &")], key=str)
    assert extract_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_parts():
    assert host_of("https://user@Host.example:80/p") == "host.example" and host_of(None) == ""
    assert text_of("<main>a<!-- b --></main><p>c</p>") == "a"
    assert text_of("<p title='a>b'>x</p><td>1</td><td>2</td>") == "x\n1 2"


def test_layout_labels_are_no_furniture():
    for start in ('<body class="home no-sidebar">', '<body class="sidebar">', '<body><div class="has-sidebar">', '<body><main class="with-banner widget">'):
        assert text_of(f'{start}<p>Main words</p><div class="sidebar">Links</div>') == "Main words", start


def test_articles_inside_what_looks_like_furniture():
    article = "<article><h1>Title</h1><p>One two three four.</p></article>"
    for page in (f"<form>{article}</form>", f"<div class='site nav-open'>{article}</div>", f"<nav><a href=x>Home</a>{article}",
                 f"<div class='layout-sidebar-right'>{article}</div>", f"{article}<section><article class='comment'>Nice!</article></section>"):
        assert text_of(f"<body>{page}<footer>Imprint</footer></body>") == "Title\nOne two three four.", page
    # Teasers in a sidebar are no reason to drop the text beside them.
    assert text_of(f"<aside>{article}</aside><p>{'Main words. ' * 9}</p>") == ("Main words. " * 9).strip()
