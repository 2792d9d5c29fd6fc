import re

from gleaner.llm.html_text import CHILDREN, NAME, OPTIONAL, REPEATED, align_wrappers, extract_articles, page_articles, page_wrapper, parse, stored_wrapper, wrapper_text

SCHEMA = "page_id long, url string, html string, text string"


def page(n, note=""):
    """A made-up page whose parts have no telling names but the sidebar."""
    paragraphs = "".join(f"<p>Paragraph {i} of page {n} with &lt;b&gt; and <b>bold</b>\n text &amp; more.</p>" for i in range(2 + n % 3))
    return (f"<html><head><title>T{n}</title><style>p{{}}</style></head><body><div class=top><a href='/'>Home</a></div>{note}"
            f"<div class=c1><div class=c2><h1>Title {n}</h1>{paragraphs}<form><input>Sign up</form><ul><li>one<li>two</ul></div></div>"
            f"<div id='sidebar'><p>Other news, much longer than the article itself. {'Read on. ' * 60}</p></div>"
            f"<section class='comments'><p>First!</p></section><footer>&copy; host</footer></body></html>")


def expected(n):
    return "\n".join([f"Title {n}", *(f"Paragraph {i} of page {n} with <b> and bold text & more." for i in range(2 + n % 3)), "one", "two"])


def test_wrapper_groups():
    wrapper = None
    for n in range(4):
        wrapper = align_wrappers(wrapper, page_wrapper(parse(page(n, "<div class=extra>Sale</div>" if n == 2 else ""))))
    body = next(c for c in wrapper[CHILDREN][0][CHILDREN] if c[NAME] == "body")
    parts = {c[NAME]: c for c in body[CHILDREN]}
    assert parts["div extra"][OPTIONAL] and not parts["div c"][OPTIONAL]
    slots = {c[NAME]: c for c in parts["div c"][CHILDREN][0][CHILDREN]}
    assert slots["#p"][REPEATED] and not slots["#h1"][REPEATED]


def test_articles(spark):
    rows = [(n, f"http://a.example/{n}", page(n, "<div class=extra>Sale</div>" if n % 2 else ""), None) for n in range(9)]
    rows += [(20, None, "<article><h1>A</h1>x<br>y<nav>menu</nav><!-- <p>no</p> --></article>tail", "t"), (21, "http://a.example/n", None, None),
             (22, "http://b.example/", "", None), (23, "nonsense", "plain < text", None), (24, "http://c.example", "<div>" * 300 + "deep", None),
             (25, "http://b.example/", "<script>var a='</p>'</script><p><b>Open<br><p>two" + " w" * 50_000, None)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for n in range(9):
        assert got[n] == expected(n)
    assert (got[20], got[21], got[22], got[23], got[24]) == ("A\nx y", "", "", "plain < text", "deep")
    assert got[25] == "Open\ntwo" + " w" * 50_000
    assert extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


def texts(spark, hosts):
    """The articles of lists of pages, each list from a host of its own."""
    rows = [(1000 * h + n, f"http://h{h}.example/{n}", page, None) for h, pages in enumerate(hosts) for n, page in enumerate(pages)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()}
    return [[got[1000 * h + n] for n in range(len(pages))] for h, pages in enumerate(hosts)]


def story(n):
    return f"Story {n} goes on " + f"and on{n} " * 40 + "."


def test_class_names_about_the_page_hide_nothing(spark):
    hosts = []
    for start, end in (("<body class='single no-sidebar'>", ""), ("<body class=search>", ""), ("<div class=has-comments>", "</div>"),
                       ("<div class='search-enabled'>", "</div>"), ("<div id=social-science>", "</div>"), ("<form id=page>", "</form>"),
                       ("<div class=social>", "</div>")):
        for inner in ("<article class='post social'><p>{}</p></article>", "<main><p>{}</p></main>", "<div><p>{}</p></div>"):
            pages = [f"<html>{start}<div class=site-footer>About</div>{inner.format(story(n))}{end}</html>" for n in range(3)]
            hosts += [pages, pages[:1]]
    for pages, got in zip(hosts, texts(spark, hosts)):
        assert got == [story(n) for n in range(len(pages))], pages[0]


def test_all_parts_of_an_article_stay(spark):
    parts = "<h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=body><p>{1}</p></div>"
    around = f"<body><div class=top>Home</div><div id=content>{parts}</div><div class=end>Imprint</div></body>"
    beside = "<body>Home<main><h1>Title {0}</h1><p>Lead {0}</p><article>{1}</article><div class=more>Read more</div></main></body>"
    hosts = [[layout.format(n, story(n)) for n in range(4)] for layout in (around, beside)]
    assert texts(spark, hosts) == [[f"Title {n}\nLead {n}\n{story(n)}" for n in range(4)]] * 2


def test_comments_stay_out(spark):
    comments = "<div class=comments-area><article class=comment>{1}</article></div>"
    marked = "<body><article><p>{0}</p><article class=comment>So {1}</article></article>" + comments + "</body>"
    plain = "<body><div><p>{0}</p></div>" + comments + "</body>"
    hosts = [[layout.format(story(n), f"No {n} " * 200) for n in range(3)] for layout in (marked, plain)]
    assert texts(spark, hosts) == [[story(n) for n in range(3)]] * 2


def test_pages_nested_to_any_depth(spark):
    plain = [f"<body><div class=top>Home</div><div><p>{story(n)}</p></div></body>" for n in range(3)]
    deep = "<div>" * 100_000 + "<p>Deep " + "end.</section>" * 3
    lines = "".join(f"<div>Line {n}" for n in range(20_000)) + "</section>" * 20_000
    (*got, below, steps), = texts(spark, [[*plain, deep, lines]])
    assert got == [story(n) for n in range(3)]
    assert below == "Deep end.\nend.\nend." and steps == "\n".join(f"Line {n}" for n in range(20_000))


def test_stray_quotes_open_no_value(spark):
    pages = [f"<body><p align=center\">{story(n)}</p><p title='a > b' id=\"x>y\">It's \"{n}\" <a href=x'>so</a></p></body>" for n in range(2)]
    assert texts(spark, [pages]) == [[f"{story(n)}\nIt's \"{n}\" so" for n in range(2)]]


def test_parts_within_an_article(spark):
    page = ("<body><article><p>{0}</p><div class=ad-slot>Buy {1}</div><p>As <math><mi>x</mi><annotation>x^{1}</annotation></math> is {1}.</p>"
            "<div class='user-comments'>First {1}!</div></article></body>")
    assert texts(spark, [[page.format(story(n), n) for n in range(5)]]) == [[f"{story(n)}\nAs x is {n}." for n in range(5)]]


def test_stored_wrappers_come_back():
    wrapper = page_wrapper(parse(page(1)))
    assert stored_wrapper(wrapper_text(wrapper)) == wrapper


def test_given_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in page_articles(spark, sf001).collect():
        inner = re.search(r"(?s)<article>(.*)</article>", pages[r.page_id])[1]
        blocks = [" ".join(b.split()) for b in re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inner.replace("<br>", " ")))]
        plain = __import__("html").unescape("\n".join(b for b in blocks if b))
        assert (r.text, r.n_chars) == (plain, len(plain))
