"""Main text of made-up pages whose markup hides it from a simple reader."""

from vigil.llm.html_text import Page


def test_unclosed_and_custom_elements_hide_nothing():
    for tag in ("<svg class='i'/>", "<svg-icon name=x></svg-icon>", "<button-group></button-group>", "<button>", "<math />", "<svg>", "<title-bar></title-bar>", "<iframe src=x />"):
        assert Page(f"<article><p>One {tag}two</p><p>three <svg><title/><path/></svg>four</p></article>").text(None) == "One two three four"
    assert Page("<p>a <svg>b<svg>c</svg>d</svg><button>e</button><select><option>f</select> g<script>h").text(None) == "a g"


def test_wrappers_named_after_their_parts_stay():
    side = "<div class='sidebar widget'>Side text</div><div class='related'><article>Teaser</article></div>"
    for name in ("content-sidebar-wrap", "site has-sidebar", "header-nav", "widget", "share", "has-comments"):
        for tag in ("article", "main"):
            assert Page(f"<body><div class='{name}'><{tag}><p>The whole article is here.</{tag}>{side}</div>").text(None) == "The whole article is here."
    text = "A long text without any article element. " * 5
    assert Page(f"<body><div id='page-widget'><div><p>{text}</div>{side.replace('article', 'p')}</div>").text(None) == text.strip()
    assert Page(f"<body><div><p>{text}</div><div class=comments><p>{text * 3}</div>").text(None) == text.strip()


def test_text_beside_the_path_of_the_host_stays():
    intro, body = "An introduction of some length. " * 4, "The body of the article is longer. " * 5
    links = "<ul><li><a href=/a>Another page of this site</a><li><a href=/b>One more page</a></ul>"
    page = Page(f"<body><div class=page><div class=intro>{intro}</div>{links}<div class=body>{body}</div></div>")
    assert page.path[page.best()] == ">body>div.page"
    assert page.text(">body>div.page>div.body") == intro + body.strip()
