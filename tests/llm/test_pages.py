import os

import numpy as np
from pyspark.sql import functions as F

from depotline.llm import html_text

# A page made up for the test.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<div class="cookie-notice">We use cookies <button>OK</button></div>
<nav><ul><li><a href=/>Home</a><li>News</ul></nav>
<div class="post-body"><h1>Big &amp; small</h1><p>First <b>bold</b>
 line<br>goes on.<p>Second &eacute;t&eacute;.<script>var a="<p>no</p>";</script>
<div class="comments"><p>Nice post!</p></div></div>
<aside>Read more</aside><form>Mail <input name=m></form><footer>&copy; 2020</footer>"""


def test_blocks_carry_decoded_text_and_their_path():
    blocks = html_text.leaf_blocks(PAGE)
    assert [b.text for b in blocks] == [
        "We use cookies", "Home", "News", "Big & small", "First bold line goes on.", "Second été.", "Nice post!", "Read more", "Mail", "© 2020",
    ]
    assert {"post", "body", "<p>"} <= set(blocks[5].path) and "comments" in blocks[6].path
    assert html_text.leaf_blocks(None) == html_text.leaf_blocks("") == html_text.leaf_blocks("<p> </p><!-- open") == []


def test_text_after_unclosed_elements_is_kept():
    # Pages made up for the test.
    pages = {
        "<head><title>T</title><meta name=a><p>One<p>Two": ["One", "Two"],
        "<html><head><title>T</title><style>p{}</style><body><p>One</p></body>": ["One"],
        "<title>T<body><p>One": ["One"],
        "<p>One <svg width=1 /> two</p><p>Three": ["One two", "Three"],
        "<p>One <svg><g><svg><text>x</text></svg><text>y</text></g></svg> two</p>": ["One two"],
        "<p><a href=/><svg><path d='M0'></a>One</p><p>Two</p><svg><text>x</text></svg>": ["One", "Two"],
        "<article><p>One</p><button>Share<p>Two</p><button><div>Like</div></button><p>Three</p></article>": ["One", "Two", "Three"],
        "<div><button>Share</div><p>One</p></button>": ["One"],
        "<p>One <button><p>x</p><b>y</b> z</button> two": ["One two"],
        "<select><option>x<option>y<p>One</p><select><option>z</select>": ["One"],
        "<p>One<iframe src=/a></p><p>Two</p><noscript><p>x</p></noscript><template><template>x</template><p>y</p></template>": ["One", "Two"],
        "<p>One</p><script>var a = '<p>x</p>'": ["One"],
    }
    for page, texts in pages.items():
        blocks = html_text.leaf_blocks(page)
        assert [b.text for b in blocks] == texts, page
        assert not {"<head>", "<button>", "<svg>"} & {name for b in blocks for name in b.path}


def test_slopes_match_small_steps():
    chance = np.random.default_rng(0)
    labeller = html_text.BlockLabeller()
    labeller.weights = {name: w.astype(np.float64) for name, w in labeller.weights.items()}
    inputs, sizes = html_text._pad([chance.normal(size=(n, html_text.WIDTH)) for n in (3, 5)])
    truth = chance.integers(0, 2, (5, 2)).astype(float)
    real = np.arange(5)[:, None] < sizes

    def loss():
        p = html_text._sigmoid(labeller._forward(inputs, sizes)[0])
        return -((truth * np.log(p) + (1 - truth) * np.log(1 - p)) * real).sum() / real.sum()

    slopes = labeller._slopes(inputs, sizes, truth)
    for name, at in [("left in", (5, 3)), ("left state", (2, 30)), ("right in", (9, 60)), ("right state", (4, 80)), ("right bias", (7,)), ("out", (3, 0)), ("out", (40, 0)), ("out bias", (0,))]:
        labeller.weights[name][at] += 1e-2
        up = loss()
        labeller.weights[name][at] -= 2e-2
        down = loss()
        labeller.weights[name][at] += 1e-2
        assert abs((up - down) / 2e-2 - slopes[name][at]) < 2e-4, name


def test_main_text_of_real_and_odd_pages(spark):
    pages = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/pages.parquet").select("html")
    labeller = html_text.learn_from_pages(pages)
    odd = spark.createDataFrame([(PAGE,), (None,), ("",), ("<nav>x</nav>",), ("<article>" + "<p>long text</p>" * 3_000 + "</article>",)], "html string")
    found = {row.html: row.text for row in odd.withColumn("text", html_text.main_text(odd, F.col("html"), labeller)).collect()}
    assert found[PAGE] == "Big & small\nFirst bold line goes on.\nSecond été."
    assert found[None] == found[""] == found["<nav>x</nav>"] == ""
    assert sum(text.count("long text") for text in found.values()) == 3_000
    real = pages.withColumn("text", html_text.main_text(pages, F.col("html"), labeller)).collect()
    right = sum(row.text == "\n".join(b.text for b in html_text.leaf_blocks(row.html) if "<article>" in b.path) for row in real)
    assert right == len(real)
    assert html_text.learn_from_pages(pages.limit(0)).predict([np.zeros((0, 3))])[0].size == 0


def test_whole_pages_and_blocks_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(html_text, "train_labeller", lambda pages: sorted(block.text for blocks, _ in pages for block in blocks))
    # Pages made up for the test: one with a long head, one with a long paragraph, twice.
    long = "word " * 9_000 + "end."
    pages = [f"<head><style>{'p{} ' * 9_000}</style></head><p>One", f"<p>{long}", f"<p>{long}", "", None]
    assert html_text.learn_from_pages(spark.createDataFrame([(page,) for page in pages], "html string")) == ["One", long]


def test_most_practice_pages_are_labelled_right():
    texts = [f"some words number {i}" for i in range(50)]
    labeller = html_text.train_labeller([([html_text.Block(text, ("<p>",))], "") for text in texts])
    chance = np.random.default_rng(99)
    right = total = 0
    for _ in range(200):
        page, truth = html_text.practice_page(chance, texts)
        found = labeller.predict([html_text.page_features(html_text.leaf_blocks(page))])[0]
        right += int(((found >= 0.5) == np.array(truth)).sum())
        total += len(truth)
    assert right >= 0.98 * total


def test_blocks_know_their_links_title_and_neighbours():
    # A page made up for the test.
    page = "<title>Old &amp; new | Site</title><div><a href=/>Home</a> <a href=/b>Back</a></div><div><p>Old &amp; new</p><p>Some words <a name=x>here</a></p></div>"
    blocks = html_text.leaf_blocks(page)
    assert [(b.linked, b.ends_linked) for b in blocks] == [(8, True), (0, False), (0, False)]
    assert blocks[1].inside[0] == blocks[2].inside[0] != blocks[0].inside[0]
    assert html_text.page_title(page) == "Old & new | Site" and html_text.page_title(None) == html_text.page_title("<p>x") == ""
    signs = html_text.page_features(blocks, html_text.page_title(page), {html_text.text_key("Old & new"): 5})[:, -html_text.SIGNS:]
    assert signs[:, 6].tolist() == [0, 1, 0] and (signs[:, 7] > 0).tolist() == [False, True, False]


def _words(number: int, count: int) -> str:
    """A sentence made up for the tests."""
    known = "rain falls over green hills while slow trains carry old letters from town to distant harbours where boats wait for morning light".split()
    chance = np.random.default_rng(number)
    return " ".join(chance.choice(known, count)).capitalize() + "."


def _layouts(number: int) -> dict[str, tuple[str, str]]:
    """Pages made up for the tests, with their main text; all but the first have names that tell nothing, or none."""
    head = _words(number, 5)[:-1]
    paragraphs = [_words(number * 50 + i, 25) for i in range(1, 5)]
    text = "\n".join([head, *paragraphs])
    body = f"<h1>{head}</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    title = f"<title>{head} - Our Site</title>"
    links = "<a href=/1>Home</a> <a href=/2>News</a> <a href=/3>Contact</a>"
    said = [(name, _words(number * 50 + i, 9)) for i, name in enumerate(["Ann Example", "Bo Sample", "Cy Test"], 10)]
    comments = "".join(f"<div{{0}}>{name} 3 days ago<p>{words}</p><a href=#r>Reply</a></div>" for name, words in said)
    run_in = "".join(f"<p><b>{name}</b> 3 days ago: {words} <a href=#r>Reply</a></p>" for name, words in said)
    foot = "&copy; Our Site <a href=/t>Terms</a> <a href=/p>Privacy</a>"
    notice = "<p>We use cookies on this site.</p>"
    named = f"{title}<nav>{links}</nav><div class=cookie-notice>{notice}</div><article>{body}</article><div class=comments><h3>Comments</h3>{comments.format(' class=comment')}</div><footer>{foot}</footer>"
    return {
        "named": (named, text),
        "meaningless names": (f"{title}<div class=q1>{links}</div><div class=hentry>{body}</div><div class=q7>{foot}</div>", text),
        "comments inside": (f"{title}<div class=k2>{links}</div><main>{body}<div class=c9><h3>Comments</h3>{comments.format(' class=c3')}</div></main><div class=k8>{foot}</div>", text),
        "no names": (f"{title}<div>{links}</div><div>{notice}</div><div>{body}</div><div><h3>Comments</h3>{comments.format('')}</div><div>{foot}</div>", text),
        "side by side": (f"{title}<div>{links}</div>{body}<h3>Comments</h3>{run_in}<div>{foot}</div>", text),
        "table": (f"{title}<table><tr><td><div>{links}</div><td><h1>{head}</h1>{'<br><br>'.join(paragraphs)}<tr><td><div>{foot}</div></table>", f"{head}\n{' '.join(paragraphs)}"),
        "repeated paragraph": (f"{title}<div>{links}</div><div><h1>{head}</h1>{f'<p>{paragraphs[0]}</p>' * 3}</div><div>{foot}</div>", "\n".join([head, *[paragraphs[0]] * 3])),
    }


def test_layouts_without_telling_names_give_their_main_text(spark):
    lessons = [_layouts(number)["named"][0] for number in range(1, 81)]
    labeller = html_text.learn_from_pages(spark.createDataFrame([(page,) for page in lessons], "html string"))
    asked = [(name, page, text) for number in range(1_000, 1_010) for name, (page, text) in _layouts(number).items()]
    pages = spark.createDataFrame(asked, "name string, html string, expected string")
    wrong = pages.withColumn("text", html_text.main_text(pages, F.col("html"), labeller)).where("text != expected").collect()
    assert not wrong, (len(wrong), {row.name for row in wrong}, wrong[0].html, wrong[0].text)
