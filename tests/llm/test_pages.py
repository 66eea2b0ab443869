"""Main texts of pages laid out in several ways, all made up for the tests."""

import random
import time

import pytest

from marquee.llm import html

MENU = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("Home", "News", "Sport", "Contact us"))
# Only the lengths of texts and links tell the article from the rest in all but the first layout.
LAYOUTS = {
    "named": "<nav><ul>{menu}</ul></nav><article><h1>{title}</h1>{text}</article><footer>All rights reserved.</footer>",
    "plain": "<div><ul>{menu}</ul></div><div><h1>{title}</h1>{text}</div><div>All rights reserved</div>",
    "flat": "<ul>{menu}</ul><h1>{title}</h1>{text}<ul>{menu}</ul><div>All rights reserved</div>",
    "table": "<table><tr><td><ul>{menu}</ul></td><td><h1>{title}</h1>{text}</td><td>Weather: 12 degrees</td></tr></table>",
    "inside": "<div><h1>{title}</h1><ul>{menu}</ul>{text}<div><a href=x>Next story</a></div></div>",
}


def article(seed):
    draw = random.Random(seed)
    sentences = lambda n: " ".join(f"Word{draw.randrange(99)} and {draw.randrange(10**9)}, so it goes." for _ in range(n))
    return f"Title {seed}", [sentences(draw.randrange(2, 9)) for _ in range(draw.randrange(2, 9))]


def pages(layout):
    for seed in range(30):
        title, paragraphs = article(seed)
        text = "".join(f"<p>{p}</p>\n" for p in paragraphs)
        yield LAYOUTS[layout].format(menu=MENU, title=title, text=text), " ".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_come_back_whole(layout):
    for page, want in pages(layout):
        assert html.main_text(page) == want


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - {"named"}))
def test_the_ratios_find_the_article(layout, monkeypatch):
    monkeypatch.setattr(html, "content_paths", lambda blocks, threshold: {b.element.path for b in blocks})
    assert all(html.main_text(page) != want for page, want in pages(layout))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p data-a=it's>Long text, here.</p><p>It's more, yes.</p></article>", "Long text, here. It's more, yes."),
        ("<article><p>Long text.</p><div class='share-price'>It rose, by 3.</div></article>", "Long text. It rose, by 3."),
        ("<article><p>Long text, here.</p><div class='share-buttons'>Share it, now.</div></article>", "Long text, here."),
        ('<article><p title="open>More text, too.</p><p class="b">Long text, here.</p></article>', "More text, too. Long text, here."),
        ('<article><p title="a > b" class=x>Long text, here.</p></article>', "Long text, here."),
        ("<h2><a href=x>Title</a></h2><p>Long text, here.</p><ul><li>one</li><li>two</li></ul>", "Title Long text, here. one two"),
    ],
)
def test_odd_markup(page, text):
    assert html.main_text(page) == text


@pytest.mark.parametrize("part", ["<div>", "<blockquote>a ", "<div class=ad>x, y. ", "<b>", "<p title=\"a", "<a b='c", "<p>a</b>"])
def test_deep_pages_take_linear_time(part):
    began = time.process_time()
    html.main_text(part * 100_000)
    assert time.process_time() - began < 20


def test_pages_keep_their_other_columns(spark):
    rows = [(1, None, "old"), (2, "<p>Long text, here.</p>", None)]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [tuple(r) for r in html.extract_text(table).orderBy("page_id").collect()] == [(1, None, ""), (2, rows[1][1], "Long text, here.")]
    assert html.extract_text(table.limit(0)).count() == 0
