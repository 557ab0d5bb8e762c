import time

import pytest

from laketrail.llm.main_text import extract_main_text, extract_text

PARAGRAPHS = ["A long paragraph of running text that goes on for a while. " * 5, "Short one.", "Another &amp; long paragraph&nbsp;here, with <b>bold</b> and <a href='#'>a link</a>. " * 4]
WANTED = [
    ("A long paragraph of running text that goes on for a while. " * 5).strip(),
    "Short one.",
    ("Another & long paragraph here, with bold and a link. " * 4).strip(),
]
BODY = "".join(f"<p>{p}</p>\n" for p in PARAGRAPHS)
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Menu item {i}</a></li>" for i in range(9)) + "</ul>"


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><h2>Site name</h2></header><nav>{MENU}</nav><div class="ad">Buy this now.</div><div id="cookie-notice">We use cookies.</div>
    <article><header><h1>Headline</h1></header>{BODY}<div class="share">Share this</div><form>Name <input></form></article>
    <aside>Elsewhere</aside><section class="user comments"><p>{'First! I disagree with all of this. ' * 9}</p></section>
    <footer>&copy; Somebody</footer></body></html>"""
    assert extract_text(page) == "\n".join(["Headline", *WANTED])


def test_page_of_plain_divs():
    page = f"<body><div><div>{MENU}</div><div><h1>Headline</h1>{BODY}</div><div>{MENU}</div></div></body>"
    assert extract_text(page) == "\n".join(["Headline", *WANTED])


def test_broken_markup():
    page = f"<html><body><nav>{MENU}</nav><article><h1>Headline</h1><p><b>Never closed<br>bold.<br><p>{WANTED[0]}"
    assert extract_text(page) == "\n".join(["Headline", "Never closed bold.", WANTED[0]])


def test_unusual_pages():
    assert extract_text(None) == extract_text("") == extract_text("<nav>Menu</nav>") == extract_text("<!-- x -->") == ""
    assert extract_text("no markup\n at all") == "no markup at all"
    assert extract_text("<article><p>x</p></article>") == "x"
    assert extract_text("</div></p><p>x") == "x"
    long = "word " * 200_000
    assert extract_text(f"<p>{long}</p>" + "<div>" * 500) == long.strip()


def test_table_of_pages(spark):
    rows = [(1, "u", "<p>größe</p>", "t"), (1, "u", "<p>größe</p>", "t"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "größe", 5), (1, "u", "größe", 5), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_short_part_beside_the_long_one_stays():
    long = [f"Paragraph {i} tells at some length how the old mill by the river was built and who worked there." for i in range(12)]
    intro = "The mill by the river turns two hundred years old this summer."
    body = "".join(f"<p>{p}</p>" for p in long)
    page = f"<body><div class='nav'><a>Home</a></div><div id='page'><div><p>{intro}</p></div><div>{body}</div></div></body>"
    assert extract_text(page).split("\n") == [intro, *long]


@pytest.mark.parametrize("page", [
    "<body><div class='layout has-sidebar'><article><h1>Headline</h1>{}</article></div></body>",
    "<body><article><div class='entry-header'><h1>Headline</h1></div>{}</article></body>",
    "<body><article><h1>Headline</h1><section id='social-history'>{}</section></article></body>",
    "<body><article><p class='notice'>Old news.<h1>Headline</h1>{}</article></body>",
    "<head><title>Site</title><article><h1>Headline</h1>{}</article>",
    "<body><form id='page'><div class='menu'><a>Home</a></div><article><h1>Headline</h1>{}</article></form></body>",
    "<body><ul class='nav'><li>Home<li class='ad'>Buy<li>About</ul><div class='main'><h1>Headline</h1>{}</div></body>",
])
def test_main_text_is_kept_whole_on_common_pages(page):
    # Paragraphs without end tags, as many pages have them.
    assert extract_text(page.format("".join(f"<p>{p}" for p in PARAGRAPHS))) == "\n".join(["Headline", *WANTED])


def test_list_items_and_cells_end_at_the_next_one():
    page = f"<article>{BODY}<ul><li class='ad'>Buy<li>kept<ul><li>inner</ul><li>last</ul><table><tr><td class='ad'>x<td>cell<tr><td>next</table></article>"
    assert extract_text(page).split("\n")[3:] == ["kept", "inner", "last", "cell", "next"]


def test_a_long_advert_does_not_replace_a_short_article():
    assert extract_text(f"<body><div class='ad'>{'Buy this now. ' * 20}</div><article><h1>News</h1><p>Short.</article>") == "News\nShort."


def test_many_unclosed_elements_take_little_time():
    start = time.monotonic()
    assert extract_text("<div>" * 16_000 + "<li>x</li><div>" * 8_000).count("x") == 8_000
    assert time.monotonic() - start < 3
