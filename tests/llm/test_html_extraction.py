"""Tests for main-text extraction. The pages, including their notices and reader comments, are synthetic."""

import html
import random
import re
import time

import pytest

from passerby.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    learn_weights,
)
from passerby.llm.html_tokens import TokenizedPage
from passerby.llm.queries import main_texts
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    run_corpus_sql,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df

MENU = "".join(
    f"<li><a href='/{name}'>{name} page</a>"
    for name in ("Home", "News", "Shop", "Help")
)
ARTICLE = (
    "<h1>A &amp; B</h1><p>{0} <a href='x>y'>a <b>li</b>nk</a>.</p>{2}<h2>More</h2>"
    "<ul><li>first\n  point<li>second point</ul><p>{1}<br>1 < 2 &#233;&#x1F600;<p>End.</p>"
)
EXPECTED = "A & B\n{0} a link.\nMore\nfirst point\nsecond point\n{1}\n1 < 2 é😀\nEnd."
LAYOUTS = {
    "semantic": "<head><title>T</title><style>p{{}}</style></head>"
    "<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header>"
    "<main><article>{article}</article><section id=comments><article><p>{other}</p></article></section></main>"
    "<aside><p>{other}</p></aside><script>x = '</p>{other}'</script><footer>{other}</footer>",
    "named divs": "<body class='with-sidebar'><div class=cookieNotice>{other}</div><ul>{menu}</ul>"
    "<DIV class=post>{article}</DIV><div class='user-comments'><p>{other}</p></div><!-- <p>{other}</p> -->",
    "plain divs": "<div class=a><div class=b>{other}</div><ul>{menu}</ul><div class=c>{article}</div>"
    "<div class=d><div><b>A reader</b><p>{other}</p></div><div><p>{other}</p></div></div></div>",
    "title apart": "<main><h2>{other}</h2>{split}<div><p>{other}</p></div></main>",
    "long thread": "<div class=c>{article}</div>"
    + "<div class=d><p>{other}</p></div>" * 30,
    "nested comment": "<div>{other}</div><article>{article}<article><p>{other}</p></article></article>",
    "table in a form": "<form><table><tr><td><ul>{menu}</ul></td><td>{article}</td>"
    "<td class=x>{other}</td></table></form>",
}

# Layouts with misleading class names, IDs or structure. The article is a ``title`` and paragraphs ``a``, ``b``, ``c``.
MISLEADING_LAYOUTS = {
    "named body": "<body class=sidebar><ul>{menu}</ul><div><h2>{title}</h2>{a}{b}{c}</div><footer>{other}</footer>",
    "named wrapper": "<div class=sidebar-left><div class=side>{other}</div><div><h2>{title}</h2>{a}{b}{c}</div></div>",
    "form around all": "<form><ul>{menu}</ul><div><h2>{title}</h2>{a}{b}{c}</div><div id=footer>{other}</div></form>",
    "qualified name": "<ul>{menu}</ul><div class='story has-ads'><h2>{title}</h2>{a}{b}{c}</div>{thread}",
    "topic in a class": "<article class='tag-social category-search'><h1>{title}</h1>{a}{b}{c}</article>{thread}",
    "state in a class": "<div class='furniture comments-open'><h1>{title}</h1>{a}{b}{c}</div>{thread}",
    "header of an entry": "<div><div class=entry-header><h1>{title}</h1></div><div>{a}{b}{c}</div></div>{thread}",
    "header in a post": "<header>{other}</header><div class=post><header><h1>{title}</h1></header>{a}{b}{c}</div>",
    "unlike sections": "<div><h1>{title}</h1><div class=x>{a}</div><div class=y>{b}</div><div class=z>{c}</div>"
    "<div class=d>{other}</div><div class=d>{other}</div></div>",
    "teasers": "<div><h2>{title}</h2>{a}{b}{c}</div><div><article>{other}</article><article>{other}</article></div>",
    "site title": "<div><h1>Site</h1>{other}</div><ul>{menu}</ul><article><h2>{title}</h2>{a}{b}{c}</article>",
    "unnamed footer": "<table><tr><td><h1>{title}</h1>{a}{b}{c}</td><tr><td>Copyright 2020 by us</td></table>",
    "unnamed thread": "<div><h1>{title}</h1>{a}{b}{c}</div><div><h3>Replies</h3><div>{other}</div></div>",
    "long sidebar": "<div><h2>{title}</h2>{a}{b}{c}</div><div id=side><h2>About</h2>"
    + "<p>{other}" * 9,
    "titled sidebar": "<div><h1>{title}</h1>{a}{b}{c}</div><div id=side><h1>About</h1>"
    + "<p>{other}" * 9,
    "many teasers": "<div><h1>{title}</h1>{a}{b}{c}<div id=related>"
    + "<article>{other}</article>" * 9,
    "bars between links": "<a href=a>Home</a> | <a href=b>Shop</a><h1>{title}</h1>{a}{b}{c}<a>Top</a> | <a>Help</a>",
    "menu inside": "<article><h1>{title}</h1>{a}<ul>{menu}</ul>{b}{c}</article>",
    "embeds inside": "<article><h1>{title}</h1>{a}<video>{other}</video>{b}<p role=alert>{other}</p>{c}</article>",
}


def line(seed: int, n_words: int) -> str:
    return " ".join(generate_prose(seed, n_words).split())


def extract_texts(spark, pages: list[str | None], weights: TokenWeights) -> list[str]:
    return [
        row.text
        for row in extract_main_text(
            create_df(spark, "html STRING", zip(pages)), weights
        ).collect()
    ]


def marked_article(page: str) -> str:
    blocks = re.split(
        "</?(?:h1|p|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.fixture(scope="module")
def sample_pages(sample_dir) -> list[str]:
    return [
        page
        for (page,) in run_corpus_sql(
            sample_dir, "SELECT html FROM pages ORDER BY page_id"
        )
    ]


@pytest.fixture(scope="module")
def learned(spark, sample_pages) -> TokenWeights:
    return learn_weights(create_df(spark, "html STRING", zip(sample_pages[::2])))


@pytest.mark.parametrize("seed", range(10))
def test_max_subarray_matches_brute_force(seed):
    scores = random.Random(seed).choices(range(-5, 5), k=40)
    span = find_max_subarray(scores)
    assert sum(scores[span.start : span.stop]) == max(
        sum(scores[a:b]) for a in range(40) for b in range(41)
    )


def test_max_subarray_returns_first_span_on_tie():
    assert (find_max_subarray([0, 2, 0, -5, 2]), find_max_subarray([-1, 0])) == (
        range(1, 2),
        range(0),
    )


@pytest.mark.parametrize("is_trained", [False, True])
def test_extracts_article_from_every_layout(spark, learned, is_trained):
    parts = line(1, 60), line(2, 40), f"<div class='ad slot'>{line(3, 30)}</div>"
    article = ARTICLE.format(*parts)
    split_article = article.replace("</h1>", "</h1><article><div>") + "</div></article>"
    pages = [
        layout.format(
            menu=MENU, article=article, split=split_article, other=line(4, 25)
        )
        for layout in LAYOUTS.values()
    ]
    texts = extract_texts(spark, pages, learned if is_trained else TokenWeights())
    assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(LAYOUTS, EXPECTED.format(*parts))


@pytest.mark.parametrize("is_trained", [False, True])
def test_extracts_exact_article_despite_misleading_markup(spark, learned, is_trained):
    blocks = ["A title", line(1, 60), line(2, 40), line(3, 20)]
    boilerplate = line(4, 25)
    paragraphs = {name: f"<p>{block}</p>" for name, block in zip("abc", blocks[1:])}
    thread = f"<div id=comments>{f'<p>{boilerplate}</p>' * 20}</div>"
    pages = [
        layout.format(
            title=blocks[0], menu=MENU, other=boilerplate, thread=thread, **paragraphs
        )
        for layout in MISLEADING_LAYOUTS.values()
    ]
    texts = extract_texts(spark, pages, learned if is_trained else TokenWeights())
    assert dict(zip(MISLEADING_LAYOUTS, texts)) == dict.fromkeys(
        MISLEADING_LAYOUTS, "\n".join(blocks)
    )


@pytest.mark.parametrize("is_trained", [False, True])
def test_keeps_content_sections_with_boilerplate_like_names(spark, learned, is_trained):
    paragraph = line(1, 60)
    long_text = line(2, 200)
    short_text = line(3, 20)
    cases = {
        f"<section id=side-effects><h2>Side effects</h2><p>{short_text}</p></section>": [
            "Side effects",
            short_text,
        ],
        f"<section id=related-work><p>{long_text}</p></section>": [long_text],
        f"<div class=social-history><h2>2. Social history</h2><p>{long_text}</p></div>": [
            "2. Social history",
            long_text,
        ],
        f"<section id=side-effects><p>{long_text}</p><div class=ad>{long_text}</div></section>": [
            long_text
        ],
        f"<section class=sponsored-content><p>{long_text}</p></section>": [],
        f"<section id=related-posts><h2>Related posts</h2><ul>{MENU}</ul></section>": [],
        f"<section id=cookie-notice><p>{long_text}</p></section>": [],
    }
    wrappers = [("<article>", "</article>"), ("<div>", "</div>")]
    pages = [
        f"{open_tag}<h1>Title</h1><p>{paragraph}</p>{section}<p>{paragraph}</p>{close_tag}"
        for open_tag, close_tag in wrappers
        for section in cases
    ]
    expected = [
        "\n".join(["Title", paragraph, *section_lines, paragraph])
        for section_lines in cases.values()
    ] * 2
    assert (
        extract_texts(spark, pages, learned if is_trained else TokenWeights())
        == expected
    )


@pytest.mark.parametrize("is_trained", [False, True])
def test_merges_sibling_article_parts_and_excludes_teasers(spark, learned, is_trained):
    blocks = ["Title", line(1, 60), line(2, 300), line(3, 30)]
    layout = "<article><h1>{}</h1><p>{}</article><article class=b><p>{}</article><aside>x</aside><article>{}</article>"
    teaser = f"<article><h2><a href=/next>Next story</a></h2><p>{line(4, 50)}</article>"
    pages = [layout.format(*blocks), teaser + layout.format(*blocks) + teaser]
    assert (
        extract_texts(spark, pages, learned if is_trained else TokenWeights())
        == ["\n".join(blocks)] * 2
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir, sample_pages):
    expected = [(text, len(text)) for text in map(marked_article, sample_pages)]
    assert_same_rows(main_texts(spark, sample_dir).select("text", "n_chars"), expected)


def test_extracts_held_out_articles_without_semantic_markup(
    spark, sample_pages, learned
):
    held_out = sample_pages[1::2]
    semantic_tag_pattern = re.compile("<(/?)(article|nav|footer)>")
    plain_pages = [
        semantic_tag_pattern.sub(
            lambda tag: f"<{tag[1]}div class=c{len(tag[2])}>", page
        )
        for page in held_out
    ]
    texts = extract_texts(
        spark, [page.replace('class="ad"', "") for page in plain_pages], learned
    )
    assert sum(
        text == marked_article(page) for text, page in zip(texts, held_out)
    ) >= 0.95 * len(held_out)


def test_learns_article_end_from_labelled_pages(spark):
    labelled_pages = [
        f"<article><p>{line(seed, 50)}</p></article><hr><address>Our street</address>"
        for seed in range(60)
    ]
    pages = [f"<p>{line(1, 50)}</p><hr><address>Write to us</address>"]
    assert extract_texts(spark, pages, TokenWeights()) == [
        f"{line(1, 50)}\nWrite to us"
    ]
    assert extract_texts(
        spark,
        pages,
        learn_weights(create_df(spark, "html STRING", zip(labelled_pages))),
    ) == [line(1, 50)]


def test_extracts_expected_text_from_edge_case_pages(spark, learned):
    paragraphs = [line(seed, 30) for seed in range(3000)]
    cases = [
        *[
            (page, "")
            for page in (
                None,
                None,
                "",
                "<nav>only a menu</nav>",
                "<p> </p>",
                "<script>never closed",
            )
        ],
        (
            "<h2 id=search>Search</h2><pre>x <i class=comment># y</i></pre>",
            "Search\nx # y",
        ),
        ("<div><h1>Only a title</h1></div>", "Only a title"),
        ("no markup at all", "no markup at all"),
        ("</div><p>cut off<a href='", "cut off"),
        (
            f"<p>&#{'0' * 5000}65;&#{'9' * 5000}; &unknown; &lt;b&gt;</p>",
            "A\ufffd &unknown; <b>",
        ),
        (
            "<article><p>a</p><aside>b</aside><form><p>c</p></form><p>d</p></article>",
            "a\nd",
        ),
        (
            "<div>" * 5000 + "".join(f"<p>{paragraph}" for paragraph in paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    pages_df = with_clashing_columns(
        create_df(spark, "html STRING, expected STRING", cases), "text"
    )
    rows = extract_main_text(pages_df, learned).collect()
    assert_passthrough_columns_preserved(rows)
    assert [row.text for row in rows] == [row.expected for row in rows]


@pytest.mark.parametrize(
    "fragment",
    [
        "<a ",
        "<a b='",
        "<!--",
        "<",
        "<script ",
        "<b></i>",
        "<div class=ad><h1>x",
        "<ul><a>x",
        "<div>©",
    ],
)
def test_tokenizes_malformed_markup_in_linear_time(fragment):
    start_time = time.process_time()
    TokenizedPage(fragment * 50_000)
    assert time.process_time() - start_time < 5
