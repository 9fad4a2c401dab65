"""Test main text extraction on synthetic sites with known article text."""

import html
import random
import re
import time

import pytest

from roomloom import settings
from roomloom.llm import queries
from roomloom.llm.html_extraction import MAX_FULL_TEMPLATE_TOKENS, extract_main_text
from roomloom.llm.html_outline import parse_outline
from roomloom.llm.page_templates import infer_templates
from tests.llm.corpora import to_multiset, generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
NOTICE = "We bake our own biscuits and would like you to accept them. " * 3
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav><ul>{menu}</ul></nav><main><article><header>{title}"
        "<p>By {noise}</p></header>{first}<div class='ad-slot'>{noise}</div>{rest}<form>{noise}"
        "</form></article><section id=comments>{comments}</section></main><aside>{noise}</aside>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div class=cookie-bar>{notice}</div>{title}"
        "<div class='post post-{number}'>{first}{rest}</div><div id=sidebar><p>{noise}</div>"
        "<div class=comment-list>{comments}</div></div></form>"
    ),
    "cryptic": (
        "<div class=q1><ul>{menu}</ul></div><div class=q2><p>{notice}</p></div><div class=q3>"
        "<div class=q4>{title}{first}<div class=q5>Try our cake</div>{rest}<p>Thanks for reading."
        "</p><div class=q6>{choice}</div></div><div class=q7>{comments}</div></div>"
        "<div class=q8>{noise}</div>"
    ),
    "tables": (
        "<table><tr><td>{notice}<tr><td><ul>{menu}</ul><td>{title}{first}{rest}<td>{noise}"
        "<tr><td>Since 1999</table>"
    ),
}


def make_page(rng, layout, page_id):
    blocks = [
        generate_text(rng, 5),
        *(generate_text(rng, rng.randint(8, 60)) for _ in range(rng.randint(2, 7))),
    ]
    comment = "<div class=q9><div class=who>{}</div><p>{}</p></div>"
    body = LAYOUTS[layout].format(
        menu=MENU,
        notice=NOTICE,
        number=page_id,
        noise=generate_text(rng, 12),
        choice=rng.choice(["Soup today", "Salad today"]),
        title=f"<h1>{blocks[0]}</h1>",
        first=f"<p>{blocks[1]}</p>",
        rest="".join(f"\n<p>{block}</p>" for block in blocks[2:]),
        comments="".join(
            comment.format(n, generate_text(rng, 30)) for n in range(rng.randrange(7))
        ),
    )
    markup = f"<html><head><title>{blocks[0]}</title></head><body>{body}</body></html>"
    return (page_id, f"https://{layout}.test/{page_id}", markup), "\n\n".join(blocks)


def run_extraction(spark, pages, templates=None):
    extracted_df = extract_main_text(table(spark, list(pages), PAGES_SCHEMA), templates)
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extracts_exact_article_text(spark, configure, broadcast_bytes):
    configure({settings.MAX_BROADCAST_BYTES: broadcast_bytes})
    rng = random.Random(broadcast_bytes)
    pages, articles = zip(
        *(make_page(rng, name, n) for n, name in enumerate([*LAYOUTS] * 20))
    )
    assert run_extraction(spark, pages) == list(articles)


def test_template_removes_boilerplate_from_held_out_page_without_semantic_markup(spark):
    rng = random.Random(1)
    pages, articles = zip(*(make_page(rng, "cryptic", n) for n in range(21)))
    templates = infer_templates(table(spark, list(pages[1:]), PAGES_SCHEMA))
    assert run_extraction(spark, pages[:1], templates) == [articles[0]]
    assert "Try our cake" in run_extraction(spark, pages[:1])[0]


def test_infers_template_for_small_section_of_large_host(spark):
    rng = random.Random(4)
    layouts = ["cryptic"] * 20 + ["semantic"] * 300
    pages, articles = zip(*(make_page(rng, name, n) for n, name in enumerate(layouts)))
    same_host_pages = [(n, f"https://large.test/{n}", markup) for n, _, markup in pages]
    assert run_extraction(spark, same_host_pages) == list(articles)


def test_infers_template_per_layout_for_host_with_many_layouts(spark):
    rng = random.Random(5)
    pages, articles = zip(*(make_page(rng, "cryptic", n) for n in range(820)))
    multi_layout_pages = [
        (n, f"https://many.test/{n}", markup.replace("class=q", f"class=l{n % 40}q"))
        for n, _, markup in pages[20:]
    ]
    rows = [*pages[:20], *multi_layout_pages, multi_layout_pages[-1]]
    templates = infer_templates(table(spark, rows, PAGES_SCHEMA))
    assert templates.where("host = 'many.test'").count() > MAX_FULL_TEMPLATE_TOKENS
    assert run_extraction(spark, rows, templates) == [*articles, articles[-1]]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rng = random.Random(2)
    (_, _, markup), article = make_page(rng, "semantic", 0)
    last_block = article.rpartition("\n")[2]
    copies = [(n, "http://exact.test/", markup) for n in range(10)]
    copies += [
        (n, "http://near.test/", markup.replace(last_block, f"{last_block} {n}"))
        for n in range(10, 20)
    ]
    assert run_extraction(spark, copies) == [article] * 10 + [
        f"{article} {n}" for n in range(10, 20)
    ]


def test_handles_edge_case_markup_and_rows(spark):
    long_text = generate_text(random.Random(3), 200_000)
    expected = {
        None: "",
        "": "",
        "<nav>only a menu</nav><script>never closed <p>code": "",
        "plain < text": "plain < text",
        "<P>a&amp;lt;\n <B>b</B>c&#233;&nbsp;d<br>e": "a&lt; bcé d e",
        "<p>a<p title='>'>b<!-- <p>c --></p>": "a\n\nb",
        "<div class=with-sidebar><h1>a</h1><p>b</div><footer>a longer footer</footer>": "a\n\nb",
        "<article class='post tag-social'><p>a</article><div class=social>b</div>": "a",
        "<p>a<script>'</p>'</script>b<span hidden>c</span><br> <br>d<style>e</style>": "ab\n\nd",
        "<p>a<ul><li>b<li>c <a href=x>d</a></ul>e</p>f": "a\n\nb\n\nc d\n\ne\n\nf",
        f"&#{'9' * 5000};": "�",
        f"{'<div>' * 5000}{long_text}": long_text,
    }
    rows = [(None, None, markup) for markup in expected] * 2
    actual = extract_main_text(table(spark, rows, PAGES_SCHEMA))
    assert to_multiset(actual) == to_multiset(
        [(None, None, text) for text in expected.values()] * 2
    )
    assert run_extraction(spark, []) == []


@pytest.mark.parametrize(
    "piece", ["<title>", "<svg>", "<!--", "<a b='", "<a ", "<", "</p>"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_outline("<div>" * 1000 + piece * 100_000)
    assert time.process_time() - start_time < 3


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, markup in queries.read_input(
        spark, sample_dir, "pages"
    ).collect():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_main_text(spark, sample_dir)) == to_multiset(
        expected
    )
