"""Test main text extraction on synthetic sites with known article text."""

import pytest

from adtally.llm.markup import parse
from adtally.llm.page_text import infer_templates, extract_main_text
from adtally.llm.templates import main_text
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
TERMS_TEXT = generate_text(0, 300, "bb")


def render_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def semantic(n, title, body):
    return (
        f"<header><h1>Site</h1></header><nav><a href=/>{generate_text(n, 5)}</a></nav>"
        f"<div class='layout with-sidebar'><article><header><h1>{title}</h1></header>"
        f"{render_paragraphs(body)}<div class=adSlot>{generate_text(n, 9)}</div><form>Join <input></form>"
        f"</article><section id=comments><p>{generate_text(n, 500)}</section></div><footer>{n}</footer>"
    )


def meaningless_names(n, title, body):
    comments = "".join(
        f"<div class=q><b>by</b><p>{generate_text(n + k, 45)}</div>"
        for k in range(n % 6)
    )
    return (
        f"<div class=a>{TERMS_TEXT}</div><div class=b>{generate_text(n, 12, 'cc')}</div>"
        f"<div class='c post-{n}'><h1>{title}</h1>{render_paragraphs(body[:1])}<p>Sign up today.</p>"
        f"<div class=d><h4>Paid for</h4>{generate_text(n, 8, 'cc')}</div>{render_paragraphs(body[1:])}</div>"
        f"<div class=e><h3>Readers say</h3>{comments}</div>"
    )


def bare_boxes(n, title, body):
    body_html = "".join(f"<div>{text}</div>" for text in body)
    return f"<div><h1>{title}</h1></div><div>{TERMS_TEXT}</div><div>{body_html}</div><div>Page {n}</div>"


def layout_table(n, title, body):
    return f"<table><tr><td>{TERMS_TEXT}<td><h2>{title}</h2>{'<br>'.join(body)}<td>{generate_text(n, 9)}</table>"


def generate_site_pages(layout, page_ids):
    for n in page_ids:
        title = generate_text(1000 + n, 6)
        body = [generate_text(100 * n + k, 40) for k in range(1 + n % 4)]
        url = f"https://{layout.__name__}.example/{n}"
        yield n, url, f"<html><body>{layout(n, title, body)}", "\n".join([title, *body])


LAYOUTS = [semantic, meaningless_names, bare_boxes, layout_table]


def test_templates_extract_article_regardless_of_tag_and_class_names(
    spark, as_on_a_cluster
):
    training_pages = [
        page for layout in LAYOUTS for page in generate_site_pages(layout, range(1, 25))
    ]
    held_out_pages = [
        page for layout in LAYOUTS for page in generate_site_pages(layout, [30])
    ]
    templates = infer_templates(
        table(spark, [page[:3] for page in training_pages], PAGE_SCHEMA)
    )
    pages_df = table(
        spark, [page[:3] for page in training_pages + held_out_pages], PAGE_SCHEMA
    )
    result_df = extract_main_text(pages_df, templates)
    assert_same_rows(
        collect_rows(result_df),
        [(n, url, text, True) for n, url, _, text in training_pages + held_out_pages],
    )
    assert [
        main_text(parse(html), {})[0] == text for *_, html, text in held_out_pages
    ].count(True) == 1


def test_handles_edge_case_rows_and_duplicate_articles(spark):
    ((_, url, html, text),) = generate_site_pages(semantic, [3])
    long_body = [generate_text(k, 30) for k in range(3000)]
    shared_footer_pages = [
        (10 + n, "//two.example", [generate_text(n, 20), "All rights reserved."])
        for n in range(2)
    ]
    rows = [
        *[(1, url, html, text)] * 5,
        (None, None, html, text),
        (2, "not a url", None, ""),
        (3, "", "", ""),
        (
            4,
            "HTTP://user@Long.example:80/",
            render_paragraphs(long_body),
            "\n".join(long_body),
        ),
        *(
            (n, page_url, render_paragraphs(body), "\n".join(body))
            for n, page_url, body in shared_footer_pages
        ),
    ]
    result_df = extract_main_text(table(spark, [row[:3] for row in rows], PAGE_SCHEMA))
    assert_same_rows(
        collect_rows(result_df.drop("templated")), [(*row[:2], row[3]) for row in rows]
    )


# Synthetic, intentionally malformed HTML.
@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; &amp", "a &amp; b é😀 <p> &"),
        ("<P>one\n  t<b>w</b>o<br>three<p>four</i></div>", "one two\nthree\nfour"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a < b",
            "a < b",
        ),
        (
            '<p title="a > b">kept<i hidden>gone</i><p hidden>gone<p>cut <a hr',
            "kept\ncut",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e", "a\nb\nc\nd\ne"),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        ("<form><h1>Title</h1><p>All in a form</form>", "Title\nAll in a form"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<ul><li><a href=/>Home</a></ul><p>text<ul><li>see <a href=/>it</a>",
            "text\nsee it",
        ),
        (
            "<div class=entry-header><h1>Title</h1></div><div>Long enough",
            "Title\nLong enough",
        ),
    ],
    ids=range(10),
)
def test_parses_malformed_html_like_a_browser(html, text):
    assert main_text(parse(html), {}) == (text, False)
