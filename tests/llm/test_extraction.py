"""Tests for per-host wrapper induction and exact article extraction. The pages defined here are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import extraction
from footfall.llm.articles import extract_article_text
from footfall.llm.corpus import read_corpus
from footfall.llm.extraction import extract_main_text, infer_wrappers, page_texts
from footfall.llm.wrappers import TemplateNode
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_stored_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted

PAGE_SCHEMA = "url string, html string"


def build_wrapper(*pages: str) -> TemplateNode:
    wrapper, *others = [TemplateNode.of_page(page).sketched() for page in pages]
    for other in others:
        wrapper.absorb(other)
    return TemplateNode.from_json(wrapper.to_json())


def alone(page: str) -> str:
    return extract_article_text(TemplateNode.of_page(page), build_wrapper(page))


def make_unmarked_page(page_id: int) -> tuple[str, str]:
    """Return a page with no semantic hints in its tags or classes, along with its expected article text."""
    title = generate_text(f"title {page_id}", 5)
    paragraphs = [
        generate_text((page_id, index), 30) for index in range(1 + page_id % 4)
    ]
    links = "".join(
        f'<li><a href="/{index}">{generate_text((index, page_id), 8)}</a>'
        for index in range(3 + page_id % 5)
    )
    replies = "".join(
        f"<div class=k><div>{generate_text(index, 1)}</div><p>{generate_text((index, -page_id), 25)}</div>"
        for index in range(page_id % 6)
    )
    body = "".join(
        f"<p>{text}</p><div class=x>{generate_text(page_id % 2, 12)}</div>"
        for text in paragraphs
    )
    page = (
        f"<div class=a><h1>The site's name</h1><ul>{links}</ul></div><div class=b><p>{generate_text('terms', 150)}</div>"
        f'<div class="c item-{page_id}"><h1>{title}</h1><div class=d>{body}</div><div class=e>{replies}</div></div>'
        f"<div class=f>{generate_text('imprint', 20)}</div>"
    )
    return page, "\n".join([title, *paragraphs])


def test_mismatches_become_slots_optional_groups_and_repeated_groups():
    wrapper = build_wrapper(
        "<h1>One</h1><ul><li>a</ul><dl><dt>b<dd>c</dl>",
        "<h1>Two</h1><h2 id=part-7>new</h2><ul><li>d<li>e<li>f</ul><dl><dt>g<dd>h<dt>i<dd>j</dl>",
    )
    assert wrapper.expression() == (
        "<h1>#text</>(<h2.part>#text</>)?<ul>(<li>#text</>)+</><dl>(<dt>#text</><dd>#text</>)+</>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just &lt;text&gt; &amp;amp; 1 < 2 &#x1F600;", "just <text> &amp; 1 < 2 😀"),
        ("<P>a <B>b</B>c\n\t d&nbsp;<br>e<!-- <p>no</p> -->f<p>g", "a bc d\nef\ng"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><p title="a>b">kept<svg/>too',
            "kepttoo",
        ),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        (
            "<div><p>a long notice without a mark</div><article><h1>Hi</h1><p>short</article>",
            "Hi\nshort",
        ),
        ("<p>cut off <a href='x", "cut off"),
        (
            "<div class=has-sidebar><main><p>text</p></main><aside>a much longer aside</aside></div>",
            "text",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>by someone</header><p>one</p>"
            "<div class=adBox>buy</div><form>search</form><ul><li>two<li>three</ul><p hidden>no</p><p>four</p>"
            "<section id=comments><p>a long comment by a reader</p></section></article>",
            "Title\none\ntwo\nthree\nfour",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep nesting"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless number"),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert alone(page) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;!-ax",
                "<p>",
                "</p>",
                "<div ",
                "</div>",
                "<li>",
                "<script>",
                "<!--",
            ]
        )
    )
)
@settings(deadline=None)
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in alone("".join(fragments)).splitlines()
    )


def test_preserves_article_content_shared_across_pages():
    template = "<article><h1>Daily</h1><p>{}<h2>Scores</h2><table><tr><th>Team<td>2</table><p>{}<div>Share this</div>"
    pages = [
        template.format(generate_text(seed, 20), generate_text(-seed, 20))
        for seed in (1, 2, 3)
    ]
    expected = [
        "Daily",
        generate_text(1, 20),
        "Scores",
        "Team",
        "2",
        generate_text(-1, 20),
    ]
    assert (
        extract_article_text(
            TemplateNode.of_page(pages[0]), build_wrapper(*pages)
        ).splitlines()
        == expected
    )


LAYOUTS = {
    "plain blocks": "<div>{menu}</div>{notice}<div><div><h1>{title}</h1>{body}</div><div>{side}</div></div>"
    "<div><h3>Comments</h3>{comments}</div><div><p>{imprint}</p></div>",
    "table": "{notice}<table><tr><td>{menu}<tr><td>{side}<td><h1>{title}</h1>{body}<td>{advert}"
    "<tr><td>{imprint}</table>",
    "all in the article": "<article><h1>{title}</h1><div><p>{advert}</div>{body}<h3>Comments</h3><div>{comments}</div>"
    "</article>{notice}",
    "title in a header": "<div class=site-header><h1>Site</h1>{menu}</div><div class=post-header><h1>{title}</h1></div>"
    "<div class=entry>{body}</div><div id=disqus>{comments}</div>{notice}",
    "sections": "<section>{side}</section><section><h1>{title}</h1>{body}</section><section>{comments}</section>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("pages", [4, 60])
def test_extracts_mixed_block_articles_from_unmarked_layouts(layout, pages):
    def make_page(page_id: int) -> tuple[str, str]:
        rng = random.Random(page_id)
        block_templates = ["<p>{}"] * 5 + [
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
            "<blockquote><p>{}</blockquote>",
            "<pre>{}</pre>",
        ]
        blocks = [
            "<p>{}</p>",
            *rng.choices(block_templates, k=rng.randrange(9)),
            "<p>{}</p>",
        ]
        texts = [
            generate_text(rng.random(), 6 if "h2" in block else rng.randint(15, 60))
            for block in blocks
        ]
        comment_template = "<div><b>{}</b> said:<p>{}</p></div>"
        page = LAYOUTS[layout].format(
            title=generate_text(page_id, 5),
            body="".join(map(str.format, blocks, texts)),
            menu="<a href=/>Home</a> | <a href=/about>About us</a>",
            notice=rng.choice(["", f"<div>{generate_text('cookies', 25)}</div>"]),
            side=f"<h3>More</h3><ul><li><a href=/x>{generate_text(-page_id, 9)}</a></ul><p>{generate_text('about', 30)}</p>",
            advert=generate_text(page_id % 2, 12),
            comments="".join(
                comment_template.format(
                    generate_text(index, 1), generate_text((index, -page_id), 30)
                )
                for index in range(page_id % 5)
            ),
            imprint=generate_text("imprint", 20),
        )
        return page, "\n".join([generate_text(page_id, 5), *texts])

    # Include many duplicates of one page.
    samples = [make_page(page_id) for page_id in [*range(1, pages + 1), *[3] * pages]]
    wrapper = build_wrapper(*[page for page, _ in samples])
    assert [
        extract_article_text(TemplateNode.of_page(page), wrapper) for page, _ in samples
    ] == [text for _, text in samples]


def test_infers_unmarked_boilerplate_per_host(spark, both_plans):
    long_text = generate_text("long", 40_000)
    rows = [
        (f"https://{'Aa'[page_id % 2]}.example/{page_id}", *make_unmarked_page(page_id))
        for page_id in range(40)
    ]
    rows += [rows[0]] * 20 + [
        (None, None, ""),
        ("no host", "<p>x", "x"),
        ("http://b.example", f"<p>{long_text}", long_text),
    ]
    extracted = extract_main_text(
        add_conflicting_columns(
            create_stored_df(spark, [row[:2] for row in rows], PAGE_SCHEMA)
        )
    )
    assert_same_rows(extracted.select("url", "html", "text").collect(), rows)
    assert_conflicting_columns_preserved(extracted)


def test_wrappers_are_independent_of_partitioning_and_apply_to_unseen_pages(spark):
    pages = create_stored_df(
        spark,
        [
            ("http://a.example/", make_unmarked_page(page_id)[0])
            for page_id in range(60)
        ],
        PAGE_SCHEMA,
    )
    wrappers = infer_wrappers(pages)
    assert collect_sorted(wrappers) == collect_sorted(
        infer_wrappers(pages.repartition(5))
    )
    page, text = make_unmarked_page(1001)
    unseen_pages = create_stored_df(
        spark,
        [
            ("http://a.example/new", page),
            ("http://unknown.example/", "<nav>n</nav><p>p"),
        ],
        PAGE_SCHEMA,
    )
    assert {
        row.text for row in extract_main_text(unseen_pages, wrappers).collect()
    } == {text, "p"}


def test_host_without_template_has_bounded_wrapper_and_preserves_text(
    spark, monkeypatch
):
    monkeypatch.setattr(extraction, "WRAPPER_PARTS", 20)
    texts = [generate_text(seed, 6) for seed in range(100)]
    pages = create_stored_df(
        spark,
        [("http://a.example/", f"<div id='{text}'><p>{text}</div>") for text in texts],
        PAGE_SCHEMA,
    )
    wrappers = infer_wrappers(pages)
    assert len(list(TemplateNode.from_json(wrappers.first().wrapper).walk())) <= 20
    assert sorted(
        row.text for row in extract_main_text(pages, wrappers).collect()
    ) == sorted(texts)


def test_template_exceeding_default_node_limit_is_not_pruned(spark):
    boilerplate = "".join(
        f"<div id='{generate_text(index, 6)}'><p>{generate_text(-index, 60 if index == 700 else 3)}</div>"
        for index in range(800)
    )
    texts = [generate_text(f"story {page_id}", 30) for page_id in range(4)]
    pages = create_stored_df(
        spark,
        [
            ("http://a.example/", f"{boilerplate}<div id='story'><p>{text}</div>")
            for text in texts
        ],
        PAGE_SCHEMA,
    )
    wrappers = infer_wrappers(pages)
    wrapper = TemplateNode.from_json(wrappers.first().wrapper)
    assert (
        len(wrapper.walk())
        == len(TemplateNode.of_page(pages.first().html).walk())
        > extraction.WRAPPER_PARTS
    )
    assert sorted(
        row.text for row in extract_main_text(pages, wrappers).collect()
    ) == sorted(texts)


def test_prunes_wrapper_to_node_limit_dropping_shortest_texts_first(spark):
    def make_page(lengths: range) -> str:
        return "".join(
            f"<div id='{generate_text(length, 6)}'><p>{'x' * length}</div>"
            for length in lengths
        )

    pages = create_stored_df(
        spark,
        [("http://a.example/", make_page(range(start, 801, 2))) for start in (1, 2)],
        PAGE_SCHEMA,
    )
    nodes = TemplateNode.from_json(infer_wrappers(pages).first().wrapper).walk()
    assert len(nodes) == extraction.WRAPPER_PARTS
    assert sorted(node.chars for node in nodes if node.chars) == list(range(135, 801))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_stored_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_sample_page_texts_match_article_element_blocks(spark):
    def extract_reference_text(page: str) -> str:
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        return "\n".join(filter(None, blocks))

    data_dir = get_data_dir("sf0.1")
    expected = [
        (*row[:2], extract_reference_text(row.html))
        for row in read_corpus(spark, data_dir, "pages").collect()
    ]
    assert_same_rows(
        page_texts(spark, data_dir).collect(), [(*row, len(row[2])) for row in expected]
    )
