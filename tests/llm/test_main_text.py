"""Tests for main text extraction. All pages, including notices and comments, are synthetic."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.article import CandidateBlocks, find_non_boilerplate_blocks
from tallyhouse.llm.html_blocks import outline_of
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.suffix_array import count_repeat_sources, build_suffix_array
from tallyhouse.sources.tables import create_local_df
from tests.llm.support import random_text, random_sentence, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

COOKIE_NOTICE = "We keep small files on your device to remember what you chose."
SHARE_PROMPT = "If you liked this piece then please tell a friend about it."
HTML_FRAGMENTS = [*"< > / p a b li td article main h1 nav br x ' = !-- &".split(), " "]
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><header>"
        "<h1>{title}</h1></header>{body}<p>{appeal}</p><div class='ad-slot'>{advert}</div>"
        "</article><section id=comments><article>{comment}</article></section></main>"
        "<aside>{notice}</aside>"
    ),
    "named": (
        "<div class='page with-sidebar'><div class=cookieNotice>{notice}</div><div class=post>"
        "<h1>{title}</h1>{body}</div><div class=comments><p>{comment}</div>"
        "<div id=sidebar>{advert}</div></div>"
    ),
    "opaque": (
        "<div class=a>{notice} {notice} {notice}</div><div class=b>{advert}</div><div class=c>"
        "<h1>{title}</h1><div class=d>{body}<p>{appeal}</div></div>"
        "<div class=e><div class=f><p>{comment}</div></div>"
    ),
    "flat": "<p>{notice}<div>{advert}</div><h1>{title}</h1>{body}<p>{appeal}",
    "table": (
        "<table><tr><td><a href=/a>{advert}</a><td class=m><h1>{title}</h1>{body}"
        "<tr><td>{notice}</table>"
    ),
}


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


def alone(html: str) -> list[str]:
    outline = outline_of(html)
    candidates = CandidateBlocks(outline, find_non_boilerplate_blocks(outline))
    return candidates.article(candidates.bodies)


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_array_matches_naive_suffix_sort(tokens):
    suffix_array, lcp = build_suffix_array(np.array(tokens, np.int64))
    suffixes = sorted(tokens[start:] for start in range(len(tokens)))

    assert [tokens[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *suffixes], suffixes, strict=False)
    ]


def test_repeats_are_counted_once_per_source():
    tokens = np.array([1, 2, 3, 7, 8, 9, 7, 8, 9, -1, 5, 1, 2, 3, -2])

    source_counts = count_repeat_sources(
        tokens, np.array([0] * 10 + [1] * 5), min_length=3
    )

    assert source_counts.tolist() == [2, 2, 2, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2, 2, 1]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp; b&nbsp;&#233;\n c<p>d<b>e</b><br>f", ["a & b é c", "de f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p title='a>b'>1 < 2 &lt;p&gt;</p></div><p hidden>x</p>", ["1 < 2 <p>"]),
        ("<div>a<br><br>b</div>", ["a", "b"]),
        ("<p>a<svg/>b<button>c</button><svg><text>d</text></svg>", ["ab"]),
        (
            "<form><article><h1>Title</h1><p>Body</p></article></form>",
            ["Title", "Body"],
        ),
        ("<article><p>Body text</p><article>Reply</article></article>", ["Body text"]),
        (
            "<header><h1>Site name</h1></header><article></article><footer>f</footer>",
            [],
        ),
        (
            f"<nav>{COOKIE_NOTICE}</nav><article class='tag-social'><h1>T</h1><p>B</article>",
            ["T", "B"],
        ),
        (
            f"<div>{COOKIE_NOTICE}</div><div><h1>T</h1><p>{SHARE_PROMPT}</div><div>Imprint</div>",
            ["T", SHARE_PROMPT],
        ),
        ("<p>a</p><script>never closed", ["a"]),
        pytest.param("<div>" * 2_000 + "deep", ["deep"], id="deep nesting"),
        pytest.param(
            f"&#{'9' * 5_000};", ["\N{REPLACEMENT CHARACTER}"], id="endless reference"
        ),
    ],
)
def test_extracts_article_from_single_page(html, expected):
    assert alone(html) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_parses_arbitrary_malformed_html(fragments):
    assert all(alone("".join(fragments)))
    assert all(alone("".join(f"<{fragment}>x" for fragment in fragments)))


def test_extracts_articles_from_each_layout_including_sharded_hosts(spark):
    rng = random.Random(1)
    adverts = [random_sentence(rng) for _ in range(4)]
    quotation = random_text(rng, 2)
    rows, expected = [], []
    for host, layout in LAYOUTS.items():
        for i in range(150 if host == "opaque" else 30):
            title, body = random_sentence(rng), [
                random_text(rng, 3) for _ in range(1 + i % 4)
            ]
            body += [quotation] * (i % 3 == 0)
            html = layout.format(
                title=title,
                body="".join(f"<p>{paragraph}</p>" for paragraph in body),
                advert=adverts[i % 4],
                comment=random_text(rng, 2 if i % 8 else 30),
                notice=COOKIE_NOTICE,
                appeal=SHARE_PROMPT,
            )
            expected.append((len(rows), "\n\n".join([title, *body])))
            rows.append((len(rows), f"https://{host}.example/{i}", html))

    extracted_df = extract_main_text(make_pages_df(spark, rows), shard_pages=50)

    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected


def test_small_shards_use_host_level_repeat_counts(spark):
    rng = random.Random(3)
    adverts = [random_sentence(rng) for _ in range(100)]
    quotation = random_text(rng, 2)
    rows, expected = [], []
    for page_id in range(260):
        title = random_sentence(rng)
        body = [random_text(rng, 3), random_text(rng, 3)]
        if page_id < 200:
            host = "adverts"
            boilerplate = f"<div class=b>{adverts[page_id % 100]}</div>"
        else:
            host = "notices"
            boilerplate = f"<p>{COOKIE_NOTICE}"
            body += [quotation] * (page_id % 4 > 0)
        html = f"<article><h1>{title}</h1><p>{body[0]}{boilerplate}<p>{'<p>'.join(body[1:])}</article>"
        rows.append((page_id, f"https://{host}.example/{page_id}", html))
        expected.append((page_id, "\n\n".join([title, *body]), 1))
    for page_id in range(260, 300):
        rows.append((page_id, *rows[259][1:]))
        expected.append((page_id, *expected[259][1:]))
    rows += [
        (300, "https://notices.example/", None),
        (301, "https://notices.example/", "x"),
    ]

    extracted_df = extract_main_text(make_pages_df(spark, rows), shard_pages=4)

    actual = collect_sorted_rows(extracted_df, "page_id", "text", "n_template_blocks")
    assert actual == [*expected, (300, "", 0), (301, "x", 0)]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_pages": 3}, {"shard_bytes": 300}], ids=str
)
def test_results_are_independent_of_shard_size(spark, sizes):
    rng = random.Random(4)
    adverts = [random_text(rng, 3) for _ in range(20)]
    rows = []
    expected = []

    def add_page(host, html, expected_blocks, num_template_blocks):
        expected.append((len(rows), "\n\n".join(expected_blocks), num_template_blocks))
        rows.append((len(rows), f"https://{host}.example/{len(rows)}", html))

    for i in range(40):
        title = random_sentence(rng)
        body = random_text(rng, 6)
        article = f"<article><h1>{title}</h1><p>{body}"
        notice = f"{COOKIE_NOTICE} {SHARE_PROMPT} {i}"
        # Test a partially repeated notice at the page count threshold and one page below it.
        add_page(
            "enough", article + f"<p>{notice}" * (i < 32), [title, body], int(i < 32)
        )
        retained_notices = [notice] * (i < 31)
        add_page(
            "too-few",
            "<p>".join([article, *retained_notices]),
            [title, body, *retained_notices],
            0,
        )
        add_page(
            "stock", f"{article}<div class=b>{adverts[i % 20]} {i}", [title, body], 1
        )
        # The single long comment can only be distinguished from the article using the host's other pages.
        comment = f"<div class=e><p>{random_text(rng, 1 if i else 300)}</div>"
        add_page(
            "bodies",
            f"<h1>{title}</h1><div class=d><p>{body}</div>{comment}",
            [title, body],
            0,
        )

    extracted_df = extract_main_text(make_pages_df(spark, rows), **sizes)

    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_template_blocks")
        == expected
    )


def test_duplicate_pages_across_shards_are_not_treated_as_boilerplate(spark):
    rng = random.Random(5)
    adverts = [random_text(rng, 2) for _ in range(10)]
    unique_block = random_text(rng, 2)
    articles = [
        (random_sentence(rng), random_text(rng, 4), block)
        for block in [*adverts * 2, unique_block]
    ]
    layout = "<nav>{}</nav><article><h1>{}</h1><p>{}<div class=b>{}</div></article>"
    pages = list(enumerate(articles + articles[-1:] * 9))
    rows = [
        (n, f"https://a.example/{n}", layout.format(n, *blocks)) for n, blocks in pages
    ]

    extracted_df = extract_main_text(make_pages_df(spark, rows), shard_pages=3)

    expected = [(n, "\n\n".join(blocks[: 2 if n < 20 else 3])) for n, blocks in pages]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected


def test_pages_are_parsed_and_shuffled_once(spark):
    extracted_df = extract_main_text(
        make_pages_df(spark, [(1, "https://a.example/", f"<p>{COOKIE_NOTICE}")])
    )
    extracted_df.collect()
    assert (
        get_physical_plan(extracted_df).partition("Initial Plan")[0].count("MapInArrow")
        == 1
    )


def test_handles_edge_case_pages(spark):
    long_text = random_text(random.Random(2), 20_000)
    duplicate_row = (
        4,
        "http://copies.example/",
        f"<nav>Menu</nav><p>{COOKIE_NOTICE}</p>",
    )
    rows = [(1, None, None), (2, "", ""), (3, "nonsense", long_text), (None, None, "x")]
    rows += [duplicate_row] * 6

    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows), "text host shard shards")
    )

    expected = [
        (1, ""),
        (2, ""),
        (3, long_text),
        *[(4, COOKIE_NOTICE)] * 6,
        (None, "x"),
    ]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
