"""Tests that extraction preserves main text and detects boilerplate with or without semantic markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan
from varloom.llm import extraction, run_counts
from varloom.llm.ascending import pack_ascending, unpack_ascending
from varloom.llm.extraction import (
    BoilerplateConfig,
    extract_main_text,
    extract_host_texts,
    build_suffix_array,
)
from varloom.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, url string, html string"


def unmarked_page(number: int, *paragraphs: str) -> str:
    """Build a synthetic page with no semantic markup to distinguish content from boilerplate."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div><div>Home</div><div>About us</div></div><div>{generate_text(9_000 + number % 3, 12)}</div>"
        f"<div>{article_html}<p>Tell your friends about us, and come back again soon.</p></div>"
        f"<div>All rights in this made-up site are reserved by its owners.</div>"
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1), st.integers(1, 9))
def test_suffix_array_sorts_and_ranks_by_prefix(tokens, depth):
    order, ranks = build_suffix_array(np.array(tokens), depth)
    prefixes = [tuple(tokens[i : i + depth]) for i in range(len(tokens))]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        (
            "<p>un<b>bro</b>ken<br>line \n\t two<p>&#233;&#x41;&lt;p&gt;",
            "unbroken line two éA<p>",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><STYLE>p{}</STYLE >a<!-- <p>b -->c',
            "ac",
        ),
        (
            "<p title=\"a > b\" data-x='<p>'>1 < 2 > 0</p><script>never closed",
            "1 < 2 > 0",
        ),
        ("<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>z", "a"),
        (
            "<p class=ad>buy<p>story <span hidden>secret</span><div id='cookie-notice'>c",
            "story",
        ),
        (
            "<p>teaser<article><header><h1>Title</h1></header>a<footer>f</article>",
            "Title a",
        ),
        (
            "<h1>Title</h1><div>by</div><main><article>a</article><div>more</div></main>",
            "Title a",
        ),
        (
            "<article>a</article><section class=comments><article>reply</article></section>",
            "a",
        ),
        (
            "<body class=nav-open><form><main class=has-sidebar>a <a href=x>link</a>",
            "a link",
        ),
        (
            "<div class='has-sidebar shadow'>a b</div><div><a href=/>Home</a></div>",
            "a b",
        ),
        (
            "<article><p><b>bold<p>next</b></i></div> last</article>after",
            "bold next last",
        ),
        (
            "<form><div class=sidebar-layout><h1>Title</h1>a<div class=sidebar>s</div>",
            "Title a",
        ),
        (
            "<h1>T</h1><section><p>a<ul><li>b</ul></section><div>c</div><section><p>d",
            "T a b c d",
        ),
        (
            "<div>ad</div><div class=x><h1>T</h1><p>a b</div><div class=y><p>my long reply",
            "T a b",
        ),
        (f"a&#{'9' * 5_000};", "a\ufffd"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_using_markup(source, text):
    assert extract_host_texts([source], BoilerplateConfig()) == [text]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-=\"' &;a", "<p", "</", "<a>", "<nav>", "<script", "<li>"]
        )
    )
)
def test_handles_malformed_html(fragments):
    (text,) = extract_host_texts(["".join(fragments)], BoilerplateConfig())
    assert text == " ".join(text.split())


def test_detects_large_host_boilerplate_from_repetition_alone(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARE_PAGES", 40)
    articles = [
        (generate_text(10 + i, 40), "Yes.", generate_text(500 + i, 25))
        for i in range(150)
    ]
    urls = "https://big.example/", "http://user@BIG.example:80?page"
    rows = [
        (i, urls[i % 2], unmarked_page(i, *article))
        for i, article in enumerate(articles)
    ]
    actual = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy("page_id").collect()
    )
    assert [row.text for row in actual] == [" ".join(article) for article in articles]


@pytest.mark.parametrize("share_pages", [16, 1_000])
def test_template_counts_span_all_shards_of_a_host(spark, monkeypatch, share_pages):
    notice = generate_text(8_000, 20)

    def make_host_pages(host: str, n_with_notice: int) -> list[tuple[str, str, str]]:
        articles = [
            (generate_text(100 + i, 40), *[notice] * (i < n_with_notice))
            for i in range(80)
        ]
        return [
            (
                host,
                f"<article><p>{'<p>'.join(blocks)}",
                blocks[0] if n_with_notice >= 60 else " ".join(blocks),
            )
            for blocks in articles
        ]

    articles = [generate_text(10 + min(i, 20), 40) for i in range(340)]
    pages = [
        ("copies", unmarked_page(i, article), article)
        for i, article in enumerate(articles)
    ]
    pages += make_host_pages("enough", 60) + make_host_pages("too-few", 59)
    # This host is one page below the threshold; duplicates that differ only in navigation must not count.
    host, source, text = pages[-80]
    pages += [(host, f"<nav>visit {i}</nav>{source}", text) for i in range(100)]
    rows = [
        (i, f"http://{host}.example/", source)
        for i, (host, source, _) in enumerate(pages)
    ]

    monkeypatch.setattr(extraction, "SHARE_PAGES", share_pages)
    actual = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy("page_id").collect()
    )
    assert [row.text for row in actual] == [text for *_, text in pages]


def test_boilerplate_detection_is_scoped_per_host(spark):
    rows = [
        (i, f"http://{i}.example/", unmarked_page(0, generate_text(9 + i, 30)))
        for i in range(6)
    ]
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA))
    assert result_df.where(F.col("text").contains("Tell your friends")).count() == 6


def test_removes_rotating_ads_and_keeps_other_embedded_blocks():
    def make_page(seed: int, embedded: str) -> str:
        return f"<article><p>{generate_text(seed, 40)}<div>{embedded}</div><p>{generate_text(100 + seed, 40)}</article>"

    embedded_blocks = [generate_text(200 + i % 5, 12) for i in range(10)] + [
        generate_text(300, 12)
    ]
    actual = extract_host_texts(
        list(map(make_page, range(11), embedded_blocks)), BoilerplateConfig()
    )
    assert actual[:10] == [
        f"{generate_text(i, 40)} {generate_text(100 + i, 40)}" for i in range(10)
    ]
    assert embedded_blocks[10] in actual[10]


@pytest.mark.parametrize("share_pages", [12, 1_000])
def test_rare_embedded_block_classification_is_independent_of_sharding(
    spark, monkeypatch, share_pages
):
    def make_page(lead: str, embedded: str, body: str) -> str:
        return f"<article><p>{lead}<div>{embedded}</div><p>{body}</article>"

    def make_article(seed: int, embedded: str) -> tuple[str, str, str]:
        return generate_text(seed, 60), embedded, generate_text(1_000 + seed, 60)

    # Each ad appears on two or three pages and ends with a page-specific word.
    with_ads = [
        make_article(i, f"{generate_text(2_000 + i % 25, 20)} offer{i}")
        for i in range(60)
    ]
    # Pairs of distinct articles that share a quoted passage and an ad.
    with_ads += [
        (
            generate_text(5_000 + i, 140),
            generate_text(6_000 + i // 2, 20),
            generate_text(7_000 + i // 2, 60),
        )
        for i in range(16)
    ]
    with_captions = [
        make_article(100 + i, generate_text(3_000 + i, 20)) for i in range(20)
    ]
    with_captions += [
        (apply_random_edits(lead, 1, 1), *rest) for lead, *rest in with_captions[:8]
    ] + with_captions[8:12]
    with_captions += [
        make_article(
            200 + i, f"{generate_text(4_000, 10)} {generate_text(4_001 + i, 10)}"
        )
        for i in range(6)
    ]
    rows = [
        (i, "http://big.example/", make_page(*blocks))
        for i, blocks in enumerate(with_ads + with_captions)
    ]
    other_host_article = make_article(300, with_captions[-7][1])
    rows.append((len(rows), "http://other.example/", make_page(*other_host_article)))

    monkeypatch.setattr(extraction, "SHARE_PAGES", share_pages)
    actual = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy("page_id").collect()
    )
    expected = [
        *(blocks[::2] for blocks in with_ads),
        *with_captions,
        other_host_article,
    ]
    assert [row.text for row in actual] == list(map(" ".join, expected))


def test_sharded_host_matches_single_suffix_array_result(spark, monkeypatch):
    rng = np.random.default_rng(0)

    def make_element() -> str:
        tag = rng.choice(["p", "p", "div", "nav", "h1"])
        seed = int(rng.integers(250))
        return f"<{tag}>{generate_text(seed, 3 + seed % 20)}</{tag}>"

    # The same passage may appear as a paragraph, an embedded block or navigation on different pages.
    sources = [
        "<article>" * (i % 2) + "".join(make_element() for _ in range(i % 7))
        for i in range(120)
    ]
    sources += [f"<nav>{make_element()}</nav>{sources[i % 3 + 4]}" for i in range(30)]
    rows = [(i, "http://big.example/", source) for i, source in enumerate(sources)]
    rows += [(len(rows) + i, "http://blank.example/", None) for i in range(12)]

    monkeypatch.setattr(extraction, "SHARE_PAGES", 5)
    actual = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).orderBy("page_id").collect()
    )
    assert [row.text for row in actual] == extract_host_texts(
        sources, BoilerplateConfig()
    ) + [""] * 12


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_pack_ascending_round_trips(values):
    assert (
        unpack_ascending(pack_ascending(np.array(values, np.uint64))).tolist() == values
    )


def test_token_hashes_match_only_for_equal_tokens():
    tokens = [b"\0" * size for size in range(20)]
    tokens += [
        token[:i] + b"x" + token[i + 1 :] for token in tokens for i in range(len(token))
    ]
    hashes = run_counts._hash_tokens(b" ".join([*tokens, *tokens[::-1], b""])).tolist()
    assert hashes == hashes[::-1] and len(set(hashes)) == len(tokens)


def test_sketches_are_compact_and_have_no_false_negatives(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 390_000, np.uint64)
    shards = [np.sort(hashes[:200_000]), np.sort(hashes[190_000:])]
    host_fields = {"host": "big.example", "crowd": "", "host_bytes": 24 << 20}
    sketches = pa.concat_tables(
        run_counts.build_sketch_rows(host_fields | {"share": i}, run_hashes)
        for i, run_hashes in enumerate(shards)
    )
    assert sketches.num_rows == 12 and sketches.nbytes < 1.5 * 400_000

    shared_cells_df = run_counts.find_shared_cells(spark.createDataFrame(sketches), 2)
    for i, run_hashes in enumerate(shards):
        is_shared = run_counts.unpack_shared_flags(
            shared_cells_df.where(F.col("share") == i).toArrow()
        )
        assert (
            is_shared[np.isin(run_hashes, hashes[190_000:200_000])].all()
            and is_shared.sum() < 11_000
        )


def test_staged_pages_are_not_reshuffled(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARE_PAGES", 4)
    rows = [
        (i, "http://big.example/", unmarked_page(i, generate_text(i, 30)))
        for i in range(12)
    ]
    assert (
        get_executed_plan(extract_main_text(table(spark, rows, PAGES_SCHEMA))).count(
            "Exchange"
        )
        == 1
    )
    assert not [
        entry for entry in spark.catalog.listTables() if "varloom" in entry.name
    ]


def test_keeps_html_tables_repeated_across_articles():
    table_html = "<table><tr><td>year</td><td>count</td></tr><tr><td>1</td><td>2</td></tr></table>"
    pages = [
        f"<article><p>{generate_text(i, 40)}</p>{table_html * (i < 3)}</article>"
        for i in range(9)
    ]
    assert (
        extract_host_texts(pages, BoilerplateConfig())[0]
        == f"{generate_text(0, 40)} year count 1 2"
    )


def test_extracts_short_articles_despite_rotating_ads():
    articles = [generate_text(i, 9) for i in range(12)]
    assert (
        extract_host_texts(
            list(map(unmarked_page, range(12), articles)), BoilerplateConfig()
        )
        == articles
    )


def test_extracts_sample_pages_without_semantic_markup(larger_dir):
    def strip_semantic_markup(source: str) -> str:
        return re.sub(
            "(</?)(?:nav|article|footer)>", r"\1div>", source.replace(' class="ad"', "")
        )

    pages_by_host = defaultdict(list)
    for page in stored(larger_dir, "pages"):
        pages_by_host[page["url"].split("/")[2]].append(page["html"])
    with_markup, without_markup = (
        [
            text
            for pages in pages_by_host.values()
            for text in extract_host_texts(
                list(map(transform, pages)), BoilerplateConfig()
            )
        ]
        for transform in (str, strip_semantic_markup)
    )
    assert (
        np.mean(np.array(with_markup, object) == np.array(without_markup, object))
        > 0.97
    )


def test_preserves_duplicate_articles_and_shared_quotations():
    article = generate_text(10, 80)
    quotation = generate_text(11, 30)
    articles = [(article,)] * 20 + [
        (apply_random_edits(article, seed, 2),) for seed in range(20)
    ]
    articles += [(generate_text(20 + i, 50), quotation) for i in range(3)]
    articles += [(generate_text(30 + i, 50),) for i in range(5)]
    pages = [unmarked_page(i, *article) for i, article in enumerate(articles)]
    assert extract_host_texts(pages, BoilerplateConfig()) == [
        " ".join(article) for article in articles
    ]


def test_returns_text_for_all_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, None, f"<article>{html.escape(text or '')}")
        for text in (*EDGE_CASE_TEXTS, long_text)
    ]
    rows += [(1, "no host", None), (2, "", "<div>" * 20_000 + "deep")] * 2
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "text", "N_CHARS", "host", "share"
    )
    actual = extract_main_text(pages_df).collect()
    expected = [
        " ".join((text or "").split())
        for text in (*EDGE_CASE_TEXTS, long_text, *["", "deep"] * 2)
    ]
    assert sorted(row.text for row in actual) == sorted(expected)
    assert all((row.n_chars, row.host) == (len(row.text), "theirs") for row in actual)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_page_text_matches_article_content(spark, larger_dir):
    def extract_article_text(source: str) -> str:
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in stored(larger_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, larger_dir).collect()
    } == expected
