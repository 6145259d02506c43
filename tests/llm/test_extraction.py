"""Tests for wrapper induction. All pages are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayrank.llm import extraction, jobs, trees, wrappers
from stayrank.llm.articles import assign_roles
from stayrank.llm.dom import parse
from stayrank.llm.trees import Matcher, Slot
from tests.helpers import count_shuffles
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    collect_by_id,
    generate_text,
    table,
    uses_python,
)
from tests.llm.sites import (
    NAMED_SITES,
    SITES,
    generated_class_names,
    headline_in_its_own_box,
    long_comments,
    long_teasers,
    recipes,
    rich_article,
    text_named_like_furniture,
    topic_in_the_class_of_one_article,
)

PAGES = "page_id long, url string, html string"

LEGAL = generate_text("legal", 150)

HOST_SIZES_AND_DEPTHS = [
    (2, 0),
    (3, 0),
    (4, 0),
    (12, 0),
    (40, 0),
    (3, 90),
    (3, 100),
    (3, 2_000),
]

BLOCKS = {tag: f"<{tag}>{{}}</{tag}>" for tag in ("h2", "p", "figure")} | {
    "ul": "<ul><li>{}</li></ul>"
}

TAGS = "article div section main h1 h2 p ul li table td form header".split()
ELEMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<div class=ad>",
    "<p id=share>",
    "<a href>",
]
ELEMENTS += [""] * 12

TREES = st.recursive(
    st.builds(Slot, st.sampled_from("ab")),
    lambda subtrees: st.builds(
        Slot, st.sampled_from("ab"), st.lists(subtrees, max_size=6), st.integers(1, 50)
    ),
)


def unlabelled_page(seed):
    """Return the HTML and expected text of a page with no semantic markup and more boilerplate than content."""
    blocks = [generate_text(f"{seed}/{part}", 12) for part in range(1 + seed % 4)]
    links = "".join(
        f"<div><a href='/{link}'>{generate_text(seed + link / 10, 4)}</a></div>"
        for link in range(5)
    )
    article = "".join(f"<p>{block}</p>" for block in blocks)
    page = f"<div class=a>{links}</div><div class=b>{article}<p>Tell a friend.</div><div class=c><p>{LEGAL}</div>"
    return page, "\n".join(blocks)


def page_of_blocks(seed, tags):
    """Return the HTML and expected text of an article of the given ``BLOCKS``, followed by fixed boilerplate."""
    blocks = [generate_text(f"{seed}/{part}", 12) for part in range(len(tags) + 1)]
    article = "".join(["<h1>{}</h1>", *(BLOCKS[tag] for tag in tags)]).format(*blocks)
    return (
        f"<div class=m>{article}<div class=x>Join our club.</div><p>Tell a friend.</p></div>",
        "\n".join(blocks),
    )


def align(source, target):
    return Matcher(target).align(source)


def extract_single_page(markup):
    """Extract the main text of a page using only its own features, without host-level statistics."""
    page = parse(markup)
    defaults = {
        "pages": 1,
        "fillings": 1,
        "variety": 1.0,
        "constants": None,
        "constant_chars": 0,
    }
    fields = (
        "index",
        "depth",
        "label",
        "mark",
        "nodes",
        "chars",
        "link_chars",
        "sentences",
        "marked",
    )
    slots = enumerate(zip(page["outline"], page["measures"], strict=True))
    rows = [
        (index, *outline, *features[:-1], int(outline[-1] > 0))
        for index, (outline, features) in slots
    ]
    roles = assign_roles(
        [dict(zip(fields, row, strict=True)) | defaults for row in rows]
    )["roles"]
    return "\n".join(text for text, slot, _ in page["blocks"] if roles[slot])


def extract(spark, rows):
    return dict(
        extraction.extract_main_text(table(spark, rows, PAGES))
        .select("page_id", "text")
        .collect()
    )


def find_mismatched_pages(spark, pages):
    """Run extraction on (markup, expected text) pairs under one host and return the indices that do not match."""
    actual = extract(
        spark,
        [(id_, "http://one.example/", markup) for id_, (markup, _) in enumerate(pages)],
    )
    return [id_ for id_, (_, text) in enumerate(pages) if actual[id_] != text]


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(jobs.extract_pages(spark, sample_dir), "page_id")
    pages = jobs.read(spark, sample_dir, "pages").collect()
    assert len(actual) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("</?b>", "", block)).split()
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        assert (actual[page.page_id].text, actual[page.page_id].n_chars) == (
            text,
            len(text),
        )


@pytest.mark.parametrize("broadcast_bytes", [0, wrappers.MAX_BROADCAST_BYTES])
def test_template_is_learned_only_from_pages_of_same_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(wrappers, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (seed, f"https://News.example:443/{seed}", unlabelled_page(seed)[0])
        for seed in range(12)
    ]
    actual = extract(
        spark, [*rows, (99, "https://lonely.example/", unlabelled_page(0)[0])]
    )
    assert actual == {seed: unlabelled_page(seed)[1] for seed in range(12)} | {
        99: LEGAL
    }


@pytest.fixture(scope="module")
def site_texts(spark):
    rows = [
        (seed, f"http://{site.__name__}/{seed}", site(seed)[0])
        for site in SITES
        for seed in range(20)
    ]
    return dict(
        extraction.extract_main_text(table(spark, rows, PAGES))
        .select("url", "text")
        .collect()
    )


@pytest.mark.parametrize("site", SITES)
def test_removes_unlabelled_boilerplate_around_and_inside_article(site_texts, site):
    for seed in range(20):
        assert site_texts[f"http://{site.__name__}/{seed}"].split("\n") == site(seed)[1]


@pytest.fixture(scope="module")
def named_site_texts(spark):
    hosts = product(NAMED_SITES, HOST_SIZES_AND_DEPTHS)
    rows = [
        (
            seed,
            f"http://{site.__name__}-{size}-{depth}/{seed}",
            "<div>" * depth + site(seed)[0],
        )
        for site, (size, depth) in hosts
        for seed in range(size)
    ]
    return dict(
        extraction.extract_main_text(table(spark, rows, PAGES))
        .select("url", "text")
        .collect()
    )


@pytest.mark.parametrize("site", NAMED_SITES)
def test_page_statistics_override_name_hints_at_any_host_size_and_depth(
    named_site_texts, site
):
    for size, depth in HOST_SIZES_AND_DEPTHS:
        actual = [
            named_site_texts[f"http://{site.__name__}-{size}-{depth}/{seed}"]
            for seed in range(size)
        ]
        assert [text.split("\n") for text in actual] == [
            site(seed)[1] for seed in range(size)
        ], (size, depth)


def test_generated_class_names_do_not_increase_wrapper_size_or_per_page_cost(
    spark, monkeypatch
):
    monkeypatch.setattr(wrappers, "SLOTS_PER_BUNDLE", 500)
    monkeypatch.setattr(wrappers, "FAN_IN", 4)
    sizes = (200, 400)
    captured = []
    bundles_fn = wrappers._bundles
    monkeypatch.setattr(
        wrappers,
        "_bundles",
        lambda pages: captured.extend((df := bundles_fn(pages)).collect()) or df,
    )
    pages = {
        size * 10 + seed: (size, *generated_class_names(seed))
        for size in sizes
        for seed in range(size)
    }
    actual = extract(
        spark,
        [(id_, f"http://{size}/", markup) for id_, (size, markup, _) in pages.items()],
    )
    assert actual == {id_: "\n".join(blocks) for id_, (_, _, blocks) in pages.items()}

    def count_slots_and_steps(size):
        bundles = [row.asDict(True) for row in captured if row.host == str(size)]
        matchers = []
        monkeypatch.setattr(
            trees,
            "Matcher",
            lambda target: matchers.append(Matcher(target)) or matchers[-1],
        )
        wrapper = wrappers.merge_layouts(
            [layout for row in bundles for layout in row["layouts"]],
            bundles[0]["labels"],
        )
        assert len(bundles) > 4 and len(matchers) == size - 1
        return len(wrapper), sum(matcher.steps for matcher in matchers)

    (small_host_slots, small_host_steps), (large_host_slots, large_host_steps) = map(
        count_slots_and_steps, sizes
    )
    assert (
        small_host_slots == large_host_slots
        and large_host_steps < 2.1 * small_host_steps
    )


@pytest.mark.parametrize(
    "site",
    [
        headline_in_its_own_box,
        long_comments,
        long_teasers,
        rich_article,
        recipes,
        text_named_like_furniture,
        topic_in_the_class_of_one_article,
    ],
)
def test_single_page_extraction_locates_article_by_headline(site):
    page, blocks = site(1)
    assert extract_single_page(page).split("\n") == blocks


def test_heavily_duplicated_page_does_not_affect_host_extraction(spark):
    seeds = [*range(10), *[3] * 200]
    rows = [
        (id_, "http://hot.example/", headline_in_its_own_box(seed)[0])
        for id_, seed in enumerate(seeds)
    ]
    assert extract(spark, rows) == dict(
        enumerate("\n".join(headline_in_its_own_box(seed)[1]) for seed in seeds)
    )


@pytest.mark.parametrize(
    ("block", "copied"),
    [("<ul><li>{}</li></ul>", [100]), ("<div class=c><pre>{}</pre></div>", [100, 101])],
    ids=["one article with a list", "two articles with a box"],
)
def test_heavily_duplicated_articles_keep_article_specific_blocks(spark, block, copied):
    def build_page(id_, seed):
        """Build a page with a unique teaser, so that no two pages are exact duplicates."""
        texts = [
            generate_text(f"headline {seed}", 6),
            generate_text(f"story {seed}", 80),
        ]
        texts += [generate_text(f"block {seed}", 8)] * (seed in copied)
        article = (
            "<h1>{}</h1><p>{}</p><p>Tell a friend.</p>" + block * (seed in copied)
        ).format(*texts)
        return (
            f"<div class=m>{article}<div class=e><a href=/>{generate_text(id_, 5)}</a></div></div>",
            "\n".join(texts),
        )

    seeds = [*range(100), *copied * (200 // len(copied))]
    assert (
        find_mismatched_pages(
            spark, [build_page(id_, seed) for id_, seed in enumerate(seeds)]
        )
        == []
    )


def test_pages_are_sent_to_python_once_and_text_is_not_shuffled(spark, written):
    result = extraction.extract_main_text(
        table(spark, [(1, "http://a.example/", "<p>Story</p>")], PAGES)
    )
    udf_calls = re.findall(r"ArrowEvalPython .*", "".join(written))
    assert [bool(re.search(r"\b(html|blocks)#", call)) for call in udf_calls] == [
        True,
        False,
        False,
        False,
    ]
    assert count_shuffles(result) == 0 and not uses_python(result)


def test_duplicated_article_is_not_classified_as_boilerplate(spark):
    page = "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>The only story.</p></article>"
    actual = extract(
        spark, [(id_, f"http://copies.example/{id_}", page) for id_ in range(30)]
    )
    assert actual == dict.fromkeys(range(30), "Title\nThe only story.")


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>Fish &amp; chips&#33; &#x41;&eacute; &amp;lt;</p>",
            "Fish & chips! Aé &lt;",
        ),
        (
            "<p> one\n\t<b>tw</b>o </p><p></p><ul><li>three<li>four</ul>",
            "one two\nthree\nfour",
        ),
        (
            "<script>var end = '</p>';</script><style>p {}</style><p>kept<!-- <p>not --></p>",
            "kept",
        ),
        ("<p title='a > b'>1 < 2</p>", "1 < 2"),
        (
            "<article><p>Story</p><div class='reader-comments'><p>First! And much longer.</p></div></article>",
            "Story",
        ),
        (
            "<header>Site</header><main><p>Story</p><form>Join</form><p hidden>No</main><aside>More</aside>",
            "Story",
        ),
        (
            "<form><h1>Title</h1><p>A form around the whole page.</p></form>",
            "Title\nA form around the whole page.",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("plain text", "plain text"),
        ("<nav>Only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_heuristics(markup, text):
    assert extract_single_page(markup) == text


@pytest.mark.parametrize("depth", [100, 5_000])
@pytest.mark.parametrize(
    "markup",
    [
        "{down}<p>One</p><nav>Menu</nav><aside>More</aside><form>Join</form><div class=comments>First!</div><p>Two",
        "{down}<p>One</p><nav>{down}Menu</nav><p>Two",
        "{down}<form><h1>One</h1><nav>Menu</nav><p>Two</p></form>",
        "<div><article>{down}<p>One</p>{up}<p>Two</p></article></div>",
    ],
    ids=["furniture", "deep furniture", "form around the page", "end tags"],
)
def test_handles_boilerplate_and_end_tags_at_any_depth(markup, depth):
    assert (
        extract_single_page(markup.format(down="<div>" * depth, up="</div>" * depth))
        == "One\nTwo"
    )


def test_detects_template_in_deeply_nested_pages(spark):
    pages = [page_of_blocks(seed, ["p", "ul"] * (1 + seed % 3)) for seed in range(12)]
    assert (
        find_mismatched_pages(
            spark, [("<div>" * 300 + markup, text) for markup, text in pages]
        )
        == []
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "div",
                "li",
                "a href=",
                "<!--",
                "&#",
                "script",
                *'"9 é',
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_single_page("".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


@given(st.lists(st.sampled_from(ELEMENTS), max_size=40))
def test_arbitrary_nesting_yields_subset_of_blocks_in_document_order(tags):
    text = extract_single_page(
        "".join(tag or f"{index} " for index, tag in enumerate(tags))
    )
    assert [*map(int, text.split())] == sorted({*map(int, text.split())})


def test_tree_matching_preserves_parents_and_sibling_order():
    def build_tree(label, *children):
        return Slot(
            label,
            [child if isinstance(child, Slot) else Slot(child) for child in children],
        )

    source = build_tree(
        "root", build_tree("a", "x"), build_tree("b", "x", "y", "z"), "c"
    )
    target = build_tree(
        "root", build_tree("b", "x", "z"), build_tree("a", "x"), "c", "y"
    )
    assert sorted(slot.label for slot, _ in align(source, target)) == [
        "b",
        "c",
        "root",
        "x",
        "z",
    ]


@given(TREES, TREES)
def test_tree_matching_maximizes_matched_pairs(source, target):
    def count_max_pairs(source, target):
        best = Counter()
        for (row, child), (column, candidate) in product(
            enumerate(source.children), enumerate(target.children)
        ):
            match_score = best[row - 1, column - 1] + count_max_pairs(child, candidate)
            best[row, column] = max(
                best[row - 1, column], best[row, column - 1], match_score
            )
        return 1 + max(best.values(), default=0) if source.label == target.label else 0

    assert len(align(source, target)) == count_max_pairs(source, target)


def test_fully_aligns_wide_trees_without_common_prefix_or_suffix():
    source, target = (
        Slot("root", [Slot(label) for label in labels * 150])
        for labels in ("abcd", "bcda")
    )
    assert len(align(source, target)) == 600


def test_very_long_page_does_not_affect_other_pages_of_host(spark):
    pages = [
        page_of_blocks(seed, random.Random(seed).choices(list(BLOCKS), k=30))
        for seed in range(20)
    ]
    assert find_mismatched_pages(spark, pages) == []
    assert (
        find_mismatched_pages(spark, [*pages, page_of_blocks(20, list(BLOCKS) * 250)])
        == []
    )


def test_removes_boilerplate_after_very_long_articles(spark):
    assert (
        find_mismatched_pages(
            spark,
            [page_of_blocks(seed, list(BLOCKS) * (250 + seed)) for seed in range(5)],
        )
        == []
    )


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "".join(
        f"<p>{line}</p>" for line in VERY_LONG_TEXT.split("\n")
    )
    rows = [
        (1, None, "<p>No address</p>"),
        (2, "http://a.example", None),
        (3, "not a url", ""),
        (None, None, None),
    ]
    rows += [(4, "http://a.example/long", long_page)] * 2
    pages = table(spark, rows, PAGES).withColumns(
        dict.fromkeys(["text", "host", "wrapper", "page"], F.lit("extra"))
    )
    result = extraction.extract_main_text(pages)
    expected = [
        (1, "No address"),
        (2, ""),
        (3, ""),
        (4, VERY_LONG_TEXT),
        (4, VERY_LONG_TEXT),
        (None, ""),
    ]
    assert [
        (row.page_id, row.text)
        for row in result.sort(F.asc_nulls_last("page_id")).collect()
    ] == expected
    assert sorted(result.columns) == sorted(pages.columns)
    assert extract(spark, []) == {}


def test_hidden_inline_element_drops_only_its_own_text():
    markup = "<p>a <span hidden>x<span>x</span><b>x</b></span>b <img hidden>c<p>d <i style='display: none'>x<p>e"
    assert [text for text, *_ in parse(markup)["blocks"]] == ["a b c", "d", "e"]
