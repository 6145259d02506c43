"""Main-text extraction from web pages using per-host wrapper induction.

Each page is parsed once into a materialized table of its blocks and outline. A host's distinct outlines are aligned
into a wrapper, and aggregating its pages by wrapper slot identifies the constant and variable slots. This yields a
compact rule per outline, which is applied with built-in expressions. No step collects all of a host's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import ColumnLike
from stayrank.llm.articles import (
    DROPPED,
    KEPT_UNLESS_CONSTANT,
    KEPT_WITH_LABEL,
    assign_roles,
)
from stayrank.llm.dom import PAGE_SCHEMA, parse
from stayrank.llm.words import sanitize_text
from stayrank.llm.wrappers import (
    LAYOUT,
    align_layouts,
    broadcast_if_light,
    map_rows,
    add_slot_stats,
)
from stayrank.sources.scratch import materialize, replace_materialized


def extract_main_text(pages: DataFrame, keep_html: bool = True) -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line, using its ``url`` and full ``html``.

    The other columns are materialized with the parsed pages, so disable ``keep_html`` unless the markup is needed.

    Null or empty HTML and pages without an article produce an empty string. Pages are parsed in full regardless of
    length or depth. A page with no host, or the only page on its host, is evaluated on its own DOM tree. Two distinct
    articles are enough to detect a template. Duplicate pages are preserved, and copies or revisions of an article do
    not make it boilerplate. Ties between subtrees go to the first. An existing ``text`` column is replaced, and empty
    input produces empty output.
    """
    passthrough = pages.drop("text") if keep_html else pages.drop("text", "html")
    html = sanitize_text("html")
    # Hostnames never contain a slash, so the fallback key is shared only by pages with identical HTML and no host.
    host = F.coalesce(
        F.nullif(extract_host("url"), F.lit("")), F.concat(F.lit("/"), F.sha1(html))
    )
    row = F.struct(*(pages[pages.columns.index(name)] for name in passthrough.columns))
    parsed = pages.select(
        row.alias("row"),
        host.alias("host"),
        map_rows(parse, PAGE_SCHEMA, html).alias("page"),
    )
    parsed = materialize(parsed.select("row", "host", "page.*"))

    layouts = align_layouts(parsed)
    rule = map_rows(
        assign_roles, "roles array<tinyint>, constants array<long>", "slots"
    ).alias("rule")
    rules = replace_materialized(
        layouts,
        add_slot_stats(layouts, parsed).select(*LAYOUT, rule).select(*LAYOUT, "rule.*"),
    )
    pages_with_rules = parsed.join(
        broadcast_if_light(rules, F.size("roles") + F.size("constants")), LAYOUT
    )
    return pages_with_rules.select(
        "row.*",
        F.array_join(F.filter("blocks", _is_content)["text"], "\n").alias("text"),
    )


def extract_host(url: ColumnLike) -> Column:
    """Return the URL's lowercase host without credentials or port, or an empty string if it has no host."""
    return F.lower(
        F.regexp_extract(
            url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )


def _is_content(block: Column, number: Column) -> Column:
    """Return whether a block is article content.

    A constant paragraph is boilerplate unless it introduces a structure, such as "You will need:" before a list.
    """
    role, next_role = (
        F.get("roles", item["slot"]) for item in (block, F.get("blocks", number + 1))
    )
    is_constant = (role == KEPT_UNLESS_CONSTANT) & F.array_contains(
        "constants", F.xxhash64(block["text"])
    )
    return (role != DROPPED) & (~is_constant | next_role.eqNullSafe(KEPT_WITH_LABEL))
