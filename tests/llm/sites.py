"""Synthetic sites with misleading or missing semantic markup. Each maps a page number to its HTML and expected main text."""

import random
import re

from tests.llm.corpus import generate_text


def _make_story(number):
    """Return a headline and one to five paragraphs, both as plain text and as HTML."""
    paragraphs = [
        generate_text(f"story {number}/{index}", 25) for index in range(1 + number % 5)
    ]
    return (
        generate_text(f"headline {number}", 6),
        paragraphs,
        _format_each("<p>{}</p>", paragraphs),
    )


def _format_each(template, texts):
    return "".join(map(template.format, texts))


def _generate_texts(seed_prefix, number, count, n_words):
    return [
        generate_text(f"{seed_prefix} {number}/{index}", n_words)
        for index in range(count)
    ]


def _make_comments(
    number, template="<div class=k><div class=w>{}</div><p>{}</p></div>"
):
    """Return HTML for up to twelve comments, which together are usually longer than the article."""
    count = random.Random(number).randrange(13)
    return "".join(
        map(
            template.format,
            _generate_texts("reader", number, count, 2),
            _generate_texts("comment", number, count, 30),
        )
    )


def _wrap_in_boilerplate(content):
    menu = _format_each("<a href=/>{}</a> ", _generate_texts("menu", 0, 6, 1))
    return f"<body><div class=t>{menu}</div>{content}<div class=z><p>{generate_text('terms', 120)}</p></div></body>"


def long_comments(number):
    headline, paragraphs, body = _make_story(number)
    page = f"<div class=m><h1>{headline}</h1>{body}</div><div class=r><h3>Your views</h3>{_make_comments(number)}</div>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def comments_in_a_list(number):
    headline, paragraphs, body = _make_story(number)
    comments = _make_comments(number, "<li><b>{}</b><p>{}</p></li>")
    page = f"<div class=m><h1>{headline}</h1>{body}</div><div class=r><ol>{comments}</ol></div>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def comments_inside_the_article(number):
    headline, paragraphs, body = _make_story(number)
    page = f"<article><h1>{headline}</h1>{body}<div class=r><h3>Your views</h3>{_make_comments(number)}</div></article>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def comments_as_articles(number):
    headline, paragraphs, body = _make_story(number)
    comments = _make_comments(number, "<article><b>{}</b><p>{}</p></article>")
    page = f"<article><h1>{headline}</h1>{body}<section>{comments}</section></article>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def long_teasers(number):
    headline, paragraphs, body = _make_story(number)
    teasers = _format_each(
        "<div class=e><h4><a href=/>Read on</a></h4><p>{}</p></div>",
        _generate_texts("teaser", number, 8, 20),
    )
    page = f"<div class=s>{teasers}</div><div class=m><h2>{headline}</h2>{body}</div>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def headline_in_its_own_box(number):
    headline, paragraphs, body = _make_story(number)
    page = f"<div class=m><div class=h><h1>{headline}</h1></div><div class=o><div class=b>{body}</div></div></div>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def site_name_as_first_heading(number):
    headline, paragraphs, body = _make_story(number)
    page = f"<div class=n><h1>Daily Example</h1></div><div class=m><h2>{headline}</h2><div class=b>{body}</div></div>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def paragraphs_as_boxes(number):
    headline, paragraphs, _ = _make_story(number)
    body = _format_each("<div>{}</div>", paragraphs)
    return _wrap_in_boilerplate(f"<div class=m><h1>{headline}</h1>{body}</div>"), [
        headline,
        *paragraphs,
    ]


def advert_between_paragraphs(number):
    headline, paragraphs, _ = _make_story(number)
    advert = f"<div class=x><h5>From our partners</h5><p>{generate_text(f'offer {number}', 12)}</p></div>"
    body = (
        _format_each("<p>{}</p>", paragraphs[:1])
        + advert
        + _format_each("<p>{}</p>", paragraphs[1:])
    )
    return _wrap_in_boilerplate(f"<div class=m><h1>{headline}</h1>{body}</div>"), [
        headline,
        *paragraphs,
    ]


def rotating_notices(number):
    headline, paragraphs, body = _make_story(number)
    notice = f"<div class=x>{generate_text(f'notice {number % 3}', 15)}</div>"
    return _wrap_in_boilerplate(
        f"<div class=m><h1>{headline}</h1>{notice}{body}</div>"
    ), [headline, *paragraphs]


def laid_out_in_a_table(number):
    headline, paragraphs, _ = _make_story(number)
    links = _format_each("<a href=/>{}</a><br>", _generate_texts("link", number, 20, 5))
    page = f"<table><tr><td>{links}<td><h1>{headline}</h1>{'<br><br>'.join(paragraphs)}<td>{generate_text('side', 40)}</table>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def rich_article(number):
    """Build an article whose main content includes a section, a list, a blockquote, a table and code."""
    headline, paragraphs, body = _make_story(number)
    extra_texts = _generate_texts("part", number, 9, 8)
    template = "<section><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul></section><blockquote><p>{}</p></blockquote>"
    template += (
        "<table><tr><td>{}<td>{}</table><div class=c><pre>{}</pre></div><p>{}</p>"
    )
    return _wrap_in_boilerplate(
        f"<div class=m><h1>{headline}</h1>{body}{template.format(*extra_texts)}</div>"
    ), [headline, *paragraphs, *extra_texts]


def versions_of_one_story(number):
    """Build a near-duplicate page: only the headline and last paragraph vary with the page number."""
    headline = _make_story(number)[0]
    paragraphs = [*_make_story(4)[1], generate_text(f"update {number}", 10)]
    return _wrap_in_boilerplate(
        f"<div class=m><h1>{headline}</h1>{_format_each('<p>{}</p>', paragraphs)}</div>"
    ), [headline, *paragraphs]


SITES = [
    long_comments,
    comments_in_a_list,
    comments_inside_the_article,
    comments_as_articles,
    long_teasers,
    headline_in_its_own_box,
    site_name_as_first_heading,
    paragraphs_as_boxes,
    advert_between_paragraphs,
    rotating_notices,
    laid_out_in_a_table,
    rich_article,
    versions_of_one_story,
]


def _make_article_page(number, extra_html, attributes="", headline_tag="h1"):
    """Build a page whose article ends with ``extra_html``, filling each ``{}`` with distinct generated text."""
    (headline, paragraphs, body), texts = _make_story(number), _generate_texts(
        "more", number, extra_html.count("{}"), 8
    )
    article = f"<article {attributes}><{headline_tag}>{headline}</{headline_tag}>{body}{extra_html.format(*texts)}</article>"
    ticker = f"<div class=k>{generate_text(f'ticker {number}', 9)}</div>"
    return _wrap_in_boilerplate(ticker + article), [
        headline,
        *paragraphs,
        *filter(None, re.split("<.*?>", extra_html.format(*texts))),
    ]


def recipes(number):
    return _make_article_page(
        number,
        "<h2>Ingredients</h2><ul><li>{}<li>Salt</ul><h2>Method</h2><p>{}</p><p>{}</p>",
    )


def recipes_in_boxes(number):
    return _make_article_page(
        number,
        "<div class=i><h2>Ingredients</h2><ul><li>{}</ul></div><div class=j><h2>Method</h2><p>{}",
    )


def labelled_structures(number):
    return _make_article_page(
        number,
        "<p>You will need:</p><ol><li>{}</ol><table><tr><th>Name<th>Price<tr><td>{}<td>{}</table>",
    )


def topic_in_the_class_of_one_article(number):
    return _make_article_page(
        number,
        "",
        f'class="post category-{"social-media" if number == 1 else "travel"}"',
        "h2",
    )


def furniture_in_the_class_of_every_article(number):
    return _make_article_page(number, "", 'class="post category-social-media"', "h2")


def section_named_like_furniture(number):
    return _make_article_page(
        number, '<section id="discussion"><h2>Discussion</h2><p>{}</p></section>'
    )


def text_named_like_furniture(number):
    extra_html = (
        '<h2 id="related-work">Related work</h2><p title="the hidden cost">{}</p>'
    )
    return _make_article_page(
        number, extra_html + '<table class="market-share"><tr><td>{}<td>{}</table>'
    )


def one_page_with_such_names(number):
    return (
        text_named_like_furniture(number)
        if number == 1
        else _make_article_page(number, "")
    )


def named_furniture_inside_the_article(number):
    headline, paragraphs, body = _make_story(number)
    boilerplate = '<div class="ad-slot">{}</div><div class="sidebar"><p>{}</div><section id="comments"><p>{}</section>'
    boilerplate = (
        boilerplate.format(*_generate_texts("box", number, 3, 90))
        + '<div class="share-this">Pass it on</div>'
    )
    page = f"<article><h1>{headline}</h1>{body}{boilerplate}<h3>About us</h3><p>We write.</article>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


def lead_before_the_body(number):
    (headline, paragraphs, body), lead = _make_story(number), generate_text(
        f"lead {number}", 12
    )
    page = f'<main><h1>{headline}</h1><div class=x>Print</div><div class="lead">{lead}</div><div class="body">{body}'
    return _wrap_in_boilerplate(f"{page}</main>"), [headline, lead, *paragraphs]


def parts_after_the_body(number):
    (headline, paragraphs, body), extra_texts = _make_story(number), _generate_texts(
        "more", number, 3, 12
    )
    template = "<div class=c><div>{}</div></div><figure>{}</figure><div class=c><div><p>{}</div></div><div class=e><p>{}"
    return _wrap_in_boilerplate(
        f"<main><h1>{headline}</h1>{template.format(body, *extra_texts)}</main>"
    ), [headline, *paragraphs, *extra_texts]


def headline_in_the_site_header(number):
    headline, paragraphs, body = _make_story(number)
    return _wrap_in_boilerplate(
        f"<header><h1>{headline}</h1></header><div class=b>{body}</div>"
    ), [headline, *paragraphs]


def story_inside_a_form_and_a_widget(number):
    headline, paragraphs, body = _make_story(number)
    page = f"<form><h2>Our blog</h2><div class=widget><h3>{headline}</h3><div class=b>{body}</div></div></form>"
    return page, [headline, *paragraphs]


def longer_text_beside_the_article(number):
    page, blocks = _make_article_page(number, "", headline_tag="h2")
    return (
        f"{page}<div class=s><p>{generate_text(f'side {number}', 300)}</p></div>",
        blocks,
    )


def a_slot_that_is_mostly_template(number):
    """Build an article with a boilerplate closing line after its list; every fifth page also has content there."""
    page, blocks = _make_article_page(
        number,
        "<ul><li>{}</ul>" + "<p>{}</p>" * (number % 5 == 1) + "<p>Tell a friend.</p>",
    )
    return page, blocks[:-1]


def generated_class_names(number):
    (headline, paragraphs, body), (outer_class, inner_class) = _make_story(
        number
    ), _generate_texts("class", number, 2, 3)
    template = "<div class={}><h1>{}</h1>{}<div class={}>Join our club.</div></div>"
    return _wrap_in_boilerplate(
        template.format(
            outer_class.replace(" ", ""), headline, body, inner_class.replace(" ", "")
        )
    ), [headline, *paragraphs]


def _make_page_with_sidebar(number, template):
    headline, paragraphs, body = _make_story(number)
    sidebar = f"<div class=s><p>{generate_text(f'side {number}', 15)}</p></div>"
    return _wrap_in_boilerplate(template.format(headline, body) + sidebar), [
        headline,
        *paragraphs,
    ]


def adverts_as_the_topic_of_every_article(number):
    return _make_article_page(number, "", 'class="post category-advertising"', "h2")


def states_in_the_classes_of_the_story(number):
    template = '<div class="post has-comments"><h1>{}</h1><div class="text with-ads ad-free">{}</div></div>'
    return _make_page_with_sidebar(number, template)


def sponsored_stories(number):
    return _make_page_with_sidebar(
        number, '<article class="post sponsored"><h1>{}</h1>{}</article>'
    )


def headline_in_a_named_header(number):
    template = '<div class=post><div class="post-header"><h2>{}</h2></div><div class=text>{}</div></div>'
    return _make_page_with_sidebar(number, template)


def anchors_that_spell_their_headings(number):
    extra_html = '<section id="sponsor-deals"><h2>Sponsor deals</h2><p>{}</p></section>'
    return _make_article_page(
        number,
        extra_html
        + '<div class="part" id="ad-hoc-networks"><h2>Ad hoc networks</h2><p>{}</p></div>',
    )


def boxes_that_spell_their_headings(number):
    extra_html = (
        '<section id="reader-comments"><h2>Reader comments</h2><p>{}</p></section>'
    )
    page, blocks = _make_article_page(
        number,
        extra_html
        + '<section id="sponsored-content"><h2>Sponsored content</h2>{}</section>',
    )
    return page, blocks[:-4]


def quotations_named_like_comments(number):
    return _make_article_page(
        number,
        '<pre class="code-comment">{}</pre><blockquote class="expert-comment">{}</blockquote>',
    )


def inline_and_custom_furniture(number):
    headline, paragraphs, body = _make_story(number)
    boilerplate = '<span class="advert"><span>{}</span> {}</span><p><i hidden>{}</p><x-box class="ad"><p>{}</p></x-box>'
    page = f"<article><h1>{headline}</h1>{boilerplate.format(*_generate_texts('box', number, 4, 20))}{body}</article>"
    return _wrap_in_boilerplate(page), [headline, *paragraphs]


# Sites with misleading classes or IDs, or constant headings. Extraction gives the same result with two pages as with many.
NAMED_SITES = [
    recipes,
    recipes_in_boxes,
    labelled_structures,
    topic_in_the_class_of_one_article,
    furniture_in_the_class_of_every_article,
    section_named_like_furniture,
    text_named_like_furniture,
    one_page_with_such_names,
    named_furniture_inside_the_article,
    lead_before_the_body,
    parts_after_the_body,
    headline_in_the_site_header,
    story_inside_a_form_and_a_widget,
    longer_text_beside_the_article,
    a_slot_that_is_mostly_template,
    generated_class_names,
    adverts_as_the_topic_of_every_article,
    states_in_the_classes_of_the_story,
    sponsored_stories,
    headline_in_a_named_header,
    anchors_that_spell_their_headings,
    boxes_that_spell_their_headings,
    quotations_named_like_comments,
    inline_and_custom_furniture,
]
