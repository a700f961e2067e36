"""Synthetic web pages, randomly assembled from common components, with their expected text."""

import random

from tests.llm.samples import generate_text


def generate_random_page(seed: int, hints: str) -> tuple[str, str]:
    """Return a random page's HTML and its expected main text.

    ``hints`` controls how components are marked up: ``tags`` (semantic tags), ``names``
    (descriptive class names) or ``nothing`` (random class names).
    """
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    def make_links() -> str:
        items = [
            f'<a href="/{n}">{make_text(1, 5)}</a>' for n in range(rng.randint(3, 8))
        ]
        list_html = "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
        return rng.choice([list_html, " | ".join(items)])

    def wrap(tag: str, class_name: str, content: str) -> str:
        if hints == "tags" and tag:
            return f"<{tag}>{content}</{tag}>"
        class_name = f"c{rng.getrandbits(20)}" if hints == "nothing" else class_name
        return f'<div class="{class_name}">{content}</div>'

    def maybe_include(content: str) -> str:
        return rng.choice(["", content])

    def make_block() -> tuple[str, str]:
        paragraph = f"{make_text(20, 90)}."
        phrase = make_text(2, 6)
        other_phrase = make_text(2, 6)
        full_text = f"{paragraph} {phrase} {other_phrase}"
        return rng.choice(
            [
                *[(f"<p>{paragraph}</p>", paragraph)] * 4,
                (
                    f'<p>{paragraph} <a href="/">{phrase}</a> <em>{other_phrase}</em></p>',
                    full_text,
                ),
                (f"<h2>{phrase}</h2><p>{paragraph}</p>", f"{phrase} {paragraph}"),
                (
                    f"<p>{paragraph}</p><ul><li>{phrase}</li><li>{other_phrase}</li></ul>",
                    full_text,
                ),
                (
                    f"<p>{paragraph}</p><blockquote>{phrase}</blockquote>",
                    f"{paragraph} {phrase}",
                ),
                (
                    f"<p>{paragraph}</p><table><tr><td>{phrase}<td>{other_phrase}</table>",
                    full_text,
                ),
            ]
        )

    headline = make_text(3, 9)
    sections = [
        [make_block() for _ in range(rng.randint(2, 4))]
        for _ in range(rng.randint(1, 3))
    ]
    wrapper = rng.choice(["{}", "<div>{}</div>", "<section>{}</section>"])
    advert = maybe_include(wrap("", "advert", f'<a href="/buy">{make_text(5, 20)}</a>'))
    body = advert.join(
        wrapper.format("\n".join(html for html, _ in section)) for section in sections
    )
    headline_html = rng.choice(["<h1>{}</h1>", "<div><h1>{}</h1></div>"]).format(
        headline
    )
    article = wrap(
        "article",
        "post",
        headline_html + rng.choice(["{}", "<div>{}</div>"]).format(body),
    )

    byline = rng.choice(['<a href="/u">{}</a>', "<b>{}</b>", "<div>{}</div>"])
    comment_divs = (
        f"<div>{byline.format(make_text(1, 2))}<p>{make_text(5, 120)}.</p></div>"
        for _ in range(6)
    )
    comments = maybe_include(
        wrap("", "comments", f"<h3>{make_text(1, 2)}</h3>{''.join(comment_divs)}")
    )
    about = f"<h3>{make_text(1, 3)}</h3><p>{make_text(9, 70)}.</p>"
    sidebar = maybe_include(wrap("aside", "sidebar", about + make_links()))
    columns = [rng.choice(["{}", "<div>{}</div>"]).format(article + comments), sidebar]
    rng.shuffle(columns)
    components = [
        maybe_include(
            wrap(
                "dialog",
                "cookie-notice",
                f"<p>{make_text(15, 40)}.</p><button>OK</button>",
            )
        ),
        wrap(
            "header",
            "header",
            f'<a href="/">{make_text(1, 2)}</a>' + wrap("nav", "menu", make_links()),
        ),
        rng.choice(["{}", "<div>{}</div>"]).format("".join(columns)),
        maybe_include(f"<form><p>{make_text(10, 30)}.</p><input></form>"),
        wrap("footer", "footer", f"<p>{make_text(5, 40)}.</p>{make_links()}"),
    ]
    html = f"<html><head><title>{headline} | Site</title></head><body>{''.join(components)}</body></html>"
    return html, " ".join(
        [headline, *(text for section in sections for _, text in section)]
    )
