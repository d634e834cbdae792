"""Synthetic HTML pages without semantic markup: no landmark tags, ARIA roles or meaningful class names."""

from __future__ import annotations

import random

from tests.llm.corpus import random_text

ARTICLE_LAYOUTS = (
    "paragraphs",
    "divisions",
    "line breaks",
    "sections",
    "headline apart",
    "list and quote",
    "table cell",
)


def generate_page(seed: int, layout: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text.

    Every page has a menu and may also have a notice, a sidebar, an advert, comments and a footer.
    """
    rng = random.Random(seed)

    def random_words(min_words: int, max_words: int) -> str:
        return random_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    def wrap_each(tag: str, texts: list[str], attributes: str = "") -> str:
        return "".join(f"<{tag}{attributes}>{text}</{tag}>" for text in texts)

    def wrap_div(content: str) -> str:
        return f"<div class=x{rng.getrandbits(24)}>{content}</div>"

    def random_links() -> str:
        return f"<ul>{wrap_each('li', [f'<a href=/>{random_words(1, 4)}</a>' for _ in range(rng.randint(2, 7))])}</ul>"

    def sample_parts(*parts: str) -> str:
        return "".join(part for part in parts if rng.random() < 0.7)

    title = random_words(4, 9)
    texts = [random_words(25, 90) + "." for _ in range(rng.randint(4, 8))]
    headline = wrap_each(rng.choice(["h1", "h1", "h2"]), [title])
    article = {
        "paragraphs": wrap_div(headline + wrap_each("p", texts)),
        "divisions": wrap_div(headline + wrap_each("div", texts, " class=y")),
        "line breaks": wrap_div(headline + "<br><br>".join(texts)),
        "sections": wrap_div(
            headline
            + wrap_each(
                "section", [wrap_each("p", texts[:2]), wrap_each("p", texts[2:])]
            )
        ),
        "headline apart": wrap_div(headline) + wrap_div(wrap_each("p", texts)),
        "list and quote": wrap_div(
            f"{headline}<p>{texts[0]}</p><ul>{wrap_each('li', texts[1:-1])}</ul><blockquote>{texts[-1]}</blockquote>"
        ),
        "table cell": f"<table><tr><td>{random_links()}<td>{headline}{wrap_each('p', texts)}<td><p>{random_words(20, 40)}.</table>",
    }[layout]

    masthead = wrap_div(
        sample_parts(f"<h1><a href=/>{random_words(1, 2)}</a></h1>") + random_links()
    )
    notice = wrap_div(f"<p>{random_words(15, 40)}.</p>")
    advert = wrap_div(random_words(5, 20) + ".")
    sidebar = wrap_div(
        f"<h3>{random_words(1, 3)}</h3><p>{random_words(15, 50)}.</p>{random_links()}"
    )
    replies = [
        f"<div>{random_words(1, 2)}</div><p>{random_words(10, 70)}.</p>"
        for _ in range(rng.randint(1, 20))
    ]
    comments = wrap_div(
        f"<h3>{random_words(1, 2)}</h3>{wrap_each('div', replies, ' class=z')}"
    )
    columns = [wrap_div(article + sample_parts(comments)), sample_parts(sidebar)]
    rng.shuffle(columns)
    body = (
        sample_parts(notice)
        + masthead
        + sample_parts(advert)
        + wrap_div("".join(columns))
        + sample_parts(wrap_div(f"<p>{random_words(8, 25)}.</p>"))
    )
    return (
        f"<html><head>{sample_parts(f'<title>{title} | Kaki</title>')}</head><body>{body}",
        " ".join([title, *texts]),
    )
