"""Training data for the block labeller, generated without manual annotation.

Pages with semantic article markup are labelled from that markup. Their words are also used to
generate random layouts, with and without semantic tags and class names, so that the labeller learns
to identify an article from context when the markup gives no hints.
"""

from collections.abc import Sequence
from random import Random

from labourscope.llm.html_blocks import ROLE_BITS, ROLES, Block, extract_leaf_blocks

_BOILERPLATE_ROLES = [
    "menu",
    "header",
    "footer",
    "sidebar",
    "notice",
    "advert",
    "form",
    "comment",
]
# A private-use character that marks the article's blocks until a layout has been parsed.
_MARK = "\ue000"


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label non-boilerplate blocks in the article (or main section, if there is none) as True."""
    has_article = any(roles & ROLE_BITS["article"] for _, roles, *_ in blocks)
    content_mask = ROLE_BITS["article" if has_article else "main"]
    boilerplate_mask = sum(ROLE_BITS[role] for role in [*_BOILERPLATE_ROLES, "control"])

    def is_content(roles: int) -> bool:
        exempt_mask = ROLE_BITS["header"] if roles & ROLE_BITS["title"] else 0
        return (
            bool(roles & content_mask) and not roles & boilerplate_mask & ~exempt_mask
        )

    return [is_content(roles) for _, roles, *_ in blocks]


class RandomLayout:
    """A synthetic page with a random structure and text sampled from the given words."""

    def __init__(self, words: Sequence[str], seed: int):
        self.words, self.random = words, Random(seed)
        self.telling = self.random.choice([0, 0.6, 1, 1])
        self.nameless = (
            "<table><td>{}</table>" if self._chance(0.2) else "<div>{}</div>"
        )

    def labelled_blocks(self) -> tuple[list[Block], list[bool]]:
        before = self._some(
            ["menu", "header", "notice", "advert", "form", "sidebar"], 0.5
        )
        after = self._some(["sidebar", "comment", "advert", "form"], 0.5)
        footer = self._some(["footer"], 0.8) + self._some(
            ["notice", "menu", "comment"], 0.15
        )
        content = self._article()
        if self._chance(0.3):
            content = self._box("main", self._some(["menu"], 0.3) + content + after)
            after = ""
        page = before + content + after + footer
        blocks = extract_leaf_blocks(
            f"<form>{page}</form>" if self._chance(0.03) else page
        )
        labels = [block[0].startswith(_MARK) for block in blocks]
        return [(text.removeprefix(_MARK), *rest) for text, *rest in blocks], labels

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _about(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.random.random())

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self._about(min_words, max_words))
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        link = f" <a>{self._phrase(1, 4)}</a>" if self._chance(0.15) else ""
        return self._phrase(min_words, max_words) + link + "." * self._chance(0.8)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._phrase(1, max_words)}</a>" for _ in range(self._about(2, 8))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _box(self, role: str, inner_html: str, telling: bool = False) -> str:
        tags, class_names = (choices.split() for choices in ROLES[role])
        inner_html = f"<div>{inner_html}</div>" if self._chance(0.2) else inner_html
        if not telling and not self._chance(self.telling):
            return self.nameless.format(inner_html)
        if tags and self._chance(0.5):
            return f"<{tags[0]}>{inner_html}</{tags[0]}>"
        tag = self.random.choice(["div", "div", "section"])
        prefix = self.random.choice(["main-", "post-", *[""] * 8])
        return f'<{tag} class="{prefix}{self.random.choice(class_names)}">{inner_html}</{tag}>'

    def _some(self, roles: list[str], probability: float, telling: bool = False) -> str:
        chosen = [
            role
            for role in self.random.sample(roles, len(roles))
            if self._chance(probability)
        ]
        return "".join(
            self._box(role, self._furniture(role), telling) for role in chosen
        )

    def _furniture(self, role: str) -> str:
        heading = f"<h3>{self._phrase(1, 3)}</h3>" * self._chance(0.4)
        text = "<p>" * self._chance(0.5) + self._prose(
            2, 120 if self.telling == 1 else 40
        )
        match role:
            case "menu":
                return self._links(2)
            case "header":
                tag = self.random.choice(["h1", "div", "a"])
                return f"<{tag}>{self._phrase(1, 4)}</{tag}>" + text * self._chance(0.3)
            case "sidebar" | "footer":
                return (
                    heading
                    + self._links(8) * self._chance(0.6)
                    + text * self._chance(0.7)
                )
            case "form":
                fields = f"<label>{self._phrase(1, 3)}</label><button>{self._phrase(1, 2)}</button>"
                return heading + text * self._chance(0.5) + fields
            case "comment":
                return heading + "".join(
                    self._comment() for _ in range(self._about(1, 6))
                )
        return text + f"<button>{self._phrase(1, 2)}</button>" * self._chance(0.3)

    def _comment(self) -> str:
        author = (
            f"<div><a>{self._phrase(1, 2)}</a> {self._phrase(1, 3)}</div>"
            * self._chance(0.7)
        )
        body = f"{author}<p>{self._prose(4, 100)}</p>"
        is_article = self.telling == 1 and self._chance(0.3)
        return self._box("article" if is_article else "comment", body)

    def _content(self) -> str:
        tag = self.random.choice(
            ["p"] * 20 + ["h2"] * 3 + ["li", "td", "blockquote", "div"]
        )
        if tag in ("li", "td"):
            entries = (self._prose(1, 15) for _ in range(self._about(2, 6)))
            items = "".join(f"<{tag}>{_MARK}{entry}" for entry in entries)
            return f"<ul>{items}</ul>" if tag == "li" else f"<table><tr>{items}</table>"
        is_short = tag == "h2" or self._chance(0.15)
        return f"<{tag}>{_MARK}{self._phrase(1, 8) if is_short else self._prose(10, 120)}</{tag}>"

    def _article(self) -> str:
        title = f"<h1>{_MARK}{self._phrase(1, 12)}</h1>" * self._chance(0.85)
        embedded_roles = ["advert", "sidebar", "form", "notice", "menu"]
        body = "".join(
            self._content() + self._some(embedded_roles, 0.02, telling=True)
            for _ in range(self._about(1, 20))
        )
        if self._chance(0.3):
            body = (
                self._box("main", body)
                if self._chance(0.6)
                else f"<section>{body}</section>"
            )
        if self.telling == 1 and self._chance(0.25):
            title = self._box("header", title)
        footer = self._some(["footer", "comment", "sidebar"], 0.15, telling=True)
        return self._box(
            self.random.choice(["article", "article", "main"]), title + body + footer
        )
