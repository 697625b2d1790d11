"""Parse HTML pages into leaf text blocks and build tag-path and bag-of-words feature vectors."""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import chain
from zlib import crc32

import numpy as np

# Semantic roles detected on a tag path. Each role maps to its tag names and to the keywords that
# indicate it in a class, id or ARIA role attribute.
ROLES = {
    "article": ("article", "article story post entry"),
    "main": ("main", "main content"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager skip",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot contentinfo copyright legal"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary widget related recommended share social",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice banner alert dialog modal popup",
    ),
    "advert": ("", "ad ads advert advertisement adsbygoogle promo sponsor sponsored"),
    "form": ("form", "form search login signup subscribe newsletter"),
    "control": ("label button select textarea legend", ""),
    "comment": ("", "comment comments reply replies respond responses discussion"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "item": ("li dt dd", ""),
    "cell": ("td th caption", ""),
    "quote": ("blockquote pre figure", ""),
    "section": ("section", ""),
}
ROLE_BITS = {role: 1 << bit_index for bit_index, role in enumerate(ROLES)}
WORD_BUCKETS = 32

# Standard HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = "script|style|title|noscript|template|iframe|svg"
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({_HIDDEN_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ROLE_ATTRIBUTES = re.compile(
    r"""(?i)\s(?:class|id|role)\s*+=\s*+("[^"]*"|'[^']*'|\S+)"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-social` describe the page, not the element.
_MODIFIER_CLASSES = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]+")
_TAG_BITS = {
    tag: ROLE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}
_WORD_BITS = {
    word: ROLE_BITS[role]
    for role, (_, words) in ROLES.items()
    for word in words.split()
}

# Fields: text, role bitmask of the tag path, role bitmask of the nearest landmark, link character
# count, depth, levels closed since the previous block, and the id of the enclosing container.
type Block = tuple[str, int, int, int, int, int, int]


def _parse_role_bits(attributes: str) -> int:
    names = _MODIFIER_CLASSES.sub("", " ".join(_ROLE_ATTRIBUTES.findall(attributes)))
    return sum({_WORD_BITS.get(word.lower(), 0) for word in _NAME_WORD.findall(names)})


def extract_leaf_blocks(html: str) -> list[Block]:
    """Extract the runs of visible text between block-level tags, decoding HTML entities.

    Unclosed tags are tolerated, and an unmatched end tag only ends the current block.
    """
    landmark_mask = ROLE_BITS["title"] - 1
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    min_depth = 1
    stack, open_tags = [("", 0, 0, 0)], Counter()
    parts = [*_MARKUP.split(html), None, "/", "html", ""]
    for i in range(0, len(parts), 5):
        text, _, closing, tag, attributes = parts[i : i + 5]
        if text:
            fragments.append(_decode_entities(text) if "&" in text else text)
            link_chars += in_link * len(text.strip())
        tag = tag and tag.lower()
        if not tag or tag in _INLINE_TAGS:
            in_link = not closing if tag == "a" else in_link
            fragments += " " * (tag == "br")
            continue
        if fragments and (text := " ".join("".join(fragments).split())):
            _, roles, landmark_roles, container_id = stack[-1]
            levels_closed = blocks[-1][4] - min_depth if blocks else 0
            blocks.append(
                (
                    text,
                    roles,
                    landmark_roles,
                    link_chars,
                    len(stack),
                    levels_closed,
                    container_id,
                )
            )
            min_depth = len(stack)
        fragments, link_chars = [], 0
        if closing and open_tags[tag]:
            while (closed_tag := stack.pop()[0]) != tag:
                open_tags[closed_tag] -= 1
            open_tags[tag] -= 1
            in_link = False
        while not closing and stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            open_tags[stack.pop()[0]] -= 1
        min_depth = min(min_depth, len(stack))
        if (
            not closing
            and tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
        ):
            _, roles, landmark_roles, container_id = stack[-1]
            tag_roles = _TAG_BITS.get(tag, 0) | (
                _parse_role_bits(attributes) if attributes else 0
            )
            is_container = tag in ("div", "td") or tag_roles & landmark_mask
            stack.append(
                (
                    tag,
                    roles | tag_roles,
                    tag_roles & landmark_mask or landmark_roles,
                    i if is_container else container_id,
                )
            )
            open_tags[tag] += 1
    return blocks


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, and none that large is a valid code point.
    return unescape(
        re.sub(r"&#0*+[0-9]{8,}+;?", "\ufffd", re.sub(r"&#0+(?=[0-9])", "&#", text))
    )


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block. Every page must have at least one block."""
    texts, *numeric_fields = zip(*chain.from_iterable(pages))
    roles, landmark_roles, link_chars, depth, levels_closed, container_id = np.array(
        numeric_fields
    )
    page_sizes = np.array([len(page) for page in pages])
    page_index = np.repeat(np.arange(len(pages)), page_sizes)
    page_starts = np.cumsum(page_sizes) - page_sizes

    n_chars = np.array([len(text) for text in texts])
    container_index = np.unique(page_index << 32 | container_id, return_inverse=True)[1]
    non_link_chars = np.bincount(container_index, np.maximum(n_chars - link_chars, 1))[
        container_index
    ]
    levels_opened = np.diff(depth, prepend=0) + levels_closed
    levels_opened[page_starts] = 0

    n_words = np.array([text.count(" ") + 1 for text in texts])
    words = chain.from_iterable(text.encode().lower().split(b" ") for text in texts)
    buckets = np.fromiter(map(crc32, words), np.int64, n_words.sum()) % WORD_BUCKETS
    buckets += np.repeat(np.arange(len(texts)) * WORD_BUCKETS, n_words)
    bag_of_words = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    bits = np.arange(len(ROLES))
    features = [
        roles[:, None] >> bits & 1,
        landmark_roles[:, None] >> bits & 1,
        np.minimum(np.log(n_words) / 4, 1),
        np.minimum(link_chars / n_chars, 1),
        np.array([text[-1] in ".!?" for text in texts]),
        np.minimum(levels_closed / 4, 1),
        np.minimum(levels_opened / 4, 1),
        np.diff(container_index, prepend=-1) == 0,
        non_link_chars / np.maximum.reduceat(non_link_chars, page_starts)[page_index],
        (np.bitwise_or.reduceat(roles, page_starts)[page_index, None] >> bits[:2]) & 1,
        bag_of_words / (n_words[:, None] + 8),
    ]
    return np.column_stack([feature.astype(np.float32) for feature in features])
