"""The main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides each block by
where it stands, its length, its share of link text and its share of function words; short
blocks without a clear sign stay open.  An article tag only counts as a sign if it holds most
of the page's prose, and function words only if the page is in a language that has them.  The second pass gives those the label of the
nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.scratch import small_batches, with_columns

#: Tags that begin and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
#: Tags whose ends are tracked, so that everything inside shares their role.
CONTAINERS = BLOCK_TAGS - frozenset("body dd dt head hr html li p td th tr".split()) | {"button", "select", "object"}
#: Containers that never hold the main text.
ASIDE_TAGS = frozenset("aside button dialog footer form menu nav object select".split())
#: Elements whose content isn't text of the page.
RAW_TAGS = frozenset("audio canvas iframe math noframes noscript script style svg template textarea title video".split())
#: Words in a class, id or role that mark a container as something other than the main text.
ASIDE_WORDS = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
    notice popup promo promoted related reply replies respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset("""the of and to in a is that it for on was with as be by at are this from or an have not
    de la le et les des en un une du que qui dans est pour pas au par sur ne se
    der die und den von zu das mit sich auf ist im dem nicht ein eine als auch es
    el los las y del por con para su al lo como más pero sus""".split())

LONG_BLOCK, SHORT_BLOCK = 25, 8  # words
MOST_LINKED, LEAST_FUNCTION_WORDS = 0.5, 0.15  # shares
KNOWN_LANGUAGE = 0.05  # share of function words in a page's prose from which on they tell blocks apart

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*(?:>|\Z))|[!?/][^>]*(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _marked_aside(attributes: str) -> bool:
    return any(ASIDE_WORDS.intersection(re.split(r"[^a-z]+", "".join(names).lower())) for names in _NAMES.findall(attributes))


def page_blocks(html: str) -> Iterator[tuple[str, float, str, str]]:
    """``(text, share of link text, place, tag)`` of each block with text; the place is
    ``aside``, ``article`` or empty, the tag is the last one before the text."""
    parts, linked, links = [], 0, 0
    open_tags: list[tuple[str, str]] = []
    place, last_tag, at = "", "", 0

    def block():
        text = " ".join("".join(parts).split())
        return [(text, min(1.0, linked / len(text)), place, last_tag)] if text else []

    while True:
        tag = _MARKUP.search(html, at)
        text = html[at:tag.start()] if tag else html[at:]
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in RAW_TAGS:
            if not closing and not attributes.endswith("/>"):
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK_TAGS or name in CONTAINERS:
            yield from block()
            parts, linked, last_tag = [], 0, name
            if name not in CONTAINERS:
                continue
            if not closing:
                inside = place
                if place != "aside":
                    if name in ASIDE_TAGS or (name == "header" and place != "article") or _marked_aside(attributes):
                        inside = "aside"
                    elif name in ("article", "main"):
                        inside = "article"
                open_tags.append((name, place))
                place = inside
            elif any(name == n for n, _ in open_tags):
                while True:
                    opened, place = open_tags.pop()
                    if opened == name:
                        break
    yield from block()


def _function_words(words: list[str]) -> int:
    return sum(w.strip(".,;:!?").lower() in FUNCTION_WORDS for w in words)


def main_text(html: str) -> str:
    """The blocks of the page's main text, in page order, one to a line."""
    blocks = list(page_blocks(html))
    prose = [(place, text.split()) for text, linked, place, _ in blocks if place != "aside" and linked <= MOST_LINKED]
    prose = [(place, words) for place, words in prose if len(words) >= SHORT_BLOCK]
    inside, outside = (sum(len(words) for place, words in prose if place == p) for p in ("article", ""))
    has_article = any(place == "article" for _, _, place, _ in blocks) and inside >= outside
    known_language = True
    if not has_article:
        blocks = [(text, linked, place if place == "aside" else "", tag) for text, linked, place, tag in blocks]
        known_language = sum(_function_words(words) for _, words in prose) >= KNOWN_LANGUAGE * (inside + outside)
    labels: list[bool | None] = []
    for text, linked, place, tag in blocks:
        words = text.split()
        if place == "aside" or (has_article and place != "article"):
            labels.append(False)
        elif linked > MOST_LINKED:  # a headline may link to its own page
            labels.append(None if re.fullmatch("h[1-6]", tag) else False)
        elif len(words) >= LONG_BLOCK and place == "article":
            labels.append(True)
        elif len(words) < SHORT_BLOCK or place == "article":
            labels.append(None)
        elif known_language:
            common = _function_words(words) / len(words)
            labels.append(True if common >= LEAST_FUNCTION_WORDS else None if len(words) < LONG_BLOCK else False)
        else:
            labels.append(True if len(words) >= LONG_BLOCK else None)
    # Open blocks take the label of the nearest decided one before them, headlines that of the
    # one after, or else of the other neighbour.  In an article they are text.
    kept, before = [], None
    after: list[bool | None] = [None] * len(blocks)
    for i in range(len(blocks) - 2, -1, -1):
        after[i] = labels[i + 1] if labels[i + 1] is not None else after[i + 1]
    for (text, _, place, tag), label, following in zip(blocks, labels, after):
        if label is None:
            near = (following, before) if re.fullmatch("h[1-6]", tag) else (before, following)
            label = place == "article" or next((n for n in near if n is not None), False)
        else:
            before = label
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace each page's HTML by its main text.

    The HTML column gives way to ``text`` (empty if the page has none) and ``n_chars`` (its
    code points); all other columns stay, but for those of these two names.  A null page
    counts as empty.  Unclosed and cut-off markup is read as far as it goes.
    """
    small_batches(pages.sparkSession)
    pages = pages.drop(*({"text", "n_chars"} - {html_column}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch.column(batch.schema.names.index(html_column)).to_pylist()]
            yield with_columns(batch, html_column, {"text": texts, "n_chars": list(map(len, texts))},
                               {"text": pa.string(), "n_chars": pa.int64()}, keep_text=False)

    schema = pages.drop(html_column).withColumns({"text": F.lit("").cast("string"), "n_chars": F.lit(0).cast("long")})
    return pages.mapInArrow(run, schema.schema)
