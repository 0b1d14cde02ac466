"""Main text of web pages by a maximum-scoring run of tokens.

A page is read as a sequence of tags and words. Words score by the container
they stand in, tags cost what their kind costs, and one linear scan finds the
contiguous region with the highest sum. The weights are log-odds counted on
labelled pages: pages whose author marked the content with an ``article``
element. Containers never seen there keep weights that follow from their names.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import map_batches

#: Most labelled pages that the weights are fitted on.
LABELLED_PAGES = 500

_TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>|<[!?/a-zA-Z][^>]*\Z""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never page text.
HIDDEN = frozenset("script style noscript template textarea title head iframe object svg math select option button canvas audio video".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that stand inside a line of text. Every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that set the context of the words in them.
CONTAINERS = frozenset("article aside body div footer form header main nav section ul ol table dl dialog".split())
#: Parts of class names, ids and roles that mark text around an article.
NOISE = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted recommended related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
CONTENT = frozenset("article body content entry main post story text".split())
#: Context of noise within content: such words are left out and cost nothing.
CUT = "cut"
#: Context of an ``article`` or ``main`` in a container that is named like noise.
INNER = "content.inner"
#: First parts of class names that tell what a container has beside it or in it, not what it is.
_LAYOUT = frozenset("has with no without".split())
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

Weights = dict[str, float]


def _role(tag: str, attributes: str) -> str:
    """Context that a container gives its words, or '' if it adds none."""
    if tag == "body":
        return ""
    names = [name for m in _ATTRIBUTE.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    split = [[p.lower() for p in _NAME_PARTS.findall(name)] for name in names]
    parts = [p for name in split if name and name[0] not in _LAYOUT for p in name]
    for part in parts:
        if part in NOISE:
            return f"noise.{part}"
    if tag in ("nav", "aside", "footer", "form", "header", "dialog"):
        return f"noise.{tag}"
    if tag in ("article", "main") or any(p in CONTENT for p in parts):
        return "content." + (tag if tag in ("article", "main") else "named")
    return ""


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, value, context): kind is 'text', 'break' (a block ends) or 'tag'; the value of a tag is its context key."""
    stack: list[tuple[str, str]] = []
    context, hidden, at, low = "body", 0, 0, None
    position = 0
    while True:
        match = _TOKEN.search(page, position)
        end = match.start() if match else len(page)
        if end > at and not hidden:
            yield "text", page[at:end], context
        if not match:
            return
        position = at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in _RAW and not closing and not attributes.endswith("/"):
            low = page.lower() if low is None or len(low) != len(page) else low
            close = low.find(f"</{tag}", at)
            position = at = len(page) if close < 0 else close
            continue
        if tag == "br":
            yield "text", " ", context
        elif tag not in INLINE:
            yield "break", tag, context
        if tag in _VOID or tag in _RAW or not (tag in CONTAINERS or tag in HIDDEN or _ATTRIBUTE.search(attributes) or closing):
            continue
        if not closing:
            role = _role(tag, attributes) if tag not in HIDDEN else ""
            # A header inside an article holds its title; other noise in there stays noise.
            if role == "noise.header" and context.startswith("content."):
                role = ""
            if role.startswith("noise.") and context.startswith("content."):
                role = CUT
            if context.startswith("noise."):
                role = INNER if role in ("content.article", "content.main") else ""
            elif context == CUT:
                role = ""
            stack.append((tag, context))
            hidden += tag in HIDDEN
            if role:
                context = role
                yield "tag", role, context
        elif any(name == tag for name, _ in stack):
            while stack:
                name, before = stack.pop()
                hidden -= name in HIDDEN
                if before != context:
                    yield "tag", context, before
                context = before
                if name == tag:
                    break


def _prior(key: str) -> float:
    return {"noise": -2.0, "content": 2.0, CUT: 0.0}.get(key.partition(".")[0], 0.5)


def fit_weights(pages: Iterable[str]) -> Weights:
    """Log-odds that words of each context belong to the content of labelled pages."""
    inside, outside = Counter(), Counter()
    for page in pages:
        depth = 0
        for kind, value, context in _tokens(page):
            if kind == "break" and value == "article":
                depth = 1 - depth
            elif kind == "text" and (n := len(value.split())):
                (inside if depth else outside)[context] += n
    weights = {}
    for key in (inside.keys() | outside.keys()) - {CUT}:
        odds = math.log((inside[key] + 1) / (outside[key] + 1))
        weights[key] = odds + _prior(key) if key != "body" else min(0.5, max(-0.5, odds))
    return weights


def _page_weights(tokens: Iterable[tuple[str, str, str]], weights: Weights) -> Weights:
    """``weights`` for one page, in which the context that leads it never counts against its words.

    An ``article`` leads, then ``main``. Without either, the largest of named content,
    plain text and articles within noise does; such articles are noise elsewhere.
    """
    words = Counter()
    for kind, value, context in tokens:
        if kind == "text":
            words[context] += len(value.split())
    marked = [key for key in ("content.article", "content.main") if words[key]]
    lead = marked[0] if marked else max((INNER, "content.named", "body"), key=lambda key: words[key])
    least = _prior(lead)
    return weights | {INNER: _prior("noise")} | {lead: least if lead == INNER else max(least, weights.get(lead, least))}


def main_text(page: str, weights: Weights) -> str:
    """Text of the best region: blocks joined by an empty line, white space within a block as one space."""
    blocks: list[tuple[float, str]] = []
    best = total = 0.0
    first = start = stop = 0
    parts: list[str] = []
    inside = "body"
    tokens = list(_tokens(page))
    weights = _page_weights(tokens, weights)

    def close() -> None:
        nonlocal best, total, first, start, stop
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if not text:
            return
        weight = weights.get(inside, _prior(inside))
        blocks.append((weight, text))
        total += weight * (text.count(" ") + 1)
        if total > best:
            best, start, stop = total, first, len(blocks)
        if total <= 0:
            total, first = 0.0, len(blocks)

    for kind, value, context in tokens:
        if kind == "text":
            if context != inside:
                close()
                inside = context
            parts.append(value)
        else:
            close()
            inside = context
            # Crossing the edge of a container costs as much as a word of it; other tags cost little.
            total -= abs(weights.get(value, _prior(value))) if kind == "tag" else 0.05
            if total <= 0:
                total, first = 0.0, len(blocks)
    close()
    return "\n\n".join(text for weight, text in blocks[start:stop] if weight > 0)


def labelled_pages(pages: DataFrame, limit: int = LABELLED_PAGES) -> list[str]:
    """At most ``limit`` pages with an ``article`` element, picked by a hash of their address."""
    labelled = pages.where(F.col("html").contains("<article")).withColumn("__order", F.xxhash64("page_id", "url"))
    # Every task sends its smallest hashes, so those are settled before any page is fetched.
    last = labelled.select("__order").orderBy("__order").limit(limit).agg(F.max("__order")).first()[0]
    return [row.html for row in labelled.where(F.col("__order") <= F.lit(last)).select("html").limit(limit).collect()]


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars`` in code points.

    ``weights`` come from :func:`fit_weights`; by default they are fitted on
    up to ``LABELLED_PAGES`` pages of the table itself. A null or empty page,
    or one without content, has the empty text. Repeated rows stay.
    """
    if weights is None:
        weights = fit_weights(labelled_pages(pages))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page.as_py() or "", weights) for page in batch.column("html")]
        return pa.RecordBatch.from_pydict({
            "page_id": batch.column("page_id").cast(pa.int64()), "url": batch.column("url").cast(pa.string()),
            "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        })

    return map_batches(pages.select("page_id", "url", "html"), work, "page_id long, url string, text string, n_chars long")
