"""Main text of web pages, by a conditional random field over their blocks.

A page is a row of leaf blocks: stretches of text between tags that break
lines. Whether a block belongs to the article shows in the tags around it, in
their classes and in the text itself, and depends on the blocks beside it. A
linear-chain conditional random field weighs all of this; the best labelling of
a whole page is found by the Viterbi recursion.

The field learns from labelled pages. They are made from pages of the table
whose markup names its parts: their blocks are laid out anew in many ways, with
and without telling tags, so that the label of every block is known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sources.tables import read_input

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas select textarea title button audio video".split())
#: Elements that can stand in a head; any other start tag, or text, ends one that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose content runs to their own end tag, whatever it holds.
RAW = frozenset("script style textarea title iframe noscript".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an open paragraph or item cannot hold, so that their start ends it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PLACES = frozenset("article main section nav header footer aside form table ul ol dl figure figcaption blockquote pre h1 h2 h3 h4 h5 h6 p li td div".split())
SPACES = re.compile(r"\s+")


@dataclass
class Block:
    """One stretch of text, with the tags and class names around it."""

    text: str
    around: tuple[str, ...]
    linked: int


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order; references are decoded and white space is single."""
    page, found = page or "", []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, anchors, hidden, position = 0, 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append(Block(text, tuple(n for _, names in stack for n in names), linked))
        parts.clear()
        linked = 0

    def leave_head() -> None:
        nonlocal hidden
        stack.pop()
        hidden -= 1

    while position < len(page):
        match = MARKUP.search(page, position)
        text = page[position : match.start() if match else len(page)]
        if stack and stack[-1][0] == "head" and text.strip():
            leave_head()
        if text and not hidden:
            parts.append(text)
            linked += len(text) if anchors else 0
        if not match:
            break
        position = match.end()
        if not match[2]:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if stack and stack[-1][0] == "head" and not closing and tag not in IN_HEAD:
            leave_head()
        if tag == "br" and not hidden:
            parts.append(" ")
        if tag not in INLINE and not hidden:
            flush()
        if closing:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            dropped = stack[at:] if at is not None and (tag not in INLINE or at == len(stack) - 1 or all(s[0] in INLINE for s in stack[at:])) else []
            del stack[len(stack) - len(dropped) :]
        elif tag in EMPTY:
            continue
        else:
            dropped = []
            if tag not in INLINE:
                ends = CLOSES.get(tag, set()) | {"p"}
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
                if at is not None and stack[at][0] in ends:
                    dropped = stack[at:]
                    del stack[at:]
            names = [tag] if tag in PLACES else []
            for value in NAMES.findall(match[3]):
                names += [f".{w}" for w in re.split(r"[^a-z]+", value.lower()) if w]
            stack.append((tag, tuple(names)))
            anchors += tag == "a"
            hidden += tag in HIDDEN
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, position)
                position = end.start() if end else len(page)
        anchors -= sum(s[0] == "a" for s in dropped)
        hidden -= sum(s[0] in HIDDEN for s in dropped)
    flush()
    return found


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Names of what holds for each block: ancestors, class names, length, links, marks and place."""
    rows = []
    for i, b in enumerate(blocks):
        n, text = len(b.text), b.text
        row = ["1", f"n{min(n.bit_length(), 10)}", f"a{4 * min(b.linked, n) // n}", f"e{text[-1] in '.!?:;'}"]
        row += set(b.around)
        if "©" in text or "&copy" in text:
            row.append("copyright")
        if "|" in text or "·" in text:
            row.append("divider")
        if i < 2:
            row.append("early")
        if i >= len(blocks) - 2:
            row.append("late")
        rows.append(row)
    return rows


@dataclass
class Field:
    """Weights of a linear chain with two labels: 1 for the article, 0 for all else."""

    weights: dict[str, tuple[float, float]]
    steps: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        """What each block's features say for either label."""
        none, get = (0.0, 0.0), self.weights.get
        return np.array([[sum(w) for w in zip(*(get(f, none) for f in row))] for row in features])

    def decode(self, features: list[list[str]]) -> list[int]:
        """The best labelling of a page."""
        if not features:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        scores = self.scores(features).tolist()
        (a, b), back = scores[0], []
        for x, y in scores[1:]:
            back.append((int(b + s10 > a + s00), int(b + s11 > a + s01)))
            a, b = x + max(a + s00, b + s10), y + max(a + s01, b + s11)
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train_field(pages: list[tuple[list[list[str]], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Fit a field to labelled pages by the gradient of their likelihood, page by page."""
    names = {f: i for i, f in enumerate(sorted({f for rows, _ in pages for row in rows for f in row}))}
    coded = [([np.array([names[f] for f in row]) for row in rows], np.array(labels)) for rows, labels in pages if rows]
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    square = np.full((len(names), 2), 1e-2)
    random = np.random.default_rng(1)
    for _ in range(rounds):
        for p in random.permutation(len(coded)):
            rows, labels = coded[p]
            flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            scores = np.zeros((len(rows), 2))
            np.add.at(scores, owner, weights[flat])
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for i in range(1, len(rows)):
                ahead[i] += np.logaddexp(ahead[i - 1][0] + steps[0], ahead[i - 1][1] + steps[1])
            for i in range(len(rows) - 2, -1, -1):
                onward = scores[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(steps[:, 0] + onward[0], steps[:, 1] + onward[1])
            total = np.logaddexp(*ahead[-1])
            error = np.eye(2)[labels] - np.exp(ahead + behind - total)
            gradient = np.zeros_like(weights)
            np.add.at(gradient, flat, error[owner])
            square += gradient**2
            weights += rate * gradient / np.sqrt(square) - decay * weights
            if len(rows) > 1:
                pairs = np.exp(ahead[:-1, :, None] + steps + (scores[1:] + behind[1:])[:, None, :] - total).sum(axis=0)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                steps += 0.05 * rate * (seen - pairs)
    return Field({f: tuple(weights[i].tolist()) for f, i in names.items()}, steps)


#: Ways in which pages name their parts: article, then menus, notices, sidebars, forms, adverts, comments and footers.
ARTICLE = ["article", "main", 'div class="content"', 'div class="post body"', 'div id="main"', 'div class="entry text"', 'section class="story"', "div"]
AROUND = [
    "nav", "header", 'div class="menu"', 'div id="navigation"', 'ul class="breadcrumb"', 'div class="cookie notice"', 'div class="banner consent"',
    "aside", 'div class="sidebar"', 'div class="related links"', 'div class="ad"', 'div class="advert sponsored"', 'div class="promo newsletter"',
    "form", 'form class="search subscribe"', 'div class="share social"', 'section class="comments"', 'div id="comments"', 'div class="comment reply"',
    "footer", 'div class="footer"', 'div id="copyright"',
]
BEFORE_ARTICLE = 13
#: Class names and ids that say the same where no element does.
ARTICLE_NAMES = frozenset(".article .content .post .entry .story .main".split())
OTHER_NAMES = frozenset(
    ".nav .menu .navigation .breadcrumb .cookie .notice .banner .consent .sidebar .related .links .ad .advert .sponsored .promo .newsletter "
    ".search .subscribe .share .social .comments .comment .reply .header .footer .copyright".split()
)


def _wrap(opening: str, inside: list[str]) -> str:
    return f"<{opening}>{''.join(inside)}</{opening.split()[0]}>"


def _article(blocks: list[Block]) -> list[str]:
    """Texts of the article where no element marks it: by class names, else running text, else all that no name sets apart."""
    free = [b for b in blocks if not ({"nav", "aside", "header", "footer", "form"} | OTHER_NAMES) & set(b.around)]
    named = [b.text for b in free if ARTICLE_NAMES & set(b.around)]
    running = [b.text for b in free if 2 * b.linked < len(b.text) and b.text[-1] in ".!?:;\"”»。"]
    return named or running or [b.text for b in free if 2 * b.linked < len(b.text)]


def labelled_pages(pages: list[str], copies: int = 4, seed: int = 3, marked: bool = True) -> list[tuple[list[list[str]], list[int]]]:
    """Features and labels of pages laid out anew from the blocks of pages that mark their article.

    Without ``marked``, other markup and the text itself tell the article, and
    a page may hold nothing else.
    """
    random, made = np.random.default_rng(seed), []
    pick = lambda items: items[int(random.integers(len(items)))]
    for page in pages:
        blocks = leaf_blocks(page)
        inside = [b.text for b in blocks if {"article", "main"} & set(b.around) and not {"nav", "aside", "footer", "form"} & set(b.around)]
        inside = inside if marked else inside or _article(blocks)
        outside = [b.text for b in blocks if b.text not in inside]
        if not inside or marked and not outside:
            continue
        made.append((block_features(blocks), [int(b.text in inside) for b in blocks]))
        for _ in range(copies):
            lines = lambda k: [html.escape(pick(outside + inside)[: int(random.integers(10, 200))]) for _ in range(k)]
            part = lambda name: _wrap(name, [pick(["<p>{}</p>", '<li><a href="#">{}</a></li>', "<div>{}</div>", "{}<br>"]).format(t) for t in lines(int(random.integers(1, 6)))])
            before = [part(pick(AROUND[:BEFORE_ARTICLE])) for _ in range(int(random.integers(0, 4)))]
            after = [part(pick(AROUND[7:])) for _ in range(int(random.integers(1, 4)))]
            body = [f"<h1>{html.escape(inside[0][:60])}</h1>"] * int(random.integers(2)) + [f"<p>{html.escape(t)}</p>" for t in inside]
            within = [part(pick(AROUND[5:19]))] if random.random() < 0.4 else []
            cut = int(random.integers(1, len(body) + 1))
            head, tail = "".join(before), "".join(after)
            article = _wrap(pick(ARTICLE), [*body[:cut], *within, *body[cut:]])
            sizes = [len(leaf_blocks(x)) for x in (head, "".join(body[:cut]), "".join(within), "".join(body[cut:]), tail)]
            labels = [label for label, size in zip((0, 1, 0, 1, 0), sizes) for _ in range(size)]
            laid = leaf_blocks(f"<body>{head}{article}{tail}</body>")
            if len(laid) == len(labels):
                made.append((block_features(laid), labels))
    return made


def extract_text(pages: DataFrame, field: Field) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html; other columns are ignored. Blocks are
    joined in page order by an empty line. A null or empty page, or one without
    an article, has the empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(2):
                blocks = leaf_blocks(page.as_py())
                labels = field.decode(block_features(blocks))
                texts.append("\n\n".join(b.text for b, label in zip(blocks, labels) if label))
            arrays = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def learn_field(pages: DataFrame, most: int = 150) -> Field:
    """Train on pages made from ``most`` pages of the table that mark their article, or from any if none does.

    Ids are chosen first: every partition offers ``most`` of them, and whole
    pages of every partition would not fit the driver.
    """

    def made(some: DataFrame, marked: bool) -> list[tuple[list[list[str]], list[int]]]:
        chosen = [r.page_id for r in some.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most).collect()]
        found = {r.page_id: r.html for r in some.where(F.col("page_id").isin(chosen)).select("page_id", "html").collect()}
        return labelled_pages([found[p] for p in chosen], marked=marked)

    named = made(pages.where(F.lower("html").rlike("<(article|main)[ >]")), True)
    return train_field(named or made(pages.where("length(html) > 0"), False))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_input(spark, tables_dir, "pages")
    return extract_text(pages, learn_field(pages))
