"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped and every block element starts a line. Menus, footers, forms, adverts and the like
become empty lines. The text lengths of ``WINDOW`` neighbouring lines are summed, without the text of links:
main text is where the sum surges to half of the page's typical sum, up to where it dives below a quarter.
Short headings, paragraphs and lines of the same element beside it belong to it.

Null and empty pages, and pages without text, give an empty text. Broken markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from .columns import computed

WINDOW = 3
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|$)
                       |<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^<>"'])*)>|<[!?/a-z][^<>]*(?:>|$)""",
                   re.S | re.I | re.X)
BLOCKS = set("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ASIDE = set("nav footer aside form menu head button dialog".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that a name can mark as no main text; articles, headings and paragraphs are text whatever they are called.
NAMEABLE = BLOCKS - HEADINGS - {"article", "main", "p"}
#: Elements within a text; all other block elements hold texts.
WITHIN = HEADINGS | set("p blockquote br dd dl dt figcaption figure li ol pre ul".split())
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
NAME = re.compile(r"""ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal
                      |nav(?:bar|igation)?|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*
                      |subscribe|widget""", re.X)

#: Words beside those: ``ad-slot`` and ``user-comments`` are no main text, ``related-work`` and ``no-sidebar`` may be.
FRAME = re.compile(r"""area|articles|bar|block|bottom|box|buttons?|container|count|form|global|group|header|icons?|inner|items?|left
                       |links?|list|main|message|overlay|page|panel|posts|primary|reader|reply|right|secondary|section|signup|site
                       |slot|stories|thread|top|unit|user|wrap(?:per)?|\d+""", re.X)


def names(attributes: str) -> list[list[str]]:
    """The words of each class, id and role: ``class="post no-sidebar"`` has [post] and [no, sidebar]."""
    return [re.split("[-_]+", token) for key, *values in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role")
            for token in "".join(values).lower().split()]


def is_aside(attributes: str) -> bool:
    """Whether a class, id or role as a whole names a menu, an advert or the like, as ``ad-2`` and ``cookie-notice`` do."""
    return any(any(map(NAME.fullmatch, words)) and all(NAME.fullmatch(w) or FRAME.fullmatch(w) for w in words)
               for words in names(attributes))


class Line(NamedTuple):
    text: str = ""
    size: int = 0  # of the text outside links
    prose: bool = False  # a heading or paragraph
    holder: int = -1  # where the element that holds the text starts


def lines(page: str) -> list[Line]:
    """The lines of a page; empty ones stand for what isn't main text."""
    found: list[Line] = []
    open_: list[tuple[str, bool, int]] = []  # element, whether its text is left out, where it starts
    parts: list[str] = []
    linked: list[str] = []

    def add(text: str) -> None:
        parts.append(text)
        if any(name == "a" for name, _, _ in open_):
            linked.append(text)

    def end_line() -> None:
        text, links = (" ".join(html.unescape("".join(p)).split()) for p in (parts, linked))
        parts.clear()
        linked.clear()
        if text:
            own = next((name for name, _, _ in reversed(open_) if name in BLOCKS), "")
            holder = next((start for name, _, start in reversed(open_) if name in BLOCKS - WITHIN), -1)
            found.append(Line(text, max(len(text) - len(links), 0), own == "p" or own in HEADINGS, holder))

    at = 0
    for token in TOKEN.finditer(page):
        if not (open_ and open_[-1][1]):
            add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name in BLOCKS:
            end_line()
        if not name or name in VOID or token[4].endswith("/") and name not in BLOCKS:
            continue
        if token[2]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    if open_[i][1] and not (i and open_[i - 1][1]):
                        found += [Line()] * WINDOW
                    del open_[i:]
                    break
            continue
        outer = bool(open_) and open_[-1][1]
        if name in ("body", "main", "article") and not any(NAME.fullmatch(words[0]) for words in names(token[4])):
            outer = False  # an element before it was never closed; a "comment-body" belongs to the comments around it
        inside = any(n in ("article", "main") for n, _, _ in open_)
        aside = name in ASIDE or name == "header" and not inside or name in NAMEABLE and is_aside(token[4])
        if name != "body":
            open_.append((name, outer or aside, token.start()))
        elif open_:
            open_.clear()
    if not (open_ and open_[-1][1]):
        add(page[at:])
    end_line()
    return found


def surging(found: list[Line]) -> list[Line]:
    """The lines of main text by the page's own distribution of window sums."""
    sizes = [line.size for line in found]
    if not any(sizes):
        sizes = [len(line.text) for line in found]
    sums = [sum(sizes[max(i - WINDOW // 2, 0):i + WINDOW // 2 + 1]) for i in range(len(sizes))]
    half, typical = sum(sizes) / 2, 0
    for typical, size in sorted(zip(sums, sizes)):  # half of the text has this sum or less
        half -= size
        if half <= 0:
            break
    main, start = [False] * len(found), 0
    for i, total in enumerate([*sums, -1]):
        if total < typical / 4:
            if max(sums[start:i], default=-1) >= typical / 2:
                # A short line beside a long one has a large sum, too; it is looked at below.
                main[start:i] = [size * WINDOW >= typical / 4 for size in sizes[start:i]]
            start = i + 1

    rows = [i for i, line in enumerate(found) if line.text]
    for order in (rows, rows[::-1]):
        for before, i in zip(order, order[1:]):
            line = found[i]
            if main[before] and 2 * sizes[i] >= len(line.text) and (line.prose or line.holder == found[before].holder):
                main[i] = True
    last = None
    for at, i in enumerate(rows):
        if main[i]:
            if last is not None and len({found[j].holder for j in rows[last:at + 1]}) == 1:
                for j in rows[last:at]:
                    main[j] = True  # links between two parts of one text
            last = at
    return [line for line, own in zip(found, main) if own and line.text]


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by a space."""
    return " ".join(line.text for line in surging(lines(page or "")))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html)."""
    return computed(pages.select("page_id", "url", "html"), "html", "text string",
                    lambda found: [(main_text(p),) for p in found])
