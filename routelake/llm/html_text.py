"""Main text of web pages by consensus of each host's pages.

Every page scores its own containers and votes for the path of the best one: the
tags and classes from the body down, digits generalised. Pages of one host tend
to share a template, so the path with most votes is where the host keeps its
articles; every page is then read again at that path. A page without it keeps
its own best container. Text that most pages of a host repeat does not count for a
container, so a long "About us" column does not win over a short article. The
rest of the article or main element around the container, such as the headline, is
taken too, unless it is links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelake.llm.texts import map_texts
from routelake.operators.joins import DEFAULT_BROADCAST_BYTES, join_dimension, measure

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>"""
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: A tag or comment that the end of the page cuts off.
CUT_OFF = re.compile(r"<[a-z/!][^>]*\Z", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("article div main section td".split())
#: An opening tag ends an open element of its own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
DROPPED_TAGS = frozenset("aside button dialog footer form head nav select".split())
#: Names of what does not hold the article, even if it has article elements, as comments do, and of what may also name a layout around it.
EXTRAS = (
    "ads?|adverts?|advertisements?|advertising|sponsored|sponsors?|promos?|promotion|banner|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|"
    "breadcrumbs?|pagination|pager|comments?|replies|respond|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|login"
)
LAYOUTS = "menus?|nav|navbar|navigation|sidebars?|footer|search|widgets?"
#: Words that only say which one or where; any other word gives a class name another meaning, as in "no-sidebar".
QUALIFIERS = (
    "site|page|post|posts|article|entry|blog|main|primary|secondary|global|mobile|desktop|sticky|fixed|top|bottom|left|right|upper|lower|in|js|wp|google|"
    "area|wrap|wrapper|container|box|bar|block|section|row|column|col|inner|outer|list|items?|links?|buttons?|form|slot|unit|title|text|message|policy"
)
DROPPED_NAMES, EXTRA_NAMES = (
    re.compile(rf"(?<!\S)(?:(?:{QUALIFIERS}|\d+)[_-]+)*(?:{names})\d*(?:[_-]+(?:(?:{QUALIFIERS}|{EXTRAS}|{LAYOUTS})\d*|\d+))*(?!\S)", re.IGNORECASE)
    for names in (f"{EXTRAS}|{LAYOUTS}", f"{EXTRAS}|(?:{LAYOUTS})[_-]+(?:{EXTRAS})")
)
#: Elements that do not hold the article unless the main element is in them.
EXTRA_TAGS = frozenset("aside button dialog footer nav select".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
ARTICLE_NAMES = re.compile(r"article|content|post|entry|story|main|text", re.IGNORECASE)
#: How much more the text of a container counts that is, or is named like, an article.
NAMED = 1.5
#: How much of a block's length counts for each further container around it.
OUTWARD = 0.7
#: Pages of a host on which a text must stand, besides being on most of them, to count as repeated.
REPEATS = 3


def _dropped(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    """0 for what is read, 1 for what is left out unless most of the article is in it, 2 for what needs the main element for that."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    named = tag not in ("html", "body", "article", "main") and bool(DROPPED_NAMES.search(names))
    if tag in EXTRA_TAGS or attributes.get("role", "").lower() in DROPPED_ROLES or named and EXTRA_NAMES.search(names):
        return 2
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")
    return int(named or hidden or tag in DROPPED_TAGS or tag == "header" and not in_article)


class Page:
    """The text blocks of a page and the containers around them, without menus, adverts and the like.

    A form, a hidden element or one named like a sidebar may be wrapped around the
    whole article. If one holds most of the text of the page's article and main
    elements, or of all text where there are none, the page is read again with it.
    """

    def __init__(self, source: str) -> None:
        self._read(source, frozenset())
        if wrappers := self._wrappers():
            self._read(source, wrappers)

    def _wrappers(self) -> frozenset[int]:
        """Numbers of the left-out elements that hold the article."""
        for held in (self._article_text, self._all_text):
            for number in range(len(held) - 1, 0, -1):
                if self._left_out[number][1] < 2:
                    held[self._left_out[number][0]] += held[number]
            if held[0]:
                return frozenset(n for n in range(1, len(held)) if self._left_out[n][1] < 2 and 2 * held[n] > held[0])
        return frozenset()

    def _read(self, source: str, wrappers: frozenset[int]) -> None:
        self._keep = wrappers
        #: For each left-out element the one around it and whether it may hold the article; 0 is the page.
        self._left_out = [(0, 0)]
        #: Characters outside links by the left-out element they, or the article around them, are in.
        self._all_text, self._article_text, self._article_in = [0], [0], 0
        self.paths, self.parents, self.bonus = ["body"], [-1], [1.0]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters inside links
        self.told: set[int] = set()  # numbers of the blocks that are headings or say something outside links
        self._runs: list[str] = []
        self._says = False
        self._linked = 0
        self._at = 0
        self._open_tags: Counter[str] = Counter()
        stack: list[tuple[str, int, int]] = []  # tag, container around what follows, left-out element or 0
        position, last = 0, source.rfind(">") + 1
        for mark in MARKUP.finditer(source, 0, last):
            self._text(source[position : mark.start()], stack)
            unclosed = mark.end() == last and (mark[0].startswith("<!--") and not mark[0].endswith("-->") or mark[1] and not mark[0].rstrip("> \n").lower().endswith("</" + mark[1].lower()))
            position = len(source) if unclosed else mark.end()
            tag = (mark[3] or "").lower()
            if not tag:
                continue
            if tag in BLOCKS:
                self._end_block(stack)
            elif tag == "br":
                self._runs.append(" ")
            if mark[2]:
                while self._open_tags[tag]:
                    self._open_tags[name := stack.pop()[0]] -= 1
                    if name == tag:
                        break
            elif tag not in VOID:
                self._open(tag, mark[4], stack)
        self._text(CUT_OFF.sub("", source[position:]), stack)
        self._end_block(stack)

    def _text(self, raw: str, stack: list[tuple[str, int, int]]) -> None:
        if not raw:
            return
        left_out = stack[-1][2] if stack else 0
        if not self._open_tags["a"] and (n := len(raw.strip())):
            self._all_text[left_out] += n
            if (self._open_tags["article"] or self._open_tags["main"]) and self._left_out[left_out][1] < 2:
                self._article_text[self._article_in] += n
        if not left_out:
            run = html.unescape(raw)
            self._runs.append(run)
            if self._open_tags["a"]:
                self._linked += len(run)
            else:
                self._says = self._says or any(map(str.isalnum, run))

    def _end_block(self, stack: list[tuple[str, int, int]]) -> None:
        text = " ".join("".join(self._runs).split())
        if text:
            if self._says or self._open_tags["h1"] or self._open_tags["h2"]:
                self.told.add(len(self.blocks))
            self.blocks.append((stack[-1][1] if stack else 0, text, self._linked))
        self._runs, self._linked, self._says = [], 0, False

    def _open(self, tag: str, raw: str, stack: list[tuple[str, int, int]]) -> None:
        closes = CLOSES.get(tag, {"p"} if tag in BLOCKS else ())
        for depth in range(len(stack) - 1, -1, -1) if closes else ():
            if stack[depth][0] in closes:
                self._open_tags.subtract(t for t, _, _ in stack[depth:])
                del stack[depth:]
                break
            if stack[depth][0] in BLOCKS:
                break
        around, dropped = stack[-1][1:] if stack else (0, 0)
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(raw)} if raw.strip(" /") else {}
        in_article = bool(self._open_tags["article"] or self._open_tags["main"])
        if kind := _dropped(tag, attributes, in_article):
            self._left_out.append((dropped, max(kind, self._left_out[dropped][1])))
            self._all_text.append(0)
            self._article_text.append(0)
            if len(self._left_out) - 1 not in self._keep:
                dropped = len(self._left_out) - 1
        if tag in ("article", "main") and not in_article:
            self._article_in = dropped
        around_main = dropped if tag == "main" else 0
        while self._left_out[around_main][1] == 2:
            outer = self._left_out[around_main][0]
            self._left_out[around_main] = (outer, 1)
            around_main = outer
        if tag in CONTAINERS and not dropped:
            names = attributes.get("class", "").split()
            step = tag + "".join("." + re.sub(r"\d+", "#", n) for n in names[:1])
            self.paths.append(f"{self.paths[around]}/{step}")
            self.parents.append(around)
            own = tag in ("article", "main") or ARTICLE_NAMES.search(f"{attributes.get('class', '')} {attributes.get('id', '')}")
            self.bonus.append(NAMED if own else 1.0)
            around = len(self.paths) - 1
        stack.append((tag, around, dropped))
        self._open_tags[tag] += 1

    def scores(self, repeated: frozenset[bytes] = frozenset()) -> list[float]:
        """Text outside links, counted in full for the nearest container and less for those around it."""
        found = [0.0] * len(self.paths)
        for node, text, linked in self.blocks:
            share = 0.0 if repeated and text_key(text) in repeated else float(max(0, len(text) - linked))
            while node >= 0 and share:
                found[node] += share * self.bonus[node]
                node, share = self.parents[node], share * OUTWARD
        return found

    def best(self, path: str | None = None, repeated: frozenset[bytes] = frozenset()) -> int:
        """The container with the highest score, among those at ``path`` if there are any with text.

        Text that other pages repeat counts only where there is nothing else.
        """
        plain = self.scores()
        own = self.scores(repeated) if repeated else plain
        chosen = [n for n, p in enumerate(self.paths) if p == path and plain[n] > 0] or range(len(plain))
        return max(chosen, key=lambda n: (own[n], plain[n], -n))

    def _inside(self, containers: set[int]) -> list[bool]:
        inside: list[bool] = []
        for node, parent in enumerate(self.parents):
            inside.append(node in containers or parent >= 0 and inside[parent])
        return inside

    def _around(self, container: int) -> int:
        """The nearest article element that is or holds a container, else the main element, else the container."""
        found, node = container, container
        while node >= 0:
            tag = self.paths[node].rpartition("/")[2].partition(".")[0]
            if tag == "article":
                return node
            if tag == "main":
                found = node
            node = self.parents[node]
        return found

    def text(self, container: int) -> str:
        """The article that a container belongs to, in page order, one block per line.

        That is the container and the rest of the article or main element around
        it. Others at its path are further parts if they are in, or are named like, an
        article themselves; a side column may well have the same path. Outside the
        container, blocks that say nothing outside links are navigation.
        """
        own = self._inside({container})
        parts = {self._around(container)}
        for n, path in enumerate(self.paths):
            if path == self.paths[container]:
                around = self._around(n)
                if around != n or self.bonus[n] == NAMED:
                    parts.add(around)
        wide = self._inside(parts)
        return "\n".join(text for i, (node, text, _) in enumerate(self.blocks) if own[node] or wide[node] and i in self.told)


def text_key(text: str) -> bytes:
    """Eight bytes that stand for a block's text."""
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()


def host_of(url: Column) -> Column:
    """The host name of a URL in lower case; empty for null or a URL without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _decode(source: bytes | None) -> str:
    return (source or b"").decode("utf-8", "replace")


def _keys(packed: bytes | None) -> frozenset[bytes]:
    return frozenset(packed[i : i + 8] for i in range(0, len(packed), 8)) if packed else frozenset()


def repeated_texts(pages: DataFrame) -> DataFrame:
    """Blocks that stand on most pages of a host: ``host`` and their ``repeated`` keys, packed.

    ``pages`` has ``host`` and ``html``. A host has at most twice as many such
    blocks as its pages have on average.
    """

    def keys(sources: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([list({text_key(text) for _, text, _ in Page(_decode(s)).blocks}) for s in sources], pa.list_(pa.binary()))]

    blocks = map_texts(pages, ["host"], "html", [("keys", T.ArrayType(T.BinaryType()))], keys)
    # The empty key counts the pages themselves.
    counts = blocks.select("host", F.explode(F.concat("keys", F.array(F.lit(b"")))).alias("key")).groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
    often = counts.where(F.col("n") >= REPEATS).checkpoint()
    totals = often.where(F.octet_length("key") == 0).select("host", F.col("n").alias("pages"))
    most = often.where(F.octet_length("key") > 0).join(totals, "host").where("2 * n > pages")
    return most.groupBy("host").agg(F.unhex(F.array_join(F.sort_array(F.collect_list(F.hex("key"))), "")).alias("repeated"))


def _with_host_table(pages: DataFrame, table: DataFrame) -> DataFrame:
    """Join a table of one row per host to pages, by broadcast if its measured size allows."""
    known = table.withColumnRenamed("host", "known_host")
    return join_dimension(pages, known, "host", "known_host", measure(known).fits(DEFAULT_BROADCAST_BYTES), how="left").drop("known_host")


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of every host: ``host``, ``path`` and its ``votes``.

    ``pages`` has ``host``, ``html`` and the ``repeated`` texts of the host.
    """

    def vote(sources: list[bytes | None], repeated: list[bytes | None]) -> list[pa.Array]:
        read = [(Page(_decode(s)), _keys(r)) for s, r in zip(sources, repeated, strict=True)]
        return [pa.array([p.paths[p.best(None, r)] if p.blocks else None for p, r in read], pa.string())]

    ballots = map_texts(pages, ["host", "repeated"], "html", [("path", T.StringType())], vote, also=["repeated"]).where("path is not null")
    counts = ballots.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    won = counts.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("won"))
    return won.select("host", "won.path", "won.votes")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page: the id and url columns and ``text``, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out, character references decoded, white space inside a
    block turned into single spaces. Null and empty pages give an empty text;
    a page without tags is one block. Repeated rows stay repeated; an empty table
    gives no rows. Ties between paths go to the one that sorts last.
    """
    source = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"), host_of(F.col(f"`{url_col}`")).alias("host")
    )
    source = _with_host_table(source, repeated_texts(source).checkpoint())
    joined = _with_host_table(source, host_paths(source).select("host", "path").checkpoint())

    def read(sources: list[bytes | None], paths: list[str | None], repeated: list[bytes | None]) -> list[pa.Array]:
        texts = []
        for source, path, keys in zip(sources, paths, repeated, strict=True):
            page = Page(_decode(source))
            texts.append(page.text(page.best(path, _keys(keys))))
        return [pa.array(texts, pa.string())]

    out = map_texts(joined, ["id", "url", "path", "repeated"], "html", [("text", T.StringType())], read, also=["path", "repeated"])
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
