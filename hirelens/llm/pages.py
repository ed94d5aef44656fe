"""Main text of web pages by site style trees.

Every page is parsed into blocks of text, each with its place in the page: the
path of elements and classes that lead to it.  The pages of a host are merged
into one tree of such places.  A place whose text is the same on page after page
carries little information; its importance is one minus the mean entropy of
its texts over the pages, joined with how much the layout around it varies.
Blocks at places of low importance are dropped, besides those whose elements or
classes say what they are: menus, forms, adverts, comments and the like.  Inside
an article all else stays, as headings like "Ingredients" repeat there too.

The trees are counts per place, so a host with a third of all pages is added up
like any other before it is joined.  Copies of a page count once, or they would
make its own text look like a repeated branch.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hirelens.llm.texts import map_values, or_empty, store

# Blocks below this importance are dropped where a host has enough pages to tell.
LEAST_IMPORTANCE = 0.2
FEWEST_PAGES = 8
# Weight of a block's own texts against the layout around it.
OWN_WEIGHT = 0.9

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark picture q rp rt ruby "
             "s samp small source span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp noembed noframes template svg".split())
SKIPPED = set("nav footer aside form button select dialog menu head object canvas audio video map".split())
# Elements that end a paragraph, or an element of their own kind, left open before them.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
# An element with one of these names as a whole class or id is no part of the text.
MARKED = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|notification|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|widget|ads?[_-](?:banner|box|container|slot|unit|wrapper)|"
    r"comments?[_-](?:\d+|area|form|list|section|thread)|(?:article|entry|page|post|reader|user)[_-]comments?|"
    r"advert\w*[_-]\w+|(?:cookies?|consent|gdpr)[_-](?:banner|bar|consent|message|notice|popup)|"
    r"disqus[_-]thread|newsletter[_-](?:form|signup)|related[_-](?:articles|links|posts|stories)|"
    r"(?:main|site)[_-](?:footer|menu|nav|navigation)|(?:share|social)[_-](?:bar|buttons|icons|links)|widget[_-]area)"
    r"(?:$|\s)", re.I)
# These name the top of a site, but inside an article its headline.
TOP = re.compile(r"(?:^|\s)(?:banner|header|masthead|site[_-]header)(?:$|\s)", re.I)
MARKED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""")
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?(?=[\s/"']|$)""", re.I)
_SPACE = re.compile(r"\s+")


class PageParser:
    """Splits a page into blocks: path, path around it, whether inside an article, and text.

    Some pages stand as a whole in a form or an element with a misleading class.
    So articles in such elements are held back, and count if the page has no
    other article and less text elsewhere.  Of several articles the longest counts;
    the others are teasers.
    """

    def __init__(self):
        # Path, name, whether skipped, number of the article around it, and where its blocks go;
        # None where an article inside a skipped element is skipped too.
        # Articles are numbered from 2; 0 stands for none, and 1 for the main part outside of articles.
        self.blocks: list[tuple[str, str, int, str]] = []
        self.held: list[tuple[str, str, int, str]] = []
        self.stack: list[tuple[str, str, bool, int, list | None]] = [("", "", False, 0, self.blocks)]
        self.opened: Counter[str] = Counter()
        self.articles = 1
        self.parts: list[str] = []

    def parse(self, html: str) -> list[tuple[str, str, bool, str]]:
        place, size = 0, len(html)
        while place < size:
            start = html.find("<", place)
            if start < 0:
                start = size
            if start > place and not self.stack[-1][2]:
                self.parts.append(html[place:start])
            if start == size:
                break
            place = self._markup(html, start)
        self._end_block()
        size = lambda blocks: sum(len(text) for *_, text in blocks)
        if not any(article for _, _, article, _ in self.blocks) and size(self.held) > size(self.blocks):
            self.blocks += self.held
        length = Counter()
        for _, _, article, text in self.blocks:
            length[article] += len(text) * (article > 1)
        longest = max(length, key=length.get, default=0)
        return [(path, around, article > 0, text) for path, around, article, text in self.blocks
                if article < 2 or article == longest]

    def _markup(self, html: str, start: int) -> int:
        """Handle what begins with ``<`` and return where it ends."""
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            return len(html) if end < 0 else end + 3
        if html[start + 1:start + 2] in ("!", "?"):
            end = html.find(">", start)
            return len(html) if end < 0 else end + 1
        tag = _TAG.match(html, start)
        if not tag:
            if not self.stack[-1][2]:
                self.parts.append("<")
            return start + 1
        closing, name, attributes = tag.groups()[:3] if tag[2] else tag.groups()[3:]
        name = name.lower()
        if closing:
            self._close({name})
            return tag.end()
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, tag.end())
            return end.end() if end else len(html)
        self._open(name, attributes)
        return tag.end()

    def _open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.parts.append(" ")
        if name in VOID and name in INLINE:
            return
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        marks = f"{found.get('class', '')} {found.get('id', '')}"
        if name not in INLINE:
            self._end_block()
            self._close(CLOSES.get(name, {"p"}), within={"table", "ul", "ol", "dl", "div", "article", "section", "blockquote"})
        if name in VOID:
            return
        path, _, skipped, article, target = self.stack[-1]
        role = found.get("role", "").lower()
        scope = name in ("article", "main") or role in ("article", "main")
        if "hidden" in found or name in SKIPPED and name != "form":
            skipped, target = True, None
        elif skipped and scope and target is not None:
            skipped = False
        elif not skipped and (name == "form" or role in MARKED_ROLES or (name == "header" and not article) or (
                name not in ("html", "body") and not scope and bool(
                    MARKED.search(marks) or not article and TOP.search(marks)))):
            skipped, target = True, None if article else self.held
        inner = f"{path}/{name}.{found.get('class', '')}" if name not in INLINE else path
        if article < 2 and "article" in (name, role):
            self.articles += 1
            article = self.articles
        self.stack.append((inner, name, skipped, article or int(scope), target))
        self.opened[name] += 1

    def _close(self, names: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element among ``names``, unless one of ``within`` encloses it."""
        if not any(map(self.opened.get, names)):
            return
        inline = names <= INLINE
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self.stack[depth][1]
            if name in names:
                if name not in INLINE:
                    self._end_block()
                self.opened.subtract(entry[1] for entry in self.stack[depth:])
                del self.stack[depth:]
                return
            if name in within or inline and name not in INLINE:
                return

    def _end_block(self) -> None:
        if self.parts:
            text = _SPACE.sub(" ", unescape("".join(self.parts))).strip()
            if text:
                # Text never comes from a skipped element, but may end inside an inline one.
                path, _, _, article, target = next(entry for entry in reversed(self.stack) if entry[1] not in INLINE)
                target.append((path, path.rpartition("/")[0], article, text))
            self.parts = []


def _number(*parts: str) -> int:
    """A signed 64-bit hash."""
    return (xxh3_64_intdigest("\n".join(parts).encode("utf-8", "surrogatepass")) ^ 1 << 63) - (1 << 63)


BLOCKS = ("_blocks array<struct<place:long,article:boolean,text:string>>, "
          "_seen array<struct<place:long,around:long,feature:long,layout:long>>, _content long")


def parse_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add to each page its host, blocks and their hash, and once per place and text what the trees count."""
    def make():
        def work(values: list[str]) -> list:
            blocks, seen, contents = [], [], []
            for value in values:
                found = PageParser().parse(value)
                layout: dict[str, list[str]] = {}
                for path, around, _, _ in found:
                    layout.setdefault(around, []).append(path)
                shapes = {around: _number(*dict.fromkeys(paths)) for around, paths in layout.items()}
                blocks.append([{"place": _number(p), "article": article, "text": text} for p, _, article, text in found])
                seen.append([{"place": _number(p), "around": _number(a), "feature": _number(t), "layout": shapes[a]}
                             for p, a, t in dict.fromkeys((p, a, t) for p, a, _, t in found)])
                contents.append(_number(*[part for path, _, _, text in found for part in (path, text)]))
            return [blocks, seen, contents]
        return work

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1),
                              F.lit("")))
    source = pages.select("page_id", "url", host.alias("_host"), or_empty(html).alias("_html"))
    return map_values(source, ["page_id", "url", "_host"], "_html", BLOCKS, make)


def unimportant_places(parsed: DataFrame) -> DataFrame:
    """``_host`` and ``_low``, the places of the host's tree whose blocks carry little information."""
    seen = parsed.select("_host", F.inline("_seen"))
    different = parsed.select("_host", "_content", "_seen").dropDuplicates(["_host", "_content"])
    # How many different pages show a text at a place, or a layout around it; null stands for any.
    rows = different.select("_host", F.explode(F.array_distinct(F.flatten(F.transform("_seen", lambda s: F.array(
        F.struct(s.place.alias("place"), F.lit(None).cast("long").alias("feature")),
        F.struct(s.place.alias("place"), s.feature.alias("feature")),
        F.struct(s.around.alias("place"), F.lit(None).cast("long").alias("feature")),
        F.struct(s.around.alias("place"), s.layout.alias("feature"))))))).alias("row")).select("_host", "row.*")
    counts = rows.groupBy("_host", "place", "feature").agg(F.count(F.lit(1)).cast("double").alias("n"))
    any_text, n = F.col("feature").isNull(), F.col("n")
    places = counts.groupBy("_host", "place").agg(
        F.max(F.when(any_text, n)).alias("pages"), F.avg(F.when(~any_text, F.log(n))).alias("shared"),
        F.sum(F.when(~any_text, n * F.log(n))).alias("spread")).where(F.col("pages") >= FEWEST_PAGES)
    own = places.select("_host", "place", (1 - F.col("shared") / F.log("pages")).alias("own"))
    layout = places.select("_host", F.col("place").alias("around"), F.greatest(
        F.lit(0.0), 1 - F.col("spread") / (F.col("pages") * F.log("pages"))).alias("layout"))
    edges = seen.select("_host", "place", "around").distinct()
    importance = OWN_WEIGHT * F.col("own") + (1 - OWN_WEIGHT) * F.col("layout")
    low = edges.join(own, ["_host", "place"]).join(layout, ["_host", "around"]).where(importance < LEAST_IMPORTANCE)
    return low.groupBy("_host").agg(F.collect_set("place").alias("_low"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``, the main text of every page, blocks parted by an empty line.

    A page with an article keeps to it.  Character references are decoded and
    white space inside a block becomes one space.  Broken markup is read as far
    as it goes; a null, empty or blank page has the empty text.  Rows may repeat,
    pages without an address count as one host, and other columns are ignored.
    """
    parsed = store(parse_pages(pages), "page-blocks")
    low = store(unimportant_places(parsed), "style-trees")
    blocks = F.filter("_blocks", lambda b: ~F.coalesce(F.array_contains("_low", b.place), F.lit(False)))
    article = F.filter("_blocks", lambda b: b.article)
    return parsed.drop("_seen", "_content").join(low, "_host", "left").select("page_id", "url", F.array_join(F.transform(
        F.when(F.exists("_blocks", lambda b: b.article), article).otherwise(blocks), lambda b: b.text), "\n\n").alias("text"))
