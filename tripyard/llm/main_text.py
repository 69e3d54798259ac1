"""Extract the article of a web page from its HTML.

The page is read into a tree of blocks. Each paragraph passes points for its
length and commas to the blocks around it, less for text that is mostly links.
The article is the article element around the best block, with siblings that
score well too, or on pages without one all that stands around the paragraphs,
less the containers at its edges that score next to nothing.
Menus, adverts, comments and the like are left out wherever they stand. Names
that only suggest such a part are not believed if much of the page's text
stands under them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A drawing or formula ends at its end tag, or where a block of the page starts if that was forgotten.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(?:svg|math|object)(?=[\s/])(?:[^>"'/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>"""
    r"|<(?P<drawn>svg|math)(?=[\s/>])[^>]*>(?:[^<]++|<!--.*?(?:-->|\Z)"
    r"|<(?P<inner>foreignobject|script|style)(?=[\s/>]).*?(?:</(?P=inner)\s*>|\Z)"
    r"|<(?!/(?P=drawn)\s*>|/?(?:p|div|h[1-6]|ul|ol|table|article|main|section|body)[\s/>]))*+(?:</(?P=drawn)\s*>)?"
    r"|<(?P<skipped>script|style|noscript|template|textarea|iframe|title|object)(?=[\s/>])[^>]*>.*?(?:</(?P=skipped)\s*>|\Z)"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|(?P<open_quote></?[a-z][^>]*>)|<[!?/][^>]*>", re.S | re.I)
#: The same for pages with many quotes left open: every tag ends at the next angle bracket.
UNQUOTED_TOKEN = re.compile(TOKEN.pattern.replace(r"""|"[^"]*+"|'[^']*+'""", "").replace(r"""[^>"']""", "[^>]")
                            .replace(r"""[^>"'/]""", "[^>/]"), re.S | re.I)
#: So many tags with open quotes make a page one of those.
OPEN_QUOTES = 20
#: A name and its value; read one after another, so that no value is taken for a name.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table
    tbody tfoot thead tr ul caption""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote li dd dt tr figcaption".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to an article.
LEFT_OUT = frozenset("nav footer aside form button select option dialog menu head fieldset search canvas".split())
#: Words in a class, id or role that mark such parts.
LEFT_OUT_WORDS = frozenset("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion
    banner comment comments disqus respond replies sidebar aside nav navbar navigation menu breadcrumb breadcrumbs footer
    foot masthead header notice notices cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription
    signup login share sharing social related recommended recommendations widget widgets toolbar pagination pager skip
    contentinfo complementary search tags disclaimer alert outbrain taboola paywall""".split())
#: Those of them that mark comments, adverts and the like, which may well be longer than the article.
STRONG_WORDS = frozenset("""comment comments disqus respond replies ad ads advert adverts advertisement advertising
    adsense sponsor sponsored promo promotion cookie cookies consent gdpr outbrain taboola""".split())
#: A start tag ends an open element of the first group that stands inside one of the second.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "option": ("option", "select")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}


@dataclass(slots=True)
class Block:
    tag: str
    parent: int
    out: bool
    marks: frozenset[str] = frozenset()
    sure: bool = False
    in_article: bool = False
    score: float = 0.0
    size: int = 0
    linked: int = 0


@dataclass
class Page:
    """The blocks of a page (parents first) and its pieces of text: block, text, characters inside links.

    Texts left out only for the names around them stand apart, in `doubted`.
    """

    blocks: list[Block] = field(default_factory=lambda: [Block("", -1, False)])
    texts: list[tuple[int, str, int]] = field(default_factory=list)
    doubted: list[tuple[int, str, int]] = field(default_factory=list)


def left_out_words(name: str) -> frozenset[str]:
    """The words in a class, id or role that mark menus, adverts, comments and the like."""
    return LEFT_OUT_WORDS.intersection(re.split(r"[^a-z]+", re.sub(r"\b(has|with|no|without)[-_]\w+", "", name)))


def is_left_out(tag: str, attributes: str, in_article: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element surely is no part of an article, and those of its names that suggest so."""
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True, frozenset()
    marks = []
    if attributes and tag not in ("html", "body"):
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "hidden" or (name == "aria-hidden" and value == "true") or \
                    (name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value)):
                return True, frozenset()
            if name in ("class", "id", "role") and tag not in HEADINGS and tag != "header":
                marks += [v for v in value.split() if left_out_words(v)]
    return False, frozenset(marks)


def wrong_marks(page: Page) -> frozenset[str]:
    """Names that suggest a menu, sidebar or the like, but hold a good part of the page's unlinked paragraphs.

    A quarter is enough, of the article elements or of the page; in the latter
    case the article elements must be tiny beside it. What is named like
    comments or adverts must be nearly all there is.
    """
    if not page.doubted:
        return frozenset()
    strong = {name for block in page.blocks for name in block.marks if not STRONG_WORDS.isdisjoint(left_out_words(name))}
    around: list[tuple[frozenset[str], bool]] = []
    in_articles = set()
    for block in page.blocks:
        names, in_article = around[block.parent] if around else (frozenset(), False)
        if block.marks:
            names |= block.marks
            if in_article:
                in_articles |= block.marks
        around.append((names, in_article or block.tag in ("article", "main")))
    held, held_in_articles, links = Counter(), Counter(), Counter()
    total = articles = others = 0
    for owner, text, linked in page.texts + page.doubted:
        names, in_article = around[owner]
        plain = len(text) - linked
        if strong.isdisjoint(names):
            others += plain
            articles += plain * in_article
        if len(text) < 25 or page.blocks[owner].tag in HEADINGS:
            continue
        total += plain
        for name in names:
            held[name] += plain
            held_in_articles[name] += plain * in_article
            links[name] += linked

    def is_wrong(name: str, size: int) -> bool:
        if size <= links[name]:
            return False
        if name in strong:
            return size >= 9 * others and size >= total / 2 and (not articles or name in in_articles)
        return held_in_articles[name] >= max(1, articles / 4) or \
            size >= total / 4 and (not articles or size > max(250, 4 * articles))

    return frozenset(name for name, size in held.items() if is_wrong(name, size))


def tokens(html: str) -> Iterator[re.Match]:
    """Tags, comments and elements without text of their own, in time that grows with the length of the page alone."""
    pattern, at, open_quotes = TOKEN, 0, 0
    while token := pattern.search(html, at):
        yield token
        at = token.end()
        if token["open_quote"]:
            open_quotes += 1
            if open_quotes == OPEN_QUOTES:
                pattern = UNQUOTED_TOKEN


def without_open_end(html: str) -> str:
    """The page with the text after its last tag spelled so that nothing there looks like one."""
    end = html.rfind(">") + 1
    comment = html.find("<!--", end)
    return html[:end] + html[end:comment if comment >= 0 else None].replace("<", "&lt;")


class OpenBlocks:
    """The blocks around the current place, and how deep those of each tag stand."""

    def __init__(self, blocks: list[Block]):
        self.blocks, self.stack, self.last = blocks, [0], blocks[0]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def __len__(self) -> int:
        return len(self.stack)

    def depth(self, tags: Iterable[str]) -> int:
        """Where the innermost open block with one of the tags stands; 0 if none is open."""
        return max((found[-1] for tag in tags if (found := self.depths.get(tag))), default=0)

    def open(self, block: Block) -> None:
        self.depths[block.tag].append(len(self.stack))
        if block.tag in BLOCKS:
            self.depths["any block"].append(len(self.stack))
        self.stack.append(len(self.blocks))
        self.blocks.append(block)
        self.last = block

    def close(self, depth: int) -> None:
        """End the block at this depth and all inside it."""
        while len(self.stack) > depth:
            tag = self.blocks[self.stack.pop()].tag
            self.depths[tag].pop()
            if tag in BLOCKS:
                self.depths["any block"].pop()
        self.last = self.blocks[self.stack[-1]]


def read_page(html: str, keep_forms: bool = False, wrong: frozenset[str] = frozenset()) -> Page:
    """Read HTML as found, with end tags missing or left over; names in `wrong` mark nothing."""
    excused = {name: left_out_words(name) for name in wrong}
    page = Page()
    around, parts, linked = OpenBlocks(page.blocks), [], 0
    in_link, at = False, 0
    html = without_open_end(html)

    def end_text() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                (page.doubted if around.last.out else page.texts).append((around.stack[-1], text, min(linked, len(text))))
            parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not around.last.sure:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if in_link:
                linked += len(text)

    for token in tokens(html):
        add(html[at:token.start()])
        at = token.end()
        closing, tag, attributes = token["closing"], token["tag"], token["attributes"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        if tag == "br" or tag in ("td", "th"):
            parts.append(" ")
        if closing:
            depth = around.depth([tag])
            if depth and (tag in BLOCKS or depth > around.depth(["any block"])):  # an inline element ends no block
                end_text()
                around.close(depth)
            continue
        starts_article = tag in ("article", "main")
        in_article = around.last.in_article
        sure, marks = is_left_out(tag, attributes, in_article)
        sure = sure and not (keep_forms and tag == "form")
        if excused and marks:
            fine = frozenset().union(*(excused[name] for name in marks if name in excused))
            marks = frozenset(name for name in marks if not left_out_words(name) <= fine)
        out = sure or bool(marks and not starts_article)  # an article stays one whatever it is called
        if tag in EMPTY:
            if tag == "hr":
                end_text()
            continue
        if tag not in BLOCKS and not out:
            continue
        end_text()
        if tag in BLOCKS and around.last.tag == "p":
            around.close(len(around) - 1)
        if tag in ENDS:
            ended, within = map(around.depth, ENDS[tag])
            if ended > within:
                around.close(ended)
        if starts_article and not out and not marks and not in_article:  # a menu or form around the article was never closed
            while len(around) > 1 and around.last.out:
                around.close(len(around) - 1)
        parent = around.last
        around.open(Block(tag, around.stack[-1], out or parent.out, marks if out else frozenset(), sure or parent.sure,
                          starts_article or parent.in_article))
    add(html[at:])
    end_text()
    return page


def score_blocks(page: Page) -> None:
    """Let every paragraph pass its points to the blocks around it, less at each level."""
    blocks = page.blocks
    for owner, text, linked in page.texts:
        blocks[owner].size += len(text)
        blocks[owner].linked += linked
        if len(text) < 25 or blocks[owner].tag in HEADINGS:
            continue
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        block = blocks[owner].parent if blocks[owner].tag in PARAGRAPHS else owner
        for share in (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12):
            if block < 0:
                break
            blocks[block].score += points * share
            block = blocks[block].parent
    for block in reversed(blocks[1:]):
        blocks[block.parent].size += block.size
        blocks[block.parent].linked += block.linked
    for block in blocks:
        block.score *= 1 - block.linked / max(1, block.size)


def common_parent(page: Page, best: int) -> int:
    """The smallest block around `best` and all unlinked headings and paragraphs; leaves out lists of links in it."""
    blocks = page.blocks
    pieces, holding, direct = [0] * len(blocks), [False] * len(blocks), set()
    pieces[best], holding[best] = 1, True
    for owner, text, linked in page.texts:
        tag = blocks[owner].tag
        if linked <= len(text) / 2 and (len(text) >= 25 or tag in HEADINGS or tag in ("p", "pre", "blockquote")):
            container = blocks[owner].parent if tag in PARAGRAPHS or tag in HEADINGS else owner
            pieces[container] += 1
            if tag not in HEADINGS:
                holding[container] = True
                direct.add(container)
    for i in range(len(blocks) - 1, 0, -1):
        pieces[blocks[i].parent] += pieces[i]
        holding[blocks[i].parent] |= holding[i]
    for i, block in enumerate(blocks):
        if i and not holding[i] and block.parent not in direct and block.linked > block.size / 2 and \
                block.tag not in PARAGRAPHS and block.tag not in HEADINGS and pieces[best] < pieces[0]:
            block.out = True
    return max(i for i, n in enumerate(pieces) if n == pieces[0])


def leave_out_edges(page: Page, root: int, best: int) -> None:
    """Leave out containers before the title and after the article that score next to nothing beside it.

    These are footers and notices without a telling name. Where no container
    holds most of the text, each may be a paragraph of the article: all stay.
    """
    blocks = page.blocks
    part = [-1] * len(blocks)  # the container right below the root that holds each block, or the root itself
    part[root] = root
    for i in range(root + 1, len(blocks)):
        above = blocks[i].parent
        part[i] = i if above == root and blocks[i].tag not in PARAGRAPHS | HEADINGS else part[above]
    sizes = Counter()
    for owner, text, linked in page.texts:
        if part[owner] >= 0 and not blocks[part[owner]].out:
            sizes[part[owner]] += len(text) - linked
    main = max(sizes, key=sizes.get, default=root)
    if 2 * sizes[main] <= sizes.total():
        return
    owners = [owner for owner, _, _ in page.texts if part[owner] in sizes]
    titled = {part[owner] for owner in owners if blocks[owner].tag in HEADINGS}
    enough = min(5, blocks[best].score / 10)
    for order, kept in ((owners, titled), (reversed(owners), set())):
        for owner in order:
            block = part[owner]
            if block in (root, main) or block in kept or blocks[block].score >= enough:
                break
            blocks[block].out = True


def article_blocks(page: Page) -> set[int]:
    """The article element around the best block and its good siblings, or else what is around all paragraphs."""
    blocks = page.blocks
    best = max(range(len(blocks)), key=lambda i: (blocks[i].score, -i))
    if not blocks[best].score:  # only short texts: take the article element, or else the whole page
        return {max((i for i, b in enumerate(blocks) if b.tag in ("article", "main") and not b.out),
                    key=lambda i: (blocks[i].size, -i), default=0)}
    around, block = [], best
    while block > 0:
        around.append(block)
        block = blocks[block].parent
    for name in ("article", "main"):
        named = [i for i in around if blocks[i].tag == name]
        if named:
            best = named[-1]
            break
    else:
        root = common_parent(page, best)
        leave_out_edges(page, root, best)
        return {root}
    enough = max(10, blocks[best].score / 5)
    chosen = {best}
    for i, block in enumerate(blocks):
        if i and block.parent == blocks[best].parent and not block.out:
            plain = block.linked < block.size / 4
            if block.score >= enough or (block.tag in HEADINGS and i < best) or \
                    (block.tag in PARAGRAPHS and block.size > 80 and plain):
                chosen.add(i)
    return chosen


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line, each with single spaces; empty if there is none."""
    if not html:
        return ""
    for keep_forms in (False, True):  # some pages stand in one form as a whole
        page = read_page(html, keep_forms)
        if wrong := wrong_marks(page):
            page = read_page(html, keep_forms, wrong)
        if page.texts or not re.search("<form", html, re.I):
            break
    score_blocks(page)
    chosen = article_blocks(page)
    inside = [False] * len(page.blocks)
    for i, block in enumerate(page.blocks):
        inside[i] = not block.out and (i in chosen or (i > 0 and inside[block.parent]))
    return "\n".join(text for owner, text, _ in page.texts if inside[owner])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """pages with text, the article of each row's html, and n_chars, its length in code points.

    A null or empty html, and one without an article, gives an empty text.
    Other columns stay; columns named text or n_chars are replaced. Rows are
    handled one by one, so repeated rows give repeated results.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    kept = [c for c in pages.columns if c.lower() not in ("text", "n_chars")]
    return pages.select(*kept, extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
