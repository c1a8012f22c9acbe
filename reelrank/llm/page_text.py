"""Main text of web pages by the consensus of each host.

Pages of a host share their layout.  Every page scores its containers by the prose in them and
votes, weighted by score, for their paths of tags and classes; then all pages of the host are
read again at the path that won.  One odd page cannot mislead itself, and no path is configured.
Text in several sections counts for the element around them, so that an article stays whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.joins import small
from reelrank.sources.tables import read_table

# Elements whose text is never part of an article.
LEFT_OUT = frozenset(
    "aside button canvas dialog footer head header iframe input label legend menu nav noscript object script select style svg template textarea".split()
)
# Words in a class, id or role that mark the same kinds of boxes.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsored subscribe".split()
)
# These also stand in longer names of the wrapper around a whole page, such as layout-sidebar or menu-open.
LAYOUT_NAMES = frozenset("menu nav navbar navigation sidebar".split())
# These are also subjects of texts, as in related-work: they mark a box alone or with words for a part of a page.
SUBJECT_NAMES = frozenset("disclaimer notice related share sharing social".split())
PART_NAMES = frozenset(
    "area article articles bar block box button buttons container content icon icons inner item items left link links list media news page "
    "pages panel post posts right row section site stories story top widget wrapper".split()
)
# Names such as has-sidebar and page-without-ads tell what is in or around an element, and category-social what it is about.
STATED = re.compile(r"(?<![a-z])(?:has|no|with|without|category|tag|topic)[-_]\S*")
WHOLE_PAGE = frozenset("html body main".split())
# These hold a whole page or article on some sites, and a search field, a comment or a teaser on others.
EITHER = frozenset("article form".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that hold text themselves; the element around them is the container.
TEXT_BLOCKS = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th tr ul".split())


def _marked(names: str) -> tuple[bool, bool]:
    """Whether class, id and role mark a box to leave out, and whether they may only tell the layout of a wrapper."""
    if LEFT_OUT_NAMES.isdisjoint(re.findall("[a-z]+", names)):
        return False, False
    words = [set(re.findall("[a-z]+", name)) for name in STATED.sub("", names).split()]
    marks = [name for name in words if name & LEFT_OUT_NAMES and (name & LEFT_OUT_NAMES - SUBJECT_NAMES or name <= SUBJECT_NAMES | PART_NAMES)]
    layout = all(name & LEFT_OUT_NAMES <= LAYOUT_NAMES and name - LEFT_OUT_NAMES for name in marks)
    return bool(marks) and not layout, bool(marks) and layout


class _Page(HTMLParser):
    """Pieces of text with the containers around them; unclosed and misplaced tags are tolerated."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, left out
        self.open_tags: dict[str, int] = defaultdict(int)
        # A path is told by its depth and a running checksum, so that deep pages take no more room than flat ones.
        self.parents, self.paths = [0], [0]
        self.depths = [0]
        self.articles = [0]  # nearest article element at or around each container, if any
        self.texts: list[tuple[int, str, bool]] = []  # container, text, inside a link
        self.unsure: list[int] = []  # containers that are either a box or a wrapper
        self.feed(html)
        self.close()
        self._leave_out_boxes()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1][1], " ", False))
        if tag in TEXT_BLOCKS and tag in ("p", "li", "dt", "dd", "td", "th", "tr"):
            self._close_same(tag)
        if tag in VOID:
            return
        _, container, left_out = self.open[-1]
        named = dict(attrs)
        box, unsure = (False, False) if tag in WHOLE_PAGE else _marked(" ".join(named.get(k) or "" for k in ("class", "id", "role")).lower())
        if tag == "form" or (tag in EITHER and box):
            box, unsure = False, True
        left_out = left_out or tag in LEFT_OUT or "hidden" in named or box
        if not left_out and (unsure or (tag not in INLINE and tag not in TEXT_BLOCKS)):
            # Numbers in class names differ from page to page.
            kind = ".".join([tag, *re.findall("[a-z]+", (named.get("class") or "").lower())])
            self.parents.append(container)
            self.depths.append(self.depths[container] + 1)
            self.paths.append(self.depths[-1] << 32 | crc32(kind.encode(), self.paths[container] & 0xFFFFFFFF))
            self.articles.append(len(self.articles) if tag == "article" else self.articles[container])
            container = len(self.paths) - 1
            if unsure:
                self.unsure.append(container)
        self.open.append((tag, container, left_out))
        self.open_tags[tag] += 1

    def _close(self, depth: int) -> None:
        for tag, _, _ in self.open[depth:]:
            self.open_tags[tag] -= 1
        del self.open[depth:]

    def _close_same(self, tag: str) -> None:
        """A new paragraph, item or cell ends the one before it in the same list, table or container."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return
            if self.open[depth][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1][1], " ", False))
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.texts.append((self.open[-1][1], data, self.open_tags["a"] > 0))

    def _inside(self, tops: set[int]) -> list[bool]:
        """Whether each container is one of ``tops`` or inside one."""
        inside = [False] * len(self.paths)
        for i, parent in enumerate(self.parents):
            inside[i] = i in tops or (i > 0 and inside[parent])
        return inside

    def _leave_out_boxes(self) -> None:
        """A wrapper holds most of the page's prose; all other containers named so are boxes."""
        if self.unsure:
            prose = self.prose(of_link=0)
            boxes = self._inside({i for i in self.unsure if 2 * prose[i] <= prose[0]})
            self.texts = [piece for piece in self.texts if not boxes[piece[0]]]

    def scores(self) -> dict[int, float]:
        """Characters of prose in each container, links counting against it, and half as many for the one around it."""
        scores: dict[int, float] = defaultdict(float)
        for container, text, linked in self.texts:
            length = len(text.strip()) * (-1 if linked else 1)
            scores[container] += length
            if container:
                scores[self.parents[container]] += length / 2
        return scores

    def prose(self, of_link: int = -1) -> list[int]:
        """Characters of prose in each container and all inside it, those of links counting ``of_link`` each."""
        sums = [0] * len(self.paths)
        for container, text, linked in self.texts:
            sums[container] += len(text.strip()) * (of_link if linked else 1)
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums

    def wholes(self) -> dict[int, int]:
        """For each path the nearest container that holds all prose there, or the article around that."""
        places, prose = defaultdict(list), self.prose()
        for i, path in enumerate(self.paths):
            places[path].append(i)
        wholes = {}
        for path, there in places.items():
            held = {i for i in there if prose[i] > 0} or set(there)
            while len(held) > 1:  # containers at one path are equally deep
                held = {self.parents[i] for i in held}
            (top,) = held
            wholes[path] = self.articles[top] or top
        return wholes

    def votes(self) -> dict[int, float]:
        """Share of the page's score for each path, given to the container that holds all prose there."""
        scores = {i: score for i, score in self.scores().items() if score > 0}
        total, wholes, votes = sum(scores.values()), self.wholes(), defaultdict(float)
        for i, score in scores.items():
            votes[self.paths[wholes[self.paths[i]]]] += score / total
        return votes

    def text(self, path: int | None) -> str:
        """Text of all containers at ``path`` and what lies around them, or else at the best path of the page."""
        wholes = self.wholes()
        if pd.isna(path) or path not in wholes:
            scores = self.scores()
            path = self.paths[max(scores, key=lambda i: (scores[i], -i), default=0)]
        inside = self._inside({wholes[path]})
        return " ".join("".join(text for container, text, _ in self.texts if inside[container]).split())


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by one space.  Null pages and pages without prose give an empty text.
    Pages without a host in their url vote together; repeated rows are read alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: dict[tuple[str, int], float] = defaultdict(float)
            for host, html in zip(batch["host"], batch["html"]):
                for path, share in _Page(html).votes().items():
                    votes[host, path] += share
            yield pd.DataFrame([(*key, score) for key, score in votes.items()], columns=["of_host", "path", "votes"])

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["" if html is None else _Page(html).text(path) for html, path in zip(batch["html"], batch["path"].astype("Int64"))]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=list(map(len, texts)))

    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    votes = hosted.where("html is not null").select("host", "html").mapInPandas(voted, "of_host string, path long, votes double")
    sums = votes.groupBy("of_host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    winners = small(sums.groupBy("of_host").agg(F.max(F.struct("votes", "path")).alias("best")).select("of_host", "best.path"))
    led = hosted.join(winners, F.col("host") == F.col("of_host"), "left").select("page_id", "url", "html", "path")
    return led.mapInPandas(extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return main_text(read_table(spark, folder, "pages"))
