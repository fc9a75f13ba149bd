"""Heuristic scoring of a page's containers to separate main content from boilerplate."""

import re
import zlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import lru_cache

from playtally.llm.markup import HEADINGS, Container, parse_page

# Tags, and keywords in class names, ids and roles, that commonly identify each part of a page.
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert alert aside banner breadcrumb byline comment complementary consent contentinfo cookie"
    " copyright disclaimer discussion feedback foot footer gdpr legal login masthead menu meta modal nav navbar"
    " navigation newsletter notice notification pager pagination popup promo rail recommended related replies"
    " reply respond responses share sharing side sidebar signup social sponsor subscribe tags toolbar topbar"
    " trending widget".split()
)
# These stems also match inside longer words, such as "commentlist".
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|notice|promo|sidebar|sponsor"
)
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement promo share sponsored".split()
)
_HEADER_WORDS = frozenset("header head".split())
_ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
# Class names that describe a page's state or topic rather than the element.
_IGNORED_CLASS_PREFIXES = (
    "has-",
    "is-",
    "no-",
    "with-",
    "without-",
    "tag-",
    "category-",
)
# Elements used for text structure rather than page layout.
_TEXT_TAGS = HEADINGS.union(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody"
    " tfoot th thead tr ul".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
_MAX_PATH_CHARS = 400
# Fraction of a layout container's weight propagated to its parent, to favor the innermost container.
_SCORE_DECAY = 0.5
_SCORE_BOOST = 1.5


@lru_cache(maxsize=1024)
def _tokenize_names(names: str) -> frozenset[str]:
    filtered = " ".join(
        name for name in names.split() if not name.startswith(_IGNORED_CLASS_PREFIXES)
    )
    return frozenset(map(str.lower, _NAME_WORD.findall(filtered))).union(
        _BOILERPLATE_STEM.findall(filtered.lower())
    )


def _attribute_keywords(attributes: dict[str, str]) -> frozenset[str]:
    return _tokenize_names(
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
    )


@dataclass(slots=True)
class Region:
    """A container with statistics aggregated over its subtree."""

    container: Container
    path: str
    name: str
    words: frozenset[str]
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: int = 0
    weight: float = 0.0
    checksum: int = 0
    is_leaf: bool = True
    has_title: bool = False
    has_clutter: bool = False
    is_clutter: bool = False
    is_header: bool = False
    is_excluded: bool = False

    @property
    def is_text(self) -> bool:
        """Whether this is a text element, such as a paragraph or an unnamed section."""
        tag = self.container.tag
        return (
            tag in _TEXT_TAGS
            or self.is_leaf
            and not self.name
            or tag == "section"
            and not self.name
        )

    @property
    def score(self) -> float:
        """The depth-weighted length of non-link text, boosted for each article signal."""
        if self.is_excluded or self.container.tag in _TEXT_TAGS:
            return 0.0
        is_semantic = self.container.tag in ("article", "main")
        signals = (
            self.has_title
            + is_semantic
            + (is_semantic or not self.words.isdisjoint(_ARTICLE_WORDS)) / 2
        )
        return self.weight * _SCORE_BOOST**signals


class Layout:
    """The regions of a page. A region's ``path`` chains tags and first class names, with numbers masked."""

    def __init__(self, html: str):
        page = parse_page(
            html,
            lambda attributes: not _attribute_keywords(attributes).isdisjoint(
                _INLINE_BOILERPLATE_WORDS
            ),
        )
        self._blocks = page.blocks
        self.regions = [Region(page.containers[0], "body", "", frozenset())]
        for container in page.containers[1:]:
            name = ""
            keywords = frozenset()
            segment = container.tag
            if attributes := container.attributes:
                names = (
                    attributes.get("class", "").split()
                    or attributes.get("id", "").split()
                )
                name = " ".join(names)
                keywords = _attribute_keywords(attributes)
                segment += "." + _NUMBER.sub("*", names[0]) if names else ""
            path = f"{self.regions[container.parent].path}>{segment}"[-_MAX_PATH_CHARS:]
            self.regions.append(Region(container, path, name, keywords))
        self._add_up()

    def _add_up(self) -> None:
        for text, index, link_chars in self._blocks:
            region = self.regions[index]
            region.chars += len(text)
            region.link_chars += link_chars
            region.weight += len(text) - link_chars
            region.prose += (len(text) - link_chars) * (
                region.container.tag not in HEADINGS
            )
            region.checksum += zlib.crc32(text.encode())
            region.has_title = region.container.tag == "h1"
        page_prose = sum(region.prose for region in self.regions)
        for region in self.regions[:0:-1]:
            region.links += region.container.links
            self._classify(region, page_prose)
            parent = self.regions[region.container.parent]
            parent.is_leaf = False
            parent.has_clutter |= region.is_clutter or region.has_clutter
            if region.is_clutter:
                parent.has_title |= (
                    region.is_header
                    and region.has_title
                    and parent is not self.regions[0]
                )
                continue
            parent.chars += region.chars
            parent.link_chars += region.link_chars
            parent.links += region.links
            parent.prose += region.prose
            parent.weight += region.weight * (1 if region.is_text else _SCORE_DECAY)
            parent.checksum += region.checksum
            parent.has_title |= region.has_title
        for region in self.regions[1:]:
            region.is_excluded = (
                region.is_clutter or self.regions[region.container.parent].is_excluded
            )

    @staticmethod
    def _classify(region: Region, page_prose: int) -> None:
        tag = region.container.tag
        has_boilerplate_name = (
            tag in _BOILERPLATE_TAGS
            or tag not in HEADINGS
            and not region.words.isdisjoint(_BOILERPLATE_WORDS)
        )
        # An article's wrapper is often named after adjacent boilerplate, as in "content-sidebar".
        wraps_article = region.prose > page_prose * (
            0.3 if region.has_title else 0.9 if region.has_clutter else 1
        )
        is_menu = (
            region.links > 2 and region.link_chars > 0.8 * region.chars and tag != "p"
        )
        is_header = (
            tag == "header"
            or tag not in _TEXT_TAGS
            and not region.words.isdisjoint(_HEADER_WORDS)
        )
        region.is_header = is_header and not has_boilerplate_name
        region.is_clutter = (
            is_menu or is_header or has_boilerplate_name and not wraps_article
        )

    def candidates(self, template_paths: Collection[str] = ()) -> list[Region]:
        """Return the candidate article regions in descending order of score."""
        scored = (
            region
            for region in reversed(self.regions)
            if region.score and region.path not in template_paths
        )
        return sorted(scored, key=lambda region: -region.score)

    def _chosen(
        self, path_votes: Mapping[str, int], template_paths: Collection[str]
    ) -> list[Region]:
        """Select the region with the highest vote-weighted score, plus any sharing its path and non-empty name."""
        eligible = [region for region in self.regions if not region.is_excluded]
        candidates = [
            region for region in eligible if region.path in path_votes
        ] or self.candidates(template_paths)[:1]
        if not candidates:
            return []
        best = max(
            candidates, key=lambda region: region.score * path_votes.get(region.path, 1)
        )
        return [
            region
            for region in eligible
            if region.path == best.path and region.name == best.name != ""
        ] or [best]

    def article(
        self, path_votes: Mapping[str, int], template_paths: Collection[str]
    ) -> str:
        """Return the headline and the text of the selected regions, excluding boilerplate and templates."""
        selected_ids = set(map(id, self._chosen(path_votes, template_paths)))
        in_article, in_header, dropped = [], [], []
        for index, region in enumerate(self.regions):
            parent = region.container.parent
            is_root = index == 0 or id(region) in selected_ids
            is_boilerplate = (
                region.is_clutter
                and not region.is_header
                or region.path in template_paths
            )
            in_article.append(
                id(region) in selected_ids or index > 0 and in_article[parent]
            )
            in_header.append(not is_root and (region.is_header or in_header[parent]))
            dropped.append(not is_root and (is_boilerplate or dropped[parent]))
        headline, texts = [], []
        for text, index, link_chars in self._blocks:
            tag = self.regions[index].container.tag
            if dropped[index]:
                continue
            if in_article[index] and (tag in HEADINGS or not in_header[index]):
                texts.append(text)
                headline = [] if tag == "h1" else headline
            elif (
                tag == "h1"
                and not texts
                and not link_chars
                and self._is_headline(index, in_header)
            ):
                headline = [text]
        return "\n\n".join(headline + texts if texts else [])

    def _is_headline(self, index: int, in_header: list[bool]) -> bool:
        """Return whether an ``h1`` is the headline. In a non-article header it is treated as the site name."""
        if not in_header[index]:
            return True
        while in_header[index]:
            index = self.regions[index].container.parent
        ancestor = self.regions[index]
        return ancestor.container.tag in (
            "article",
            "main",
        ) or not ancestor.words.isdisjoint(_ARTICLE_WORDS)
