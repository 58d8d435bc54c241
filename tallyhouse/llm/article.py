"""Extract the main article from page blocks that are not repeated across the site.

Reader comments, teasers and ads vary between pages, so duplicate detection misses them.
They are distinguished from the article by their markup and position.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Mapping, Sequence
from itertools import accumulate

from tallyhouse.llm.html_blocks import Block, Element, Outline, iter_self_and_ancestors

# Tags that provide structure within a text and are not treated as containers.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_MAX_LINK_DENSITY = 0.7
_REPEATED_WEIGHT = 1 / 16
# The first body with at least this fraction of the maximum weight is selected as the article.
_SHARE_BELOW_HEADLINE = 0.2
_SHARE_WITHOUT_HEADLINE = 0.5


def find_non_boilerplate_blocks(page: Outline) -> list[int]:
    """Return the indices of blocks not marked up as boilerplate (menus, ads, comments, etc.).

    Boilerplate markup is ignored on article wrappers, such as ``<div class="with-sidebar">``.
    """
    offsets = list(accumulate((len(block.text) for block in page.blocks), initial=0))
    first_by_tag = {
        e.tag: e for e in reversed(page.elements) if e.tag in ("article", "main", "h1")
    }
    boilerplate: set[int] = set()
    for element in (element for element in page.elements if element.furniture):
        contained_tags = {
            tag for tag, first in first_by_tag.items() if element.holds(first)
        }
        article_signals = (
            "article" in contained_tags or "main" in contained_tags,
            "h1" in contained_tags and element.tag != "header",
            2 * (offsets[element.stop] - offsets[element.first]) > offsets[-1],
        )
        if sum(article_signals) < 2:
            boilerplate.update(range(element.first, element.stop))
    return [index for index in range(len(page.blocks)) if index not in boilerplate]


class CandidateBlocks:
    """A page's candidate article blocks, identified by their ``indices``.

    Blocks ``repeated`` on other pages are down-weighted when locating the article, but retained
    if they fall inside it. ``bodies`` maps each container slot to the total weight of its
    paragraphs, in page order.
    """

    def __init__(
        self, page: Outline, indices: Sequence[int], repeated: Container[int] = ()
    ):
        self._page, self._numbers = page, indices
        self._weights = [0.0] * len(page.blocks)
        self._headlines: list[int] = []
        self._containers: dict[int, list[Element]] = defaultdict(list)
        self._below_headline: set[int] = set()
        self.bodies: Counter[int] = Counter()
        for index in indices:
            block = page.blocks[index]
            non_link_chars = max(len(block.text) - block.linked, 0)
            self._weights[index] = non_link_chars * (
                _REPEATED_WEIGHT if index in repeated else 1
            )
            if block.element.tag == "h1":
                self._headlines.append(index)
            elif not _is_link_heavy(block):
                container = _find_container(block)
                self._containers[container.slot].append(container)
                if self._headlines and container.slot not in self._below_headline:
                    # Reinsert the body so it is ordered by its first block below the headline.
                    self._below_headline.add(container.slot)
                    self.bodies[container.slot] = self.bodies.pop(container.slot, 0)
                self.bodies[container.slot] += self._weights[index]

    def article(self, site_weights: Mapping[int, float]) -> list[str]:
        """Return the article's block texts, given ``bodies`` summed over the site's pages.

        Prefer the ``article`` element containing the headline, then the one with the most text.
        If there is none, use the headline and the first body below it that meets the weight
        threshold, excluding link-heavy blocks.
        """
        indices = self._declared_article() or self._inferred_article(site_weights)
        return [self._page.blocks[index].text for index in indices]

    def _within(self, element: Element) -> list[int]:
        return [
            index for index in self._numbers if element.first <= index < element.stop
        ]

    def _declared_article(self) -> list[int]:
        cumsum = list(accumulate(self._weights, initial=0))
        articles = (
            element for element in self._page.elements if element.tag == "article"
        )
        weights = {
            e: weight for e in articles if (weight := cumsum[e.stop] - cumsum[e.first])
        }
        if not weights:
            return []
        with_headline = {
            e
            for i in self._headlines
            for e in iter_self_and_ancestors(self._page.blocks[i].element)
        }
        selected = max(
            weights, key=lambda article: (article in with_headline, weights[article])
        )
        # By HTML convention, nested article elements represent reader comments.
        replies = [
            e for e in weights if e.first > selected.first and e not in with_headline
        ]
        reply_indices = {
            index for reply in replies for index in range(reply.first, reply.stop)
        }
        return [index for index in self._within(selected) if index not in reply_indices]

    def _inferred_article(self, site_weights: Mapping[int, float]) -> list[int]:
        main_slots = [
            slot for slot in self.bodies if self._containers[slot][0].in_article
        ]
        slots = main_slots or list(self.bodies)
        below = [slot for slot in slots if slot in self._below_headline]
        if not slots:
            return self._headlines
        min_ratio = _SHARE_BELOW_HEADLINE if below else _SHARE_WITHOUT_HEADLINE
        cutoff = min_ratio * max(site_weights[slot] for slot in below or slots)
        containers = self._containers[
            next(s for s in below or slots if site_weights[s] >= cutoff)
        ]
        body = next(
            element
            for element in iter_self_and_ancestors(containers[0])
            if element.holds(containers[-1])
        )

        body_indices = self._within(body)
        headlines = set(self._headlines).intersection(body_indices)
        headline_above = (
            [] if headlines else [i for i in self._headlines if i < body.first][-1:]
        )
        return headline_above + [
            i
            for i in body_indices
            if i in headlines or not _is_link_heavy(self._page.blocks[i])
        ]


def _is_link_heavy(block: Block) -> bool:
    return block.linked > _MAX_LINK_DENSITY * len(block.text)


def _find_container(block: Block) -> Element:
    """Return the block's nearest enclosing container element, falling back to the root."""
    return next(
        element
        for element in iter_self_and_ancestors(block.element)
        if not element.parent
        or (
            element.tag not in _TEXT_TAGS
            and (element is not block.element or element.stop - element.first > 1)
        )
    )
