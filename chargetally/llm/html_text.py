"""Extract the main text of web pages using line-based text density.

Stripping the markup leaves one line per text block, and blank lines at container boundaries. The sum of
line lengths over a sliding window rises sharply where body text begins and drops to zero where it ends
(Chen, "General web page text extraction based on the line-block distribution function", 2010).
The text between the article's first rise and its last drop is kept.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.llm.arrays import slice_batches
from chargetally.llm.corpus import text_or_empty
from chargetally.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    ParsedPage,
)

_HEADLINE_BONUS = 8
_ARTICLE_WORD = re.compile("article|entry|post|story", re.IGNORECASE)


class TextRegion(NamedTuple):
    """A range of lines [`first`, `stop`) with nonzero text density, its peak window sum and its total text length."""

    first: int
    stop: int
    peak: int
    length: int


def find_text_regions(
    distribution: Sequence[tuple[int | None, int]], window: int
) -> Iterator[TextRegion]:
    """Split (line number, length) pairs into regions wherever the rolling sum over `window` lines drops to zero."""
    cumsum = [0, *accumulate(length for _, length in distribution)]
    sums = [
        cumsum[min(start + window, len(distribution))] - cumsum[start]
        for start in range(len(distribution))
    ]
    for has_text, indices in groupby(
        range(len(distribution)), key=lambda i: sums[i] > 0
    ):
        if has_text:
            non_empty = [i for i in indices if distribution[i][1]]
            first, last = non_empty[0], non_empty[-1]
            peak, length = max(sums[first : last + 1]), cumsum[last + 1] - cumsum[first]
            yield TextRegion(
                distribution[first][0], distribution[last][0] + 1, peak, length
            )


def _is_menu(line: Line) -> bool:
    if line.linked <= 2 * line.unlinked or line.element.tag in HEADING_TAGS:
        return False
    return line.element.tag != "p" or (line.links > 1 and not line.unlinked)


def _is_article_header(element: Element) -> bool:
    in_article = element.parent.tag in (
        "article",
        "main",
        "section",
    ) or _ARTICLE_WORD.search(element.label)
    return element.furniture == {"header"} and bool(in_article)


class _Layout:
    """The text length and container of each line in a page. Boilerplate and menu lines have length zero."""

    def __init__(self, page: ParsedPage):
        self.lines = page.lines
        self.elements = page.elements
        self._title = page.title
        self._set_lengths(
            [0 if _is_menu(line) else max(1, line.unlinked) for line in self.lines]
        )
        self._box = {}
        excluded = set()
        headings_only = set()
        for element in reversed(self.elements):
            parent = element.parent
            self._box[element] = (
                element if element.tag in CONTAINER_TAGS else self._box[parent]
            )
            is_boilerplate = element.furniture and not self._wraps_article(element)
            if is_boilerplate and _is_article_header(element):
                headings_only.add(element)
            elif is_boilerplate:
                excluded.add(element)
            for flagged in (excluded, headings_only):
                if parent in flagged:
                    flagged.add(element)
        excluded.update(
            element for element in headings_only if element.tag not in HEADING_TAGS
        )
        self._set_lengths(
            [
                length * (line.element not in excluded)
                for line, length in zip(self.lines, self.lengths)
            ]
        )

    def _set_lengths(self, lengths: list[int]) -> None:
        self.lengths, self._reached = lengths, [0, *accumulate(lengths)]
        headings = [
            (n, line)
            for n, line in enumerate(self.lines)
            if lengths[n] and line.element.tag in HEADING_TAGS
        ]
        # The headline is the heading that makes up most of the page title. Fall back to any h1 if none does.
        self._titled = {
            n
            for n, line in headings
            if 2 * len(line.text) > len(self._title) and line.text in self._title
        }
        headlines = self._titled or {
            n for n, line in headings if line.element.tag == "h1"
        }
        self._headlines = [0, *accumulate(n in headlines for n in range(len(lengths)))]

    def length_of(self, element: Element) -> int:
        return self._reached[element.stop] - self._reached[element.first]

    def has_headline(self, first: int, stop: int) -> bool:
        return self._headlines[stop] > self._headlines[first]

    def _wraps_article(self, element: Element) -> bool:
        """Check whether `element` wraps the article, as a form, unclosed header or sidebar-named container may."""
        return (
            self.has_headline(element.first, element.stop)
            and 2 * self.length_of(element) > self._reached[-1]
        )

    def box_of(self, line: int) -> Element:
        """Return the line's container, treating a single-line element as a paragraph of its parent."""
        element = self.lines[line].element
        return self._box[
            (
                element.parent
                if element.stop - element.first == 1 and element.parent
                else element
            )
        ]

    def scope(self) -> Element:
        """Return the best `main` or `article` element, ignoring teasers and falling back to the whole page."""
        scope = self.elements[-1]
        for tag in ("main", "article"):
            matches = (
                e
                for e in self.elements
                if e.tag == tag and scope.first <= e.first and e.stop <= scope.stop
            )
            ranked = (
                (self.has_headline(e.first, e.stop), self.length_of(e), e)
                for e in matches
            )
            has_headline, length, best = max(
                ranked, key=lambda rank: rank[:2], default=(False, 0, None)
            )
            if has_headline or 4 * length > self.length_of(scope):
                scope = best
        return scope

    def distribution(self, scope: Element, window: int) -> list[tuple[int | None, int]]:
        """Return (line number, length) pairs, skipping boilerplate and adding `window` blanks between containers."""
        series, container = [], None
        for line_no in range(scope.first, scope.stop):
            if self.lengths[line_no] or _is_menu(self.lines[line_no]):
                if container is not (container := self.box_of(line_no)):
                    series += [(None, 0)] * window
                series.append((line_no, self.lengths[line_no]))
        return series

    def _is_headed(self, region: TextRegion, prev: TextRegion | None) -> bool:
        """Check whether the region contains the headline or directly follows it."""
        follows_headline = prev is not None and self.has_headline(
            prev.stop - 1, prev.stop
        )
        return follows_headline or self.has_headline(region.first, region.stop)

    def _frame(
        self, container: Element, scope: Element, window: int, min_density: int
    ) -> Element:
        """Expand a body container to include its headline and sibling sections, or a header to include its body."""
        sibling_counts = Counter(
            (element.parent, element.tag, element.label) for element in self.elements
        )
        while container is not scope and (parent := container.parent):
            if self.has_headline(container.first, container.stop):
                is_short = (
                    self.length_of(container) - self.lengths[container.first]
                    < min_density
                )
                should_expand = (
                    is_short
                    and parent.first == container.first
                    and parent.tag != "body"
                )
            else:
                start = max(parent.first, container.first - window)
                should_expand = (
                    self.length_of(parent) == self.length_of(container)
                    or (
                        (container.tag == "section" or container.label)
                        and sibling_counts[parent, container.tag, container.label] > 1
                    )
                    or (
                        self.has_headline(start, container.first)
                        and not any(map(_is_menu, self.lines[start : container.first]))
                    )
                )
            if not should_expand:
                break
            container = parent
        return container

    def surge_and_dive(
        self, regions: list[TextRegion], scope: Element, window: int, min_density: int
    ) -> tuple[int, int]:
        """Infer the article's half-open line range when the markup does not identify it.

        Only dense regions in the same enclosing element as the longest text under a headline are used.
        """
        headline_regions = {
            region
            for region, prev in zip(regions, [None, *regions])
            if self._is_headed(region, prev)
        }
        threshold = min(min_density, max(region.peak for region in regions))
        candidates = [
            region
            for region in regions
            if region.peak >= threshold or region in headline_regions
        ]
        lengths = Counter()
        headline_containers = {self.box_of(region.first) for region in headline_regions}
        for region in candidates:
            lengths[self.box_of(region.first)] += region.length

        def score(container: Element) -> tuple[bool, int]:
            has_headline = container in headline_containers
            return has_headline and bool(self._titled), lengths[container] * (
                _HEADLINE_BONUS if has_headline else 1
            )

        article = self._frame(max(lengths, key=score), scope, window, min_density)
        sections = [
            region for region in regions if self.box_of(region.first).tag == "section"
        ]
        selected = sorted(
            region
            for region in candidates + sections
            if article.first <= region.first < article.stop
        )
        lead_lines = range(selected[0].first, selected[0].stop)
        return (
            next(
                (line for line in lead_lines if self.has_headline(line, line + 1)),
                lead_lines[0],
            ),
            selected[-1].stop,
        )


def main_text(html: str, window: int = 3, min_density: int = 80) -> str:
    """Return the article text, one block per line. `min_density` is characters per window, capped at the page peak."""
    page = ParsedPage(html)
    if not page.lines:
        return ""
    layout = _Layout(page)
    scope = layout.scope()
    regions = list(find_text_regions(layout.distribution(scope, window), window))
    if not regions:
        return ""
    # Inside an <article> element, keep every region regardless of density.
    is_article = scope.tag == "article"
    first, stop = (
        (regions[0].first, regions[-1].stop)
        if is_article
        else layout.surge_and_dive(regions, scope, window, min_density)
    )
    return "\n".join(
        page.lines[line_no].text
        for line_no in range(first, stop)
        if layout.lengths[line_no]
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, min_density: int = 80
) -> DataFrame:
    """Return each row's `page_id`, `url`, the main `text` of its `html`, and `n_chars`, the length in code points.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and user comments. Character references are decoded, whitespace within a block is collapsed,
    and blocks are joined with newlines. No shuffle is required.

    Null or empty pages, and pages without an article, produce empty text. Pages are parsed in full,
    regardless of length or unbalanced tags. Null ids and duplicate rows are passed through. Other columns
    are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [
                main_text(html.decode(errors="replace"), window, min_density)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("html")
    )
    schema = input_df.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return input_df.mapInArrow(extract_batches, schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )
