"""Extract the main text of web pages using the line-block text density distribution.

Once the markup is stripped, an article is a run of long lines surrounded mostly by blank lines.
The sliding-window sum of line lengths rises sharply where the article begins and drops to zero
where it ends. Pages are processed independently, so the job is a single scan with no shuffle.
"""

from collections.abc import Callable
from itertools import groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from curbline.llm.batches import configure_workers, text_or_empty, text_ranges, to_list
from curbline.llm.markup import HEADINGS, Element, Line, parse_page_lines

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
# Score multiplier for text under a headline, counted once for each of its first few paragraphs.
# Other text must be that many times as long to be selected as the article.
_HEADLINE_FACTOR = 4
_MAX_BOOSTED_PARAGRAPHS = 3
# Teasers and comments are also tagged as articles, so a semantic tag alone only breaks near ties.
_SEMANTIC_TAG_FACTOR = 1.5
_SEMANTIC_ELEMENT_GETTERS = (attrgetter("main"), attrgetter("article"))
# Maximum number of lines that accompany a headline, such as a category, a subtitle and a date.
_HEAD_LINES = 3
# A shorter line that is not a sentence may be an author name or a date.
_BYLINE_CHARS = 60
_ITEM_TAGS = frozenset("dd dt li td th".split())
_ROOT_TAGS = ("body", "html", "")


class _TextRegion(NamedTuple):
    """A contiguous range of lines with non-zero window sums.

    A range that spans different ``<main>`` or ``<article>`` elements is split into regions that
    are scored separately but share the same peak.
    """

    first: int
    stop: int
    peak: int
    weight: int
    container: Element
    headed: bool
    boxed: bool
    main: Element | None
    article: Element | None


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> DataFrame:
    """Replace ``html`` with the page's main ``text`` and its length in code points, ``n_chars``.

    Returns one row per input row, including duplicates. Null or empty HTML and pages with no main
    text yield an empty string. Pages are never truncated. If two articles tie, the first is used.
    Existing ``text`` and ``n_chars`` columns are overwritten; all other columns are preserved,
    including nulls. Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        html_pages = (
            page for rows in text_ranges(html) for page in to_list(html[rows])
        )
        return pa.array(
            [main_text(page, window, surge) for page in html_pages], pa.string()
        )

    configure_workers(pages.sparkSession)
    extracted_df = pages.withColumn("text", extract(text_or_empty("html"))).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(
    html: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text blocks from the article's first region to its last, joined by spaces.

    The article consists of the page's highest-scoring region and the other regions in the same
    ``<article>`` element. It also includes regions whose window sums reach the ``surge`` density
    threshold if they are its lead, are in the same or a matching container, or continue under the
    same headline. Text from one ``<article>`` never continues into another.
    """
    lines = _pad_container_boundaries(
        _remove_boilerplate(parse_page_lines(html)), window
    )
    regions = _find_text_regions(lines, window, surge)
    if not regions:
        return ""
    best_region = _select_best_region(regions, surge)
    leads = {
        _find_lead_region(regions, get_element)
        for get_element in _SEMANTIC_ELEMENT_GETTERS
        if get_element(best_region)
    }
    if article := best_region.article:
        regions = [region for region in regions if region.article in (article, None)]
    related = _find_regions_under_headline(lines, regions, best_region, surge) | leads
    selected = [
        region
        for region in regions
        if region is best_region
        or (article and region.article is article)
        or (
            region.peak >= surge
            and (region in related or _is_continuation(best_region, region))
        )
    ]
    span = regions[regions.index(selected[0]) : regions.index(selected[-1]) + 1]
    content = [
        line
        for region in span
        for line in lines[region.first : region.stop]
        if _is_content_line(line)
    ]
    if not article:
        content = _trim_single_line_divs(content)
    return " ".join(
        line.text for line in _prepend_headline(content, lines[: selected[0].first])
    )


def _remove_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop lines that the markup identifies as boilerplate."""
    return [
        line
        for line in lines
        if not line.block.furniture
        and (
            not line.block.in_header
            or (line.block.in_story and line.block.tag in HEADINGS)
        )
        and not _is_link_list_heading(line)
    ]


def _is_link_list_heading(line: Line) -> bool:
    """Return whether the line is the heading of a container that otherwise holds only links."""
    block = line.block
    container = line.block.container
    is_heading = block.tag in HEADINGS and not block.is_headline
    return is_heading and container.lines > 2 and container.length == line.length


def _pad_container_boundaries(lines: list[Line], window: int) -> list[Line]:
    """Insert ``window`` blank lines at each container boundary."""
    padded: list[Line] = []
    for container, container_lines in groupby(lines, lambda line: line.block.container):
        padded += [*container_lines, *[Line("", 0, container)] * window]
    return padded


def _find_text_regions(lines: list[Line], window: int, surge: int) -> list[_TextRegion]:
    lengths = [line.length for line in lines]
    window_sums = [sum(lengths[start : start + window]) for start in range(len(lines))]
    semantic_elements = [(line.block.main, line.block.article) for line in lines]
    regions = []
    for has_text, run in groupby(
        range(len(lines)), lambda start: window_sums[start] > 0
    ):
        if has_text:
            text_indices = [i for i in run if lengths[i]]
            peak = max(window_sums[text_indices[0] : text_indices[-1] + 1])
            for elements, group in groupby(text_indices, semantic_elements.__getitem__):
                indices = list(group)
                first, stop = indices[0], indices[-1] + 1
                # A standalone headline counts toward the score of the next region.
                score_start = (
                    regions[-1].first if regions and not regions[-1].weight else first
                )
                score = _score_lines(lines[score_start:stop], surge)
                container = lines[first].block.container
                has_headline = score > 0 and any(
                    line.block.is_headline for line in lines[score_start:stop]
                )
                in_single_line_divs = all(
                    _is_in_single_line_div(lines[i].block) for i in indices
                )
                region = _TextRegion(
                    first,
                    stop,
                    peak,
                    score,
                    container,
                    has_headline,
                    in_single_line_divs,
                    *elements,
                )
                regions.append(region)
    return regions


def _score_lines(lines: list[Line], surge: int) -> int:
    body_lengths = [line.length for line in lines if not line.block.is_headline]
    n_paragraphs = min(
        sum(length >= surge for length in body_lengths), _MAX_BOOSTED_PARAGRAPHS
    )
    return sum(body_lengths) * (
        _HEADLINE_FACTOR * max(n_paragraphs, 1) if len(body_lengths) < len(lines) else 1
    )


def _select_best_region(regions: list[_TextRegion], surge: int) -> _TextRegion:
    """Return the highest-scoring region after boosting those in ``<main>`` and ``<article>``.

    An element with a headline or a lead gets the headline boost. If there is a story with its own
    headline outside these elements, they get no boost unless that story is their lead.
    """
    scores: dict[_TextRegion, float] = {region: region.weight for region in regions}
    lead = None
    for get_element in _SEMANTIC_ELEMENT_GETTERS:
        previous_lead = lead
        lead = _find_lead_region(regions, get_element)
        outside = (region for region in regions if not get_element(region))
        if lead or not any(
            region.headed and region.peak >= surge for region in outside
        ):
            for region in filter(get_element, regions):
                has_headline = (lead and lead is not previous_lead) or get_element(
                    region
                ).holds_headline
                scores[region] *= (
                    _HEADLINE_FACTOR if has_headline else _SEMANTIC_TAG_FACTOR
                )
    return max(regions, key=scores.__getitem__)


def _find_lead_region(
    regions: list[_TextRegion], get_element: Callable[[_TextRegion], Element | None]
) -> _TextRegion | None:
    """Return the region with a headline that directly precedes a semantic element, if any.

    The element must be the only one of its kind and have no headline of its own.
    """
    indices = [i for i, region in enumerate(regions) if get_element(region)]
    elements = {get_element(regions[i]) for i in indices}
    if len(elements) != 1 or elements.pop().holds_headline or indices[0] == 0:
        return None
    previous_region = regions[indices[0] - 1]
    return previous_region if previous_region.headed else None


def _find_regions_under_headline(
    lines: list[Line], regions: list[_TextRegion], best_region: _TextRegion, surge: int
) -> set[_TextRegion]:
    """Return the regions in the best region's headline container, up to the end of the article."""
    headlines = (
        line.block
        for line in reversed(lines[: best_region.stop])
        if line.block.is_headline
    )
    headline = next(headlines, None)
    container = headline and _find_headline_container(headline)
    if not container or not container.holds(best_region.container):
        return set()

    def continues_article(region: _TextRegion) -> bool:
        if region.first <= best_region.first or lines[region.first - 1].length:
            return True
        region_lines = lines[region.first : region.stop]
        first_line = lines[region.first]
        if first_line.block.tag in HEADINGS:
            is_next_level = int(first_line.block.tag[1]) == int(headline.tag[1]) + 1
            return is_next_level and _is_prose(region_lines)
        is_byline = first_line.length < _BYLINE_CHARS and not first_line.text.endswith(
            (".", "!", "?")
        )
        follows_link = bool(lines[region.first - 1].text)
        return region.peak < surge or (
            _is_prose(region_lines) and not is_byline and not follows_link
        )

    return set(
        takewhile(
            continues_article,
            (region for region in regions if container.holds(region.container)),
        )
    )


def _find_headline_container(headline: Element) -> Element | None:
    """Return the non-root container that starts with the headline, if any.

    Prefers a container that holds more than the headline and its accompanying lines.
    """
    innermost = ancestor = headline.container
    semantic_elements = (headline.main, headline.article)
    while (
        ancestor.parent
        and ancestor not in semantic_elements
        and ancestor.lines == innermost.lines <= 1 + _HEAD_LINES
    ):
        ancestor = ancestor.parent.container
    for container in (ancestor, innermost):
        if (
            headline.texts_before - container.texts_before <= _HEAD_LINES
            and container.tag not in _ROOT_TAGS
        ):
            return container
    return None


def _is_prose(lines: list[Line]) -> bool:
    paragraph_lengths = (
        line.length
        for line in lines
        if line.block.tag == "p" and not _is_in_single_line_div(line.block)
    )
    return 2 * sum(paragraph_lengths) > sum(line.length for line in lines)


def _is_in_single_line_div(block: Element) -> bool:
    elements = () if block.tag in HEADINGS else (block, block.parent)
    return any(
        element and element.tag == "div" and element.lines == 1 for element in elements
    )


def _is_content_line(line: Line) -> bool:
    """Return whether a line in the article is content. Links count unless they form a menu."""
    block = line.block
    is_item_in_text = block.tag in _ITEM_TAGS and block.parent.length > 0
    return (
        line.length > 0 or is_item_in_text or block.tag == "p" or block.tag in HEADINGS
    )


def _is_continuation(best_region: _TextRegion, other: _TextRegion) -> bool:
    """Return whether ``other`` is in the same container, a section of it, or a matching sibling.

    A region of single-line divs is never joined with a region across a semantic element boundary.
    """
    in_different_elements = any(
        get_element(best_region) is not get_element(other)
        for get_element in _SEMANTIC_ELEMENT_GETTERS
    )
    if in_different_elements and (best_region.boxed or other.boxed):
        return False
    container = best_region.container
    other_container = other.container
    if _get_non_section_container(container) is _get_non_section_container(
        other_container
    ):
        return True
    are_matching_siblings = (container.parent, container.tag, container.classes) == (
        other_container.parent,
        other_container.tag,
        other_container.classes,
    )
    return are_matching_siblings and bool(container.classes)


def _get_non_section_container(container: Element) -> Element:
    while (
        container.tag == "section" and container.parent.container.tag not in _ROOT_TAGS
    ):
        container = container.parent.container
    return container


def _trim_single_line_divs(lines: list[Line]) -> list[Line]:
    """Trim leading and trailing single-line divs if most of the text is outside such divs."""
    unwrapped_indices = [
        i for i, line in enumerate(lines) if not _is_in_single_line_div(line.block)
    ]
    is_mostly_unwrapped = 2 * sum(lines[i].length for i in unwrapped_indices) > sum(
        line.length for line in lines
    )
    return (
        lines[unwrapped_indices[0] : unwrapped_indices[-1] + 1]
        if is_mostly_unwrapped
        else lines
    )


def _prepend_headline(content: list[Line], preceding_lines: list[Line]) -> list[Line]:
    """If the content has no headline, prepend the closest one in the few lines before it, if any.

    Content that starts with a heading only gets the headline if it is in that headline's container.
    """
    nearest_lines = [line for line in preceding_lines if line.text][-_HEAD_LINES:]
    headlines = [line for line in nearest_lines if line.block.is_headline][-1:]
    if not headlines or any(line.block.is_headline for line in content):
        return content
    container = _find_headline_container(headlines[0].block)
    first_block = content[0].block
    return (
        headlines + content
        if first_block.tag not in HEADINGS
        or (container and container.holds(first_block))
        else content
    )
