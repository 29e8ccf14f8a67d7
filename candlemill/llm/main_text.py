"""Main text extraction using Content Extraction via Tag Ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel and thresholded into a dense or a
sparse cluster. Containers are scored by their dense lines to select the content region, which is
then extended over subsequent dense blocks. Within the region, sparse headings, short paragraphs,
list items and table cells are kept, while sparse link and markup-heavy lines are dropped.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.html_lines import (
    PROMO_CAPTION_PATTERN,
    COMMENTS_CAPTION_PATTERN,
    Element,
    Line,
    Page,
    parse_page,
)
from candlemill.llm.text import sanitise_utf8

SMOOTHING_LINES = 1.0
# Minimum threshold as a fraction of peak density, as clustering may only split menus from widgets.
_MIN_DENSITY = 0.4
_MENU_LINK_SHARE = 0.7
_SENTENCE_ENDS = tuple(".!?。！？")
# A container with the same shape as the densest needs this fraction of its text to be a section.
_SECTION_SHARE = 0.1
# Maximum fraction of the page's prose in a captioned box. Larger boxes count as article content.
_BOX_SHARE = 0.25


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Add a ``text`` column with the article from the full ``html``, one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null pages and pages without content produce an empty string. All rows and columns are
    preserved, except that an existing ``text`` column is overwritten. No shuffle is required.
    ``smoothing`` is the kernel's standard deviation, in lines.
    """
    if smoothing <= 0:
        raise ValueError("the smoothing must be positive")

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_page_text(html.as_py(), smoothing) for html in batch],
                pa.string(),
            )

    # Mark the UDF nondeterministic so the optimizer won't rerun it for each reference to the text.
    return pages.withColumn("text", extract.asNondeterministic()(sanitise_utf8("html")))


def extract_page_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    if not page.lines:
        return ""
    prose_chars = np.array(
        [len(x.text) - x.link_chars * (not x.is_heading) for x in page.lines]
    )
    is_title = np.array([line.is_title for line in page.lines])
    prose_chars[is_title] = [len(line.text) for line in page.lines if line.is_title]
    eligible = _find_non_boilerplate_lines(page, prose_chars, is_title)
    is_link_line = _find_link_lines(page, prose_chars)
    candidates = eligible & ~is_link_line & (prose_chars > 0)
    if not candidates.any():
        return ""
    raw_ratios = tag_ratios(page, np.where(candidates, prose_chars, 0))
    smoothed = smooth_ratios(raw_ratios, smoothing)
    # Smoothing inflates labels next to an article, so a line must also be dense before smoothing.
    density = np.minimum(smoothed, np.log1p(raw_ratios))
    bounds = _MIN_DENSITY * np.log1p(raw_ratios.max()), density[candidates].max()
    # Zero padding gives pages without boilerplate a sparse cluster, so their prose isn't split.
    threshold = np.clip(two_cluster_threshold(np.pad(smoothed, 1)), *bounds)
    dense_chars = np.where(candidates & (density >= threshold), prose_chars, 0)
    is_sparse = smoothed < threshold
    in_menu = _find_menu_lines(page, is_link_line, is_sparse)
    eligible &= ~in_menu & ~(is_sparse & _find_markup_heavy_lines(page))
    is_content = eligible & _find_content_region(
        page, dense_chars, eligible & is_title, in_menu
    )
    return "\n".join(line.text for line, keep in zip(page.lines, is_content) if keep)


def tag_ratios(page: Page, prose_chars: np.ndarray) -> np.ndarray:
    """Return each line's text-to-tag ratio, counting at least two tags even if one is omitted."""
    return prose_chars / np.maximum([line.n_tags for line in page.lines], 2)


def smooth_ratios(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing to the ratios, log-scaled so that very long lines don't dominate."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(np.log1p(ratios), kernel / kernel.sum())[radius:-radius]


def two_cluster_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the cluster means for the split minimising within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    deviation_cumsum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    split = 1 + np.argmax(deviation_cumsum**2 / (n_lower * n_lower[::-1]))
    return (sorted_values[:split].mean() + sorted_values[split:].mean()) / 2


def _find_link_lines(page: Page, prose_chars: np.ndarray) -> np.ndarray:
    """Flag lines that are mostly link text, unless the links are part of a sentence."""

    def is_link_line(line: Line, n_prose_chars: int) -> bool:
        is_sentence = n_prose_chars > line.n_links and line.text.endswith(
            _SENTENCE_ENDS
        )
        return (
            n_prose_chars <= (1 - _MENU_LINK_SHARE) * len(line.text) and not is_sentence
        )

    return np.array(list(map(is_link_line, page.lines, prose_chars.tolist())))


def _find_menu_lines(
    page: Page, is_link_line: np.ndarray, is_sparse: np.ndarray
) -> np.ndarray:
    """Flag runs of link lines with at least three links, or two if any line is sparse."""
    in_menu = np.zeros(len(is_link_line), bool)
    for start, end in np.flatnonzero(
        np.diff(is_link_line, prepend=0, append=0)
    ).reshape(-1, 2):
        n_links = sum(line.n_links for line in page.lines[start:end])
        in_menu[start:end] = n_links + is_sparse[start:end].any() > 2
    return in_menu


def _find_markup_heavy_lines(page: Page) -> np.ndarray:
    """Flag widget-like loose lines outside articles, with an inline tag per two words or more."""
    in_article = _find_covered_lines(
        page, (element for element in page.elements if element.tag == "article")
    )
    return ~in_article & [
        line.is_loose and 2 * line.n_inline_tags > max(line.text.count(" "), 2)
        for line in page.lines
    ]


def _find_non_boilerplate_lines(
    page: Page, prose_chars: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Flag lines that the page's markup does not identify as boilerplate."""
    is_heading = is_title | [line.is_heading for line in page.lines]
    is_boilerplate = np.array([line.is_chrome for line in page.lines])
    layout_elements = (
        e for e in page.elements if e.tag in ("aside", "footer", "header", "nav")
    )
    is_body = ~_find_covered_lines(page, layout_elements) & ~is_boilerplate
    prose_cumsum, title_cumsum, heading_cumsum, body_prose_cumsum, body_title_cumsum = (
        np.append(0, np.cumsum(counts)).tolist()
        for counts in (
            prose_chars,
            is_title,
            is_heading,
            prose_chars * is_body,
            is_title & is_body,
        )
    )
    content_elements = [
        e for e in page.elements if e.tag in ("article", "main") and not e.is_chrome
    ]
    in_content_element = _find_covered_lines(page, content_elements)
    in_section = in_content_element | _find_covered_lines(
        page, (e for e in page.elements if e.tag == "section")
    )
    main_starts = [e.first for e in content_elements if e.tag == "main"][:1]

    def is_false_positive(element: Element) -> bool:
        """An article's own heading, or a wrapper of the whole page that is named like chrome."""
        start, end = element.first, element.last

        def range_sum(prefix_sums: list[int]) -> int:
            return prefix_sums[end] - prefix_sums[start]

        if range_sum(heading_cumsum) == end - start > 0:
            return (
                in_section[start]
                or element.tag == "header"
                and not range_sum(title_cumsum)
            )
        if element.tag == "header":
            return range_sum(heading_cumsum) > 0 and in_section[start]
        has_most_prose = 2 * range_sum(body_prose_cumsum) > body_prose_cumsum[-1]
        if element.tag == "form":
            return has_most_prose and (
                range_sum(body_title_cumsum) > 0 or not body_title_cumsum[-1]
            )
        return has_most_prose and (
            range_sum(title_cumsum) > 0 or any(start <= m < end for m in main_starts)
        )

    eligible = ~_find_covered_lines(
        page, (e for e in page.elements if e.is_chrome and not is_false_positive(e))
    )
    eligible &= ~is_boilerplate & ~_find_captioned_boilerplate(
        page, prose_cumsum, title_cumsum
    )
    is_main_title = (
        eligible
        & _find_covered_lines(page, (e for e in content_elements if e.tag == "main"))
        & is_title
    )
    return eligible & in_content_element if is_main_title.any() else eligible


def _find_captioned_boilerplate(
    page: Page, prose_cumsum: list[int], title_cumsum: list[int]
) -> np.ndarray:
    """Flag lines in untitled containers starting with "3 Comments", "Advertisement" or similar."""
    titles = {line.text for line in page.lines if line.is_title}
    is_caption = np.zeros(len(page.lines), bool)
    boilerplate_elements = []
    for line_idx, line in enumerate(page.lines):
        container = line.container
        if (
            container.first != line_idx
            or title_cumsum[container.last] > title_cumsum[line_idx]
        ):
            continue
        n_chars = prose_cumsum[container.last] - prose_cumsum[line_idx]
        if comments_match := COMMENTS_CAPTION_PATTERN.fullmatch(line.text):
            refers_to_page = (
                not comments_match["subject"]
                or comments_match["subject"].strip('"“”') in titles
            )
            # Comment threads follow the article. A comment count above it is part of the byline.
            if refers_to_page and prose_cumsum[line_idx] >= _SECTION_SHARE * n_chars:
                boilerplate_elements.append(container)
        elif PROMO_CAPTION_PATTERN.fullmatch(line.text):
            is_caption[line_idx] = True
            if n_chars <= _BOX_SHARE * prose_cumsum[-1]:
                boilerplate_elements.append(container)
    return is_caption | _find_covered_lines(page, boilerplate_elements)


def _find_content_region(
    page: Page, dense_chars: np.ndarray, is_title: np.ndarray, in_menu: np.ndarray
) -> np.ndarray:
    """Flag the lines spanned by the containers with the most dense text, plus their title.

    Containers are scored by the length of their dense lines, and those with a title take priority.
    The region spans the best container and all candidates with the same shape, which are treated as
    additional sections. A title only anchors the region, which then extends over subsequent dense
    containers.

    An ``article`` takes priority only among titled containers that reach the minimum score.
    Otherwise it is a stub: its lines are kept, but the search for the body continues outside it.
    """
    containers = _get_line_containers(page)
    scores: Counter[Element] = Counter()
    for line in np.flatnonzero(dense_chars).tolist():
        scores[containers[line]] += dense_chars[line]
    titles = np.flatnonzero(is_title).tolist()
    min_score = _SECTION_SHARE * max(scores.values())
    qualified = [
        containers[line]
        for line in titles
        if scores[containers[line]] - dense_chars[line] >= min_score
    ]
    articles = [element for element in qualified if element.tag == "article"]
    stubs = (
        []
        if articles
        else [containers[line] for line in titles if containers[line].tag == "article"]
    )
    titled_containers = articles or qualified or stubs
    candidates = titled_containers or [
        element for element in scores if scores[element] >= min_score
    ]
    best = max(candidates, key=scores.__getitem__)
    sections = [element for element in candidates if element.shape == best.shape]
    start, end = min(e.first for e in sections), max(e.last for e in sections)

    if not titled_containers:
        parent = best.outer or best
        # A parent without a menu is not a page layout wrapper, so include its sparse sections too.
        if (
            parent.tag not in ("", "html", "body")
            and not in_menu[parent.first : parent.last].any()
        ):
            lines = range(parent.first, parent.last)
            section_lines = [
                n
                for n in lines
                if containers[n] is parent or containers[n].shape == best.shape
            ]
            start, end = min(start, section_lines[0]), max(end, section_lines[-1] + 1)
        for title in [line for line in titles if line <= start][-1:]:
            has_intro = scores[containers[title]] > dense_chars[title]
            if has_intro or not in_menu[title:start].any():
                start = title
    if is_title[start:end].any():
        enclosing = (
            e
            for e in _iter_self_and_ancestors(best)
            if e.tag in ("article", "main", "") and e not in stubs
        )
        end = _find_article_end(
            page, best, range(end, next(enclosing).last), dense_chars
        )
    in_region = _find_covered_lines(page, stubs)
    in_region[start:end] = True
    return in_region


def _find_article_end(
    page: Page, anchor: Element, remaining_lines: range, dense_chars: np.ndarray
) -> int:
    """Return the exclusive end index of the article's last section in ``remaining_lines``.

    A block is a section if it has dense text and is neither a comment thread nor a notice with a
    button. A block of any density also qualifies if it starts with a heading and has the same shape
    as one of the article's containers.
    """
    shapes = {anchor.shape}
    end = remaining_lines.start
    for block, lines in _iter_following_blocks(page, anchor, remaining_lines):
        first_line = page.lines[lines[0]]
        dense_containers = {page.lines[n].container for n in lines if dense_chars[n]}
        is_notice = np.count_nonzero(dense_chars[lines]) == 1 and any(
            e.has_control for e in dense_containers
        )
        is_dense = (
            dense_containers
            and not is_notice
            and not _is_comment_thread(page, block, dense_containers, dense_chars)
        )
        if is_dense or first_line.is_heading and block.shape in shapes:
            shapes.add(block.shape)
            end = lines[-1] + 1
    return end


def _iter_following_blocks(
    page: Page, anchor: Element, remaining_lines: range
) -> Iterator[tuple[Element, list[int]]]:
    """Group ``remaining_lines`` by the enclosing sibling of ``anchor`` or of one of its ancestors.

    Lines directly inside an ancestor are grouped under that ancestor.
    """
    ancestors = {None, *_iter_self_and_ancestors(anchor)}
    block_by_element = {}
    for element in page.elements:
        block_by_element[element] = (
            element if element.outer in ancestors else block_by_element[element.outer]
        )
    for block, lines in groupby(
        remaining_lines, lambda n: block_by_element[page.lines[n].container]
    ):
        yield block, list(lines)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.outer


def _is_comment_thread(
    page: Page, block: Element, dense_containers: set[Element], dense_chars: np.ndarray
) -> bool:
    """Check whether a block's ``dense_containers`` share a shape and each start with a byline."""
    if block in dense_containers or len({e.shape for e in dense_containers}) > 1:
        return False
    return all(
        e.tag in ("div", "article")
        and not page.lines[e.first].is_heading
        and not dense_chars[e.first]
        for e in dense_containers
    ) and (len(dense_containers) > 1 or page.lines[block.first].is_heading)


def _get_line_containers(page: Page) -> list[Element]:
    """Return the element each line is scored under: its enclosing article, else its container."""
    articles: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        articles[element] = (
            element if element.tag == "article" else articles[element.outer]
        )
    return [articles[line.container] or line.container for line in page.lines]


def _find_covered_lines(page: Page, elements: Iterable[Element]) -> np.ndarray:
    depth_changes = [0] * (len(page.lines) + 1)
    for element in elements:
        depth_changes[element.first] += 1
        depth_changes[element.last] -= 1
    return np.cumsum(depth_changes[:-1]) > 0
