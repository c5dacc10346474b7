"""Extract the main text of web pages by diffing each against the page with the closest URL on the same host.

Pages with similar URLs share a template. Their lines are aligned by longest common subsequence, and the shared lines
are removed along with their containers. This step needs no semantic markup. Diffing cannot detect boilerplate that
varies between pages, such as ads and comments, unless it has a shared heading, so the remainder is removed using
markup hints.

Pages are parsed twice, one at a time: once to build the outlines used for partner matching, and once to extract the
text. As a result, the raw HTML is shuffled only once and never persisted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.addresses import extract_host, extract_path
from offblock.llm.adjacent import partition_with_overlap
from offblock.llm.batches import sanitize_text
from offblock.llm.html_lines import ARTICLE_SCOPE, Line, Page, parse_page
from offblock.llm.partners import (
    SORT_COLUMNS,
    Record,
    find_partners,
    map_pages,
    encode_outline,
)

# Score multiplier for containers at the headline when choosing the main container.
_HEADLINE_WEIGHT = 3


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return the id, url and single-line article ``text`` for each row of ``page_id``, ``url`` and ``html``.

    ``partner_id`` is the page it was diffed against, and ``shared_lines`` is the number of lines the diff removed.
    Consecutive duplicates count as one page. The partner is the neighbour in path order with the longer common prefix,
    or the earlier one on a tie. A page is never diffed against its own duplicate: it falls back to the other
    neighbour, then searches outwards on alternating sides until the host's pages are exhausted.

    A page with no partner (for example, its host has only duplicates of it, or its url is null) is extracted using
    markup hints alone. Null HTML yields an empty string, duplicate rows are preserved, and other columns are ignored.
    ``pages_df`` is evaluated several times and must be deterministic.
    """
    input_df = pages_df.select(
        "page_id",
        F.col("url").cast("string").alias("url"),
        sanitize_text("html").alias("html"),
    )
    serialized_row = F.concat(F.to_json(F.struct("page_id", "url")), "html")
    input_df = input_df.withColumn(
        "digest", F.unhex(F.sha2(serialized_row, 256).substr(1, 32))
    )
    id_type = input_df.dtypes[0][1]

    partitioned_df = partition_with_overlap(
        input_df.withColumns(
            {"host": extract_host("url"), "path": extract_path("url")}
        ).drop("url"),
        SORT_COLUMNS,
    )
    outline_schema = f"run int, is_guest boolean, host string, path string, page_id {id_type}, digest binary, outline binary"
    partners_df = find_partners(
        map_pages(partitioned_df, _outlined, "html", outline_schema)
    )
    output_schema = f"page_id {id_type}, url string, text string, partner_id {id_type}, shared_lines int"
    return map_pages(
        input_df.join(partners_df, "digest", "left"),
        _differenced,
        "html",
        output_schema,
    )


def _outlined(rows: Iterator[Record]) -> Iterator[Record]:
    for row in rows:
        page = parse_page(row.pop("html"))
        lengths = {
            idx: len(line.text) for idx, line in _get_candidate_lines(page).items()
        }
        lines = (
            (f"{line.setting.block} {line.text}", lengths.get(idx, 0))
            for idx, line in enumerate(page.lines)
        )
        yield row | {"outline": encode_outline(_get_headlines(page), lines)}


def _differenced(rows: Iterator[Record]) -> Iterator[Record]:
    for row in rows:
        if row["shared"] is None:
            raise ValueError(
                f"page {row['page_id']} changed after its partner was looked for"
            )
        page = parse_page(row.pop("html"))
        template_indices = _find_template_lines(page, set(row["shared"]))
        yield row | {
            "text": " ".join(
                line.text for line in _select_article_lines(page, template_indices)
            ),
            "shared_lines": len(template_indices),
        }


def _get_candidate_lines(page: Page) -> dict[int, Line]:
    """Return the non-boilerplate lines in the narrowest scope (article, main or page), keyed by index."""
    content_lines = {
        idx: line
        for idx, line in enumerate(page.lines)
        if not line.setting.is_furniture
    }
    scope = max((line.setting.scope for line in content_lines.values()), default=0)
    return {
        idx: line for idx, line in content_lines.items() if line.setting.scope == scope
    }


def _get_headlines(page: Page) -> list[str]:
    return [
        page.title,
        *(line.text for line in page.lines if line.setting.block == "h1"),
    ]


def _find_template_lines(page: Page, shared_indices: set[int]) -> set[int]:
    """Return the indices of shared lines, excluding body text both articles happen to contain, such as a quotation.

    A shared line is body text if it is plain prose in the main container of an ``<article>``, or if it lies between
    lines that are unique to this page and have the same DOM path.
    """
    candidates = _get_candidate_lines(page)
    unique_lines = {
        idx: line for idx, line in candidates.items() if idx not in shared_indices
    }
    last_by_path = {line.setting.path: idx for idx, line in unique_lines.items()}
    first_by_path = {
        line.setting.path: idx for idx, line in reversed(unique_lines.items())
    }
    main_container = _find_main_container(list((unique_lines or candidates).values()))

    def is_body_text(idx: int, line: Line) -> bool:
        block, path, container, scope, *_ = line.setting
        in_article_body = scope == ARTICLE_SCOPE and (
            container == main_container or path in first_by_path or block == "h1"
        )
        return in_article_body or first_by_path.get(path, idx) < idx < last_by_path.get(
            path, idx
        )

    return {
        idx
        for idx in shared_indices
        if idx not in candidates or not is_body_text(idx, candidates[idx])
    }


def _find_main_container(lines: Sequence[Line]) -> int:
    """Return the container with the most non-link text, boosting those of the first headline and the next line."""
    text_lines = [line for line in lines if not line.is_links]
    scores = Counter()
    for line in text_lines:
        scores[line.setting.box] += len(line.text)
    headline_idx = next(
        (idx for idx, line in enumerate(text_lines) if line.setting.block == "h1"),
        len(text_lines),
    )
    for container in {
        line.setting.box for line in text_lines[headline_idx : headline_idx + 2]
    }:
        scores[container] *= _HEADLINE_WEIGHT
    return max(scores, key=scores.get, default=0)


def _select_article_lines(page: Page, template_indices: set[int]) -> list[Line]:
    """Return the non-template candidate lines, dropping link lines and template content in side containers.

    If there is no ``<article>`` and the main container holds most of the text or the headline, the only lines kept
    from outside it are headlines and text with the same DOM path.
    """
    remaining_lines = [
        line
        for idx, line in _get_candidate_lines(page).items()
        if idx not in template_indices
    ]
    main_container = _find_main_container(remaining_lines)
    main_paths = {
        line.setting.path
        for line in remaining_lines
        if line.setting.box == main_container
    }
    side_containers = _find_side_containers(page, main_container)
    template_containers = {
        side_containers[page.lines[idx].setting.box] for idx in template_indices
    }

    def is_in_main_container(line: Line) -> bool:
        side_container = side_containers[line.setting.box]
        return main_container == (
            line.setting.box
            if side_container is None
            else page.outer_boxes[side_container]
        )

    main_lines = [line for line in remaining_lines if is_in_main_container(line)]
    main_length, total_length = (
        sum(len(line.text) for line in lines if not line.is_links)
        for lines in (main_lines, remaining_lines)
    )
    is_main_dominant = len(main_lines) > 1 and (
        2 * main_length > total_length
        or any(line.setting.block == "h1" for line in main_lines)
    )

    def is_boilerplate(line: Line) -> bool:
        block, path, container, scope, *_ = line.setting
        if block == "h1" or (path in main_paths and not line.is_links):
            return False
        if (
            is_main_dominant
            and scope < ARTICLE_SCOPE
            and not is_in_main_container(line)
        ):
            return True
        return side_containers[container] is not None and (
            line.is_links or side_containers[container] in template_containers
        )

    return [line for line in remaining_lines if not is_boilerplate(line)]


def _find_side_containers(page: Page, main_container: int) -> list[int | None]:
    """Map each container to the root of its side branch, or to None for the main container and its ancestors."""
    main_ancestors = {main_container}
    while main_container:
        main_ancestors.add(main_container := page.outer_boxes[main_container])
    side_containers: list[int | None] = []
    for container, parent in enumerate(page.outer_boxes):
        side_containers.append(
            None
            if container in main_ancestors
            else container if parent in main_ancestors else side_containers[parent]
        )
    return side_containers
