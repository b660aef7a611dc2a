"""Expressions that cut a data catalogue page into city sections and download links.

The page's content starts after its content container.  Each ``<h2>`` opens a
city section; inside a section each ``<tr class="archived">`` opens a row of an
archived snapshot, and the rows of a snapshot come in a fixed order
(listings, calendar, reviews, ...).  Markers match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of the catalogue page layout.
CONTAINER = '<div class="contentContainer">'
SECTION = "<h2>"
SECTION_END = "</h2>"
ARCHIVED_ROW = '<tr class="archived">'
# Archived row positions (1-based, counted after the section's first marker) and their kinds.
ROW_KINDS = ((1, "listings"), (3, "reviews"))
# The first link of a row.
HREF = r'href="([^"]*)"'
# Downloads are stored below this folder, under the url's path after the host's '.com'.
STORAGE_ROOT = "./csv_files"
HOST_END = ".com"


def literal_pattern(marker: str) -> str:
    """A regex that matches ``marker`` literally."""
    return r"\Q" + marker + r"\E"


def after_first(text: Column, marker: str) -> Column:
    """The text after the first ``marker``; null when the marker is absent."""
    at = F.instr(text, marker)
    return F.when(at > 0, text.substr(at + len(marker), F.length(text)))


def sections(html: Column) -> Column:
    """The city sections of a page: empty without the container."""
    content = after_first(html, CONTAINER)
    parts = F.split(content, literal_pattern(SECTION), -1)
    return F.when(content.isNull(), F.array().cast("array<string>")).otherwise(F.slice(parts, 2, F.size(parts)))


def archived_rows(section: Column) -> Column:
    parts = F.split(section, literal_pattern(ARCHIVED_ROW), -1)
    return F.slice(parts, 2, F.size(parts))


def section_city(section: Column) -> Column:
    return F.substring_index(section, SECTION_END, 1)


def first_link(row: Column) -> Column:
    return F.when(row.rlike(HREF), F.regexp_extract(row, HREF, 1))


def storage_path(url: Column, root: str = STORAGE_ROOT) -> Column:
    """Root folder plus the url's text between its first '.com' and the next one (or the end)."""
    return F.when(url.contains(HOST_END), F.concat(F.lit(root), F.split_part(url, F.lit(HOST_END), F.lit(2))))
