"""Column expressions that extract elements from crawled HTML.

They rely on what the crawled sites guarantee: lower-case tag and attribute names, attribute values in double
quotes and free of ``>``, and no comments or scripts. Quantifiers are possessive to prevent backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTE = r'\s*+[^\s"=>]++(?:\s*+=\s*+"[^">]*+")?+'


def literal(text: str) -> str:
    """Escape ``text`` so that a Java regex matches it literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _start_tag(tag: str, attributes: dict[str, str]) -> str:
    """Build a regex for a start tag that has the given attributes, in any order, with values matching their patterns."""
    lookaheads = "".join(
        rf'(?=(?:(?!\s*+{attribute}\s*+=){_ATTRIBUTE})*+\s*+{attribute}\s*+=\s*+"{value}")'
        for attribute, value in attributes.items()
    )
    return rf"<{tag}(?=[\s>]){lookaheads}[^>]*+>"


def div_contents(html: Column | str, css_class: str) -> Column:
    """Extract the contents of each ``div`` with exactly this class, up to the next ``</div>`` or the end of the page."""
    pattern = (
        "(?s)"
        + _start_tag("div", {"class": literal(css_class)})
        + r"(?=(.*?)(?:</div>|\z))"
    )
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def anchor_texts(html: Column | str) -> Column:
    """Extract the inner HTML of each anchor."""
    return F.regexp_extract_all(
        html, F.lit("(?s)" + _start_tag("a", {}) + "(.*?)</a>"), 1
    )


def anchor_tags(html: Column | str, css_class: str) -> Column:
    """Extract the start tag of each anchor with exactly this class."""
    return F.regexp_extract_all(
        html, F.lit(_start_tag("a", {"class": literal(css_class)})), 0
    )


def anchor_hrefs(
    html: Column | str, css_class: str | None = None, prefixes: tuple[str, ...] = ("",)
) -> Column:
    """Extract anchor ``href`` values that start with any of the ``prefixes``, optionally filtered by exact class."""
    attributes = {"href": "((?:" + "|".join(map(literal, prefixes)) + ')[^">]*+)'}
    if css_class is not None:
        attributes["class"] = literal(css_class)
    return F.regexp_extract_all(html, F.lit(_start_tag("a", attributes)), 1)
