"""Extraction of the interest rate index from HTML pages.

Finding the end of a card requires tracking nested tags, so parsing runs in a pandas UDF.
Pages that cannot contain the index are set to null in the JVM and never reach the parser.
"""

import sys
from collections import Counter
from contextlib import suppress
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_extract, translate, when

CARD_CLASS = "card-body"

# HTML void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DECIMAL_NUMBER = r"(?U)\A\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*\z"

# Pickle by value so executors can run the parser without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _StopParsing(Exception):
    """Raised to stop parsing early once the first card or its first table is closed."""


class _IndexCellParser(HTMLParser):
    """Collects the text of the last cell of the first table in the first card."""

    def __init__(self) -> None:
        super().__init__()
        self.cell_text: list[str] = []
        self._open_tags: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._card_depth = self._table_depth = self._cell_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            return
        self._open_tags.append(tag)
        self._open_counts[tag] += 1
        depth = len(self._open_tags)
        if not self._card_depth:
            if tag == "div" and CARD_CLASS in (dict(attrs).get("class") or "").split():
                self._card_depth = depth
        elif not self._table_depth:
            if tag == "table":
                self._table_depth = depth
        elif tag == "td":
            self._cell_depth = depth
            self.cell_text = []

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open_tags.pop()
            self._open_counts[closed_tag] -= 1
        depth = len(self._open_tags)
        if depth < max(self._card_depth, self._table_depth):
            raise _StopParsing
        if depth < self._cell_depth:
            self._cell_depth = 0

    def handle_data(self, data: str) -> None:
        if self._cell_depth and self._open_tags[-1] not in ("script", "style"):
            self.cell_text.append(data)


def _extract_index_cell_text(html: str) -> str:
    parser = _IndexCellParser()
    # HTMLParser raises AssertionError on malformed declarations.
    with suppress(_StopParsing, AssertionError):
        parser.feed(html)
        parser.close()
    return "".join(parser.cell_text)


def _extract_index_cell_texts(pages: pd.Series) -> pd.Series:
    return pages.map(_extract_index_cell_text, na_action="ignore")


def scraped_index(status: Column, html: Column) -> Column:
    """Extract the index, in percent, from a fetched page; null if missing or unparseable."""
    candidate_html = when((status == 200) & html.contains(CARD_CLASS), html)
    cell_text = pandas_udf(_extract_index_cell_texts, "string")(candidate_html)
    return regexp_extract(translate(cell_text, "%", ""), _DECIMAL_NUMBER, 1).try_cast(
        "double"
    )
