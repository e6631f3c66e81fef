"""Extract quotes from crawled pages. Pages are independent, so the job is a single map stage with no shuffle."""

import logging
from collections.abc import Mapping
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, posexplode_outer

from emberline.functions.columns import all_of, record
from emberline.functions.payloads import json_encode
from emberline.functions.times import format_iso
from emberline.streaming.brokers import to_outgoing_messages

TOPIC = "quotes"
TITLE_PREFIX = "Citation de "

# HTML elements that have no end tag, and those whose content is code rather than text.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_ELEMENTS = ("script", "style")


class _OpenElement(NamedTuple):
    tag: str
    block: dict[str, list[str]] | None
    text: list[str] | None


class _BlockParser(HTMLParser):
    """Collects, for each container element, the text of the first descendant matching each field's selector."""

    def __init__(self, container: str, fields: Mapping[str, str]):
        super().__init__()
        self.blocks: list[dict[str, list[str]]] = []
        self._container, self._fields = container, fields
        self._open: list[_OpenElement] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_ELEMENTS:
            return
        selectors = {
            tag,
            *(f"{tag}.{name}" for name in (dict(attrs).get("class") or "").split()),
        }
        matched_fields = [
            name for name, selector in self._fields.items() if selector in selectors
        ]
        element = _OpenElement(
            tag,
            {} if self._container in selectors else None,
            [] if matched_fields else None,
        )
        for name in matched_fields:
            for ancestor in self._open:
                if ancestor.block is not None:
                    ancestor.block.setdefault(name, element.text)
        if element.block is not None:
            self.blocks.append(element.block)
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        # An end tag also closes any unclosed descendants. Unmatched end tags are ignored.
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        # Treat "<![" as the start of a comment, as browsers do. Python's parser would abort on the rest of the page.
        return self.parse_bogus_comment(position, report)

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1].tag not in _CODE_ELEMENTS:
            for element in self._open:
                if element.text is not None:
                    element.text.append(data)


def _find_blocks(
    html: str, container: str, fields: Mapping[str, str]
) -> list[dict[str, str]]:
    parser = _BlockParser(container, fields)
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError) as error:
        logging.getLogger(__name__).warning(
            "Keeping the blocks found before a page broke off: %s", error
        )
    return [
        {name: "".join(parts).strip() for name, parts in block.items()}
        for block in parser.blocks
    ]


def extract_records(
    pages: DataFrame, container: str, fields: Mapping[str, str]
) -> DataFrame:
    """Extract one row per ``container`` element in the ``html`` column, with the trimmed text of each field.

    Selectors are ``tag`` or ``tag.class``. ``block_no`` is the container's 1-based position in its page. Containers
    with a missing field are dropped, leaving gaps in the numbering.
    """
    blocks_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_find_blocks(html or "", container, fields) for html in batch.to_pylist()],
            blocks_type,
        )

    blocks = arrow_udf(
        parse_batch, f"array<struct<{', '.join(f'{name} string' for name in fields)}>>"
    )("html")
    passthrough_columns = [name for name in pages.columns if name != "html"]
    exploded = pages.select(
        *passthrough_columns, posexplode_outer(blocks).alias("index", "block")
    )
    records = exploded.select(
        *passthrough_columns, (col("index") + 1).alias("block_no"), "block.*"
    )
    return records.filter(all_of(col(name).isNotNull() for name in fields))


def extract_quotes(pages: DataFrame) -> DataFrame:
    """Extract quotes from successfully fetched pages, with the text in ``summary`` and the author in ``title``."""
    fetched = pages.filter((col("status") == 200) & col("html").isNotNull())
    quotes = extract_records(
        fetched, "div.quote", {"summary": "span.text", "author": "small.author"}
    )
    return quotes.select(
        "page_id",
        "block_no",
        concat(lit(TITLE_PREFIX), "author").alias("title"),
        "summary",
        "url",
        "fetched_at",
    )


def quote_messages(quotes: DataFrame, source: str = "sayings-crawler") -> DataFrame:
    """Serialise quotes as unkeyed JSON messages, timestamped at fetch time, with ``page_id`` and ``block_no`` headers."""
    payload = record(
        source=lit(source),
        title="title",
        summary="summary",
        url="url",
        timestamp=format_iso("fetched_at"),
    )
    timestamped = quotes.withColumn("arrived_at", col("fetched_at"))
    return to_outgoing_messages(
        timestamped,
        lit(TOPIC),
        lit(None),
        json_encode(payload),
        ["page_id", "block_no"],
    )
