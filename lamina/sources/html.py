"""Extraction of forecast day cards from stored weather web pages.

Spark's XPath functions need well-formed XML, which real HTML is not. Each
Spark task therefore parses its own batch of pages with the standard-library
HTML parser and looks the cards up in the resulting tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lamina.session import scratch_path
from lamina.sources.tables import read_table
from lamina.sources.writers import write_table

CARD_COLUMNS = ["page_id", "province", "city", "weekday", "forecast_date", "weather", "high_temp", "low_temp"]
PARSED_SCHEMA = ("page_id long, province string, city string, weekday string, forecast_date string, weather string, "
                 "high_temp string, low_temp string, landing_day string, readable boolean")
_VOID = {"br", "img", "input", "meta", "link", "hr", "source", "wbr", "area", "base", "col", "embed", "param", "track"}


class _TreeParser(HTMLParser):
    """Builds an element tree; an end tag also closes what was left open inside its element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [ElementTree.Element("page")]

    def handle_starttag(self, tag, attrs):
        if tag in ("div", "p"):
            self.handle_endtag("p")  # a paragraph ends where a block starts
        element = ElementTree.SubElement(self.open[-1], tag, {name: value or "" for name, value in attrs})
        if tag not in _VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data):
        parent = self.open[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        else:
            parent.text = (parent.text or "") + data


def _text(element: ElementTree.Element | None) -> str | None:
    return ("".join(element.itertext()).strip() or None) if element is not None else None


def _nth(found: list, n: int):
    return found[n] if len(found) > n else None


def forecast_cards(html: str) -> list[tuple]:
    """(province, city, weekday, date, weather, high, low) of each day card; a missing value is None.

    Province and city are the buttons in the third and fifth ``div`` of the
    element ``cityPosition``. Weekday and date are the first two pieces of text
    in a card's first item, the weather is its third item.
    """
    parser = _TreeParser()
    parser.feed(html)
    parser.close()
    page = parser.open[0]
    place = page.find(".//*[@id='cityPosition']")
    levels = place.findall("div") if place is not None else []
    province, city = (level.find(".//button") if (level := _nth(levels, n)) is not None else None for n in (2, 4))
    where = (_text(province.find(".//span")) if province is not None else None, _text(city))

    cards = []
    for card in page.iter("div"):
        if "pull-left day" not in card.get("class", ""):
            continue
        items = [item for item in card.findall("div") if "day-item" in item.get("class", "")]
        pieces = [piece.strip() for piece in items[0].itertext() if piece.strip()] if items else []
        high, low = (next((d for d in card.iter("div") if name in d.get("class", "").split()), None)
                     for name in ("high", "low"))
        cards.append((*where, _nth(pieces, 0), _nth(pieces, 1), _text(_nth(items, 2)), _text(high), _text(low)))
    return cards


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [*CARD_COLUMNS, "landing_day", "readable"]
    for batch in batches:
        rows = []
        for page_id, html, day in zip(batch["id"], batch["html"], batch["ds"]):
            try:
                cards = forecast_cards(html) if html is not None else None
            except AssertionError:  # how the parser rejects markup
                cards = None
            if cards is None:
                rows.append((page_id, *[None] * 7, day, False))
            else:
                rows += [(page_id, *card, day, True) for card in cards]
        yield pd.DataFrame(rows, columns=columns)


def parse_forecast_pages(pages: DataFrame) -> DataFrame:
    """One row per day card of ``pages`` (id, html, ds), and one with ``readable`` false per page that can't be read."""
    return pages.select("id", "html", "ds").mapInPandas(_parse_batches, PARSED_SCHEMA)


def forecast_extract(spark: SparkSession, root: str) -> DataFrame:
    """Forecast day cards of the stored weather pages.

    Pages are parsed once into a table with a partition for the cards and one
    for the pages that can't be read, which keep their landing day there.
    """
    path = scratch_path(spark, "forecasts")
    write_table(parse_forecast_pages(read_table(spark, root, "weather_pages").distinct()), path, partition_by=["readable"])
    return spark.read.schema(PARSED_SCHEMA).parquet(path).where("readable").select(CARD_COLUMNS)
