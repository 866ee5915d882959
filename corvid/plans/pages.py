"""What stored web pages point to."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions import markup


@F.udtf(returnType="link_no int, address string, link_text string")
class PageLinks:
    """Table function: the links of one page."""

    def eval(self, url: str | None, html: str | None) -> Iterator[tuple[int, str, str]]:
        for number, (address, text) in enumerate(markup.page_links(url, html or ""), 1):
            yield number, address, text


def page_links(pages: DataFrame) -> DataFrame:
    """Every link of every page, with its full address and its text.  Pages
    without html or links have no row."""
    # Called once per page, beside whose row its links are put.
    return (pages.select("page_id", "url", "html")
            .lateralJoin(PageLinks(F.col("url").outer(), F.col("html").outer()))
            .select("page_id", "link_no", "address", "link_text"))
