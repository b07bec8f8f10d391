"""Tables extracted from documents (card details printed across many pages of many files).

Files are read as binary records and handed, one file per call, to an extractor that returns the
table rows of each page. Spark spreads the files over tasks; the extractor is the only per-file
Python. No document parser is bundled: pass one (for example a PDF table extractor) as ``extractor``.
``paged_text_extractor`` reads plain-text pages separated by form feeds, for text exports and tests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from starfold.operators.cleaning import CARD_COLUMNS, is_card_header

# An extractor gets (file path, file bytes) and yields (page number, row of the page's table).
Extractor = Callable[[str, bytes], Iterable[tuple[int, list[str | None]]]]

CARD_ROW_SCHEMA = ("source_file string, page int, card_number string, expiry_date string, "
                   "card_provider string, date_payment_confirmed string, more_cells array<string>")


def paged_text_extractor(delimiter: str = "|") -> Extractor:
    """Pages split by form feed; every non-empty line is a table row of ``delimiter``-separated cells."""
    def extract(path: str, content: bytes) -> Iterator[tuple[int, list[str | None]]]:
        for number, page in enumerate(content.decode("utf-8").split("\f"), start=1):
            for line in page.splitlines():
                if line.strip():
                    yield number, [cell.strip() or None for cell in line.split(delimiter)]
    return extract


def scan_document_tables(spark: SparkSession, path: str, extractor: Extractor, width: int = len(CARD_COLUMNS),
                         schema: str = CARD_ROW_SCHEMA) -> DataFrame:
    """Every table row of every page of the files at ``path`` (a folder or glob), with the file's path and page.

    Rows are padded to ``width`` cells; cells beyond these are kept in the last column of ``schema``, which is
    NULL for all other rows. Headers repeated on each page are kept here; use
    ``scan_card_pages`` to drop them.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    names = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = []
                for page, cells in extractor(file_path, bytes(content)):
                    cells = list(cells) + [None] * (width - len(cells))
                    rows.append([file_path, page, *cells[:width], cells[width:] or None])
                yield pd.DataFrame(rows, columns=names)

    return files.mapInPandas(run, schema)


def scan_card_pages(spark: SparkSession, path: str, extractor: Extractor) -> DataFrame:
    """Card rows of all document pages, without the header rows repeated on each page."""
    rows = scan_document_tables(spark, path, extractor)
    return rows.where(~is_card_header(rows))

