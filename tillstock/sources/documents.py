"""Document tables found in combined extracts.

Some landing folders hold the headers of sales, purchase and credit memo
documents in one extract, their lines in a second, and reservations and lots in
a third.  Each document table is the part of its extract that carries its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.functions.text import decode_escapes
from tillstock.sources.schemas import DOCUMENT_DDL

#: Document table: extract, column that names the part, its value there.
PARTS = {
    "sales_headers": ("document_headers", "source", "Sales"),
    "sales_lines": ("document_lines", "source", "Sales"),
    "purchase_headers": ("document_headers", "source", "Purchase"),
    "purchase_lines": ("document_lines", "source", "Purchase"),
    "credit_memo_headers": ("document_headers", "source", "Credit Memo"),
    "credit_memo_lines": ("document_lines", "source", "Credit Memo"),
    "reservation_entries": ("stock_holds", "kind", "Reservation"),
    "lot_information": ("stock_holds", "kind", "Lot"),
}

#: Columns that the combined extracts name otherwise.
RENAMED = {"lsc_retail_status": "retail_status", "store_no": "shortcut_dimension_1_code"}

#: Enum text, which may be XML-escaped.
ENUMS = ("document_type", "status", "lsc_retail_status", "type")


def read_part(spark: SparkSession, extract_path: str, table: str) -> DataFrame:
    """The rows of ``table`` in the combined extract, typed by the table's schema.

    Columns that the extract lacks are NULL.
    """
    _, column, value = PARTS[table]
    extract = spark.read.parquet(extract_path).where(F.col(column) == value)
    columns = []
    for field in spark.createDataFrame([], DOCUMENT_DDL[table]).schema:
        name = field.name if field.name in extract.columns else RENAMED.get(field.name)
        found = F.col(name) if name in extract.columns else F.lit(None)
        found = decode_escapes(found) if field.name in ENUMS else found
        columns.append(found.cast(field.dataType).alias(field.name))
    return extract.select(*columns)
