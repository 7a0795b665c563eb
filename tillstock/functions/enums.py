"""Small-integer codes of ledger enums, as the ledger fact stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger entry types and their codes.
ENTRY_TYPE_CODES: dict[str, int] = {
    "Purchase": 0, "Sale": 1, "Positive Adjustment": 2, "Negative Adjustment": 3,
    "Transfer": 4, "Consumption": 5, "Output": 6,
}

# Ledger document types and their codes.
DOCUMENT_TYPE_CODES: dict[str, int] = {
    "": 0, "Sales Shipment": 1, "Sales Invoice": 2, "Sales Return Receipt": 3,
    "Sales Credit Memo": 4, "Purchase Receipt": 5, "Purchase Invoice": 6,
    "Purchase Return Shipment": 7, "Purchase Credit Memo": 8, "Transfer Shipment": 9,
    "Transfer Receipt": 10, "Service Shipment": 11, "Service Invoice": 12,
    "Service Credit Memo": 13, "Posted Assembly": 14, "Inventory Receipt": 15,
    "Inventory Shipment": 16, "Direct Transfer": 17,
}


def encode(col, codes: dict[str, int]) -> Column:
    """Exact-match lookup of a text value in a code map; a miss or NULL gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for text, code in codes.items():
        pairs += [F.lit(text), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")
