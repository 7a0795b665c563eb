"""One SKU followed through every measure of the stock report, on rows built
here, with the expected values worked out by hand.

as_of is Friday 2024-03-15 and weeks start on Monday.  One company, one item
(unit cost 4, unit price 10, no price-list rows, no variants), stores L1 and
L2 each stocked from the location of the same code.
"""

import datetime as dt
import decimal
import tempfile

import pytest

from conftest import data_dir
from tillstock import jobs
from tillstock.config import Settings
from tillstock.plans import reports
from tillstock.plans.inputs import Inputs
from tillstock.sources.schemas import ALL_DDL

D = decimal.Decimal
AS_OF = dt.date(2024, 3, 15)
LANDED = dt.datetime(2024, 3, 15, 2, 0)
CO = "CO1"


def _write(spark, folder, table, rows):
    schema = spark.createDataFrame([], ALL_DDL[table]).schema
    full = []
    for r in rows:
        r = {"company_name": CO, "system_row_version": 1, "system_modified_at": LANDED - dt.timedelta(hours=4),
             "extracted_at": LANDED, **r}
        full.append(tuple(D(str(r[f.name])) if isinstance(r.get(f.name), (int, float)) and
                          f.dataType.typeName() == "decimal" else r.get(f.name) for f in schema.fields))
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def report(spark):
    folder = tempfile.mkdtemp(prefix="worked-")
    def w(table, rows):
        _write(spark, folder, table, rows)
    flags = {"use_as_in_transit": "False", "closed": "False", "location_is_a_warehouse": "False", "use_adcs": "False"}
    w("locations", [{"code": "L1", "name": "One", **flags}, {"code": "L2", "name": "Two", **flags}])
    w("stores", [{"no": "L1", "name": "One", "location_code": "L1"}, {"no": "L2", "name": "Two", "location_code": "L2"}])
    w("store_locations", [{"store_no": "L1", "location_code": "L1"}, {"store_no": "L2", "location_code": "L2"}])
    w("item_cards", [{"no": "IT1", "unit_price": 10, "unit_cost": 4, "current_active_price": 10}])
    w("item_variants", [])
    w("sales_prices", [])
    led = dict(item_no="IT1", location_code="L1", variant_code="")
    w("item_ledger_entries", [
        dict(led, entry_no=1, posting_date="2024-01-05", entry_type="Purchase", document_type=" ",
             quantity=100, remaining_quantity=75),
        dict(led, entry_no=2, posting_date="2024-02-20", entry_type="Sale", document_type="_x0020_",
             quantity=-20, remaining_quantity=0),
        dict(led, entry_no=3, posting_date="2024-03-01", entry_type="Transfer",
             document_type="Transfer_x0020_Shipment", quantity=-5, remaining_quantity=0)])
    w("value_entries", [
        dict(led, entry_no=11, item_ledger_entry_no=1, cost_amount_actual=380, cost_amount_expected=0),
        dict(led, entry_no=12, item_ledger_entry_no=1, cost_amount_actual=0, cost_amount_expected=20),
        dict(led, entry_no=13, item_ledger_entry_no=2, cost_amount_actual=-80, cost_amount_expected=0),
        dict(led, entry_no=14, item_ledger_entry_no=3, cost_amount_actual=-20, cost_amount_expected=0)])
    pos = dict(store_no="L1", pos_terminal_no="P01", item_no="IT1", variant_code="")
    w("pos_sales_entries", [dict(pos, transaction_no=1, line_no=1, date="2024-02-20", quantity=-20, net_amount=200),
                            dict(pos, transaction_no=2, line_no=1, date="2024-03-14", quantity=-4, net_amount=40)])
    w("pos_entry_status", [dict(pos, transaction_no=1, line_no=1, status="Posted", quantity=-20)])
    w("transfer_headers", [{"no": "TO1", "transfer_from_code": "L1", "transfer_to_code": "L2", "status": "Released"}])
    w("transfer_lines", [{"document_no": "TO1", "line_no": 10000, "derived_from_line_no": 0, "item_no": "IT1",
                          "variant_code": "", "quantity": 12, "quantity_shipped": 5, "quantity_received": 0,
                          "outstanding_quantity": 7, "transfer_from_code": "L1", "transfer_to_code": "L2"}])
    w("lot_information", [{"item_no": "IT1", "variant_code": "", "lot_no": "LOT1", "qc_required": "True",
                           "last_location_code": "L1", "quantity": 3}])
    w("sales_headers", [{"document_type": "Order", "no": "SO1", "status": "Released", "location_code": "L1"},
                        {"document_type": "Return Order", "no": "SR1", "status": "Released", "location_code": "L1"}])
    line = dict(type="Item", no="IT1", variant_code="", location_code="L1", line_no=10000)
    w("sales_lines", [dict(line, document_type="Order", document_no="SO1", quantity=6, outstanding_quantity=6),
                      dict(line, document_type="Return Order", document_no="SR1", quantity=2, outstanding_quantity=2)])
    w("purchase_headers", [
        {"document_type": "Order", "no": "PO1", "status": "Released", "lsc_retail_status": "Sent"},
        {"document_type": "Return Order", "no": "PR1", "status": "Released", "lsc_retail_status": "New"}])
    w("purchase_lines", [
        dict(line, document_type="Order", document_no="PO1", quantity=50, outstanding_quantity=50,
             unit_cost_lcy=4, unit_price_lcy=10),
        dict(line, document_type="Return Order", document_no="PR1", quantity=1, outstanding_quantity=1)])
    w("reservation_entries", [{"entry_no": 1, "positive": "False", "item_no": "IT1", "variant_code": "",
                               "location_code": "L1", "quantity": -2, "source_id": "NONE"}])
    w("credit_memo_headers", [])
    w("credit_memo_lines", [])
    inp = Inputs(spark, folder, Settings(as_of=AS_OF), materialize=True)
    return {r["location_code"]: r.asDict() for r in reports.current_stock_core(inp).collect()}


def _f(v):
    return None if v is None else float(v)


def test_location_one(report):
    r = report["L1"]
    want = dict(qty_on_hand=75, qty_remaining=75, cost_actual=280, cost_expected=20, cost_total=300,
                qty_quality_hold=3, qty_on_transfer_out=7, qty_on_sales_orders=4, qty_unposted=-4,
                qty_purchase_returns=1, qty_reserved=2, qty_available=56, qty_on_order=50, cost_on_order=200,
                retail_on_order=500, qty_in_transit=None, unit_price=10, active_unit_price=10,
                days_since_sale=24, days_since_transfer=14, weeks_since_first_receipt=10,
                qty_received=100, qty_sold=20, qty_sold_56d=24, wk0=4, wk1=0, wk2=0, wk3=20, wk4=0, wk5=0,
                wk6=0, wk7=0, total_8_weeks=24, mean_weekly_sales=12, weeks_with_sales=2)
    assert {k: _f(r[k]) for k in want} == {k: _f(v) for k, v in want.items()}
    assert (r["receipt_band"], r["receipt_sort"]) == ("L_Rec (1-3M)", 2)
    assert r["has_stock"] == "YES"


def test_location_two(report):
    r = report["L2"]
    want = dict(qty_on_hand=None, qty_available=0, qty_in_transit=5, cost_in_transit=20, retail_in_transit=50,
                qty_unshipped=7, cost_unshipped=28, retail_unshipped=70)
    assert {k: _f(r[k]) for k in want} == {k: _f(v) for k, v in want.items()}
    assert (r["receipt_band"], r["receipt_sort"]) == ("Not received yet", 9)
    assert r["has_stock"] == "YES"


def test_stock_report_names_its_members_by_key_only(spark):
    columns = jobs.current_stock(spark, data_dir("sf0.001")).columns
    assert columns[:3] == ["location_skey", "item_skey", "item_variant_skey"]
    assert len(columns) == len(set(columns)) == 56
