"""Document measures against SQL over the document tables of a landing folder."""

import tempfile

import duckdb
import pytest

from compare import diff, rows_of
from conftest import data_dir
from tillstock.plans import documents
from tillstock.plans.inputs import Inputs
from tillstock.sources.documents import PARTS

CURRENT = {
    "sales_headers": "company_name, document_type, no",
    "sales_lines": "company_name, document_type, document_no, line_no",
    "purchase_headers": "company_name, document_type, no",
    "purchase_lines": "company_name, document_type, document_no, line_no",
    "reservation_entries": "company_name, entry_no, positive",
    "lot_information": "company_name, item_no, variant_code, lot_no",
    "transfer_headers": "company_name, no",
    "credit_memo_headers": "company_name, no",
    "credit_memo_lines": "company_name, document_no, line_no",
    "stores": "company_name, no",
    "store_locations": "company_name, store_no, location_code",
    "pos_sales_entries": "company_name, store_no, pos_terminal_no, transaction_no, line_no",
}

DAY = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE "
       "WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y')::DATE END")


def _cur(t):
    return (f"(SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY {CURRENT[t]} "
            f"ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)")


SQL = {
    "open_sales_orders": f"""
        SELECT h.company_name, h.location_code, l.no AS item_no, l.variant_code,
               sum(CASE WHEN h.document_type = 'Return Order' THEN -l.outstanding_quantity
                        ELSE l.outstanding_quantity END) AS qty
        FROM {_cur('sales_headers')} h JOIN {_cur('sales_lines')} l
          ON l.company_name = h.company_name AND l.document_type = h.document_type AND l.document_no = h.no
        WHERE l.type = 'Item' AND lower(h.status) = 'released' AND h.document_type IN ('Order', 'Return Order')
        GROUP BY ALL HAVING sum(l.outstanding_quantity) <> 0""",
    "purchase_returns": f"""
        SELECT h.company_name, l.location_code, l.no AS item_no, l.variant_code, sum(l.quantity) AS qty
        FROM {_cur('purchase_headers')} h JOIN {_cur('purchase_lines')} l
          ON l.company_name = h.company_name AND l.document_type = h.document_type AND l.document_no = h.no
        WHERE h.document_type = 'Return Order' AND lower(h.status) = 'released'
        GROUP BY ALL HAVING sum(l.quantity) <> 0""",
    "open_purchase_orders": f"""
        SELECT h.company_name, l.location_code, l.no AS item_no, l.variant_code,
               sum(l.outstanding_quantity) AS qty, sum(l.unit_cost_lcy::DOUBLE * l.outstanding_quantity::DOUBLE) AS cost,
               sum(l.unit_price_lcy::DOUBLE * l.outstanding_quantity::DOUBLE) AS retail
        FROM {_cur('purchase_headers')} h JOIN {_cur('purchase_lines')} l
          ON l.company_name = h.company_name AND l.document_type = h.document_type AND l.document_no = h.no
        WHERE h.document_type = 'Order' AND lower(h.status) = 'released'
          AND h.lsc_retail_status IN ('New', 'Part. receipt', 'Sent') AND l.outstanding_quantity > 0
        GROUP BY ALL""",
    "reserved_stock": f"""
        SELECT company_name, location_code, item_no, variant_code, abs(sum(quantity)) AS qty
        FROM {_cur('reservation_entries')} r
        WHERE positive = 'False'
          AND source_id NOT IN (SELECT no FROM {_cur('transfer_headers')} t WHERE lower(t.status) = 'released')
          AND source_id NOT IN (SELECT no FROM {_cur('sales_headers')} s WHERE lower(s.status) = 'released')
        GROUP BY ALL HAVING sum(quantity) <> 0""",
    "quality_hold": f"""
        SELECT company_name, last_location_code AS location_code, item_no, variant_code, sum(quantity) AS qty
        FROM {_cur('lot_information')} WHERE qc_required = 'True' GROUP BY ALL""",
}

NET_56 = f"""
    WITH pos AS (
      SELECT p.company_name, b.location_code, p.item_no, p.variant_code, -p.quantity AS q
      FROM {_cur('pos_sales_entries')} p LEFT JOIN {_cur('store_locations')} b
        ON b.company_name = p.company_name AND b.store_no = p.store_no
      WHERE {DAY.format(c='p.date')} >= DATE '2024-05-04'
    ), cm AS (
      SELECT h.company_name,
             CASE WHEN l.location_code = '' THEN s.location_code ELSE l.location_code END AS location_code,
             l.no AS item_no, l.variant_code, -l.quantity AS q,
             coalesce({DAY.format(c='l.posting_date')}, {DAY.format(c='h.posting_date')}) AS d, l.type
      FROM {_cur('credit_memo_headers')} h
      LEFT JOIN {_cur('credit_memo_lines')} l ON l.company_name = h.company_name AND l.document_no = h.no
      LEFT JOIN {_cur('stores')} s ON s.company_name = h.company_name AND s.no = coalesce(l.store_no, h.store_no)
    )
    SELECT company_name, location_code, item_no, variant_code, sum(q) AS qty_sold_56d FROM (
      SELECT * FROM pos
      UNION ALL
      SELECT company_name, location_code, item_no, variant_code, q FROM cm
      WHERE location_code <> '' AND type = 'Item' AND q <> 0 AND d >= DATE '2024-05-04'
    ) GROUP BY ALL"""


@pytest.fixture(scope="module")
def setup(spark):
    scratch, folder = tempfile.mkdtemp(prefix="docs-test-"), data_dir("sf0.01")
    inp = Inputs(spark, folder, materialize=True)
    con = duckdb.connect()
    for name in PARTS:
        inp.staging(name).write.parquet(f"{scratch}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/{name}/*.parquet')")
    for table in ("transfer_headers", "stores", "store_locations", "pos_sales_entries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return spark, inp, con


def test_parts_cover_the_combined_extracts(setup):
    spark, inp, _ = setup
    for extract in ("document_headers", "document_lines", "stock_holds"):
        parts = [name for name, (source, _, _) in PARTS.items() if source == extract]
        assert sum(inp.staging(name).count() for name in parts) == spark.read.parquet(f"{data_dir('sf0.01')}/{extract}.parquet").count()


@pytest.mark.parametrize("name", sorted(SQL))
def test_document_measure(setup, name):
    spark, inp, con = setup
    got = rows_of(getattr(documents, name)(inp))
    cur = con.execute(SQL[name])
    want = ([d[0] for d in cur.description], cur.fetchall())
    problem = diff(got[0], got[1], want[0], want[1])
    assert not problem, problem
    assert got[1], f"{name} returned no rows"


def test_net_sales_56_days(setup):
    from tillstock.plans import reports
    spark, inp, con = setup
    got = rows_of(documents.net_sales_56_days(inp, reports._credit_memo_lines(inp)))
    cur = con.execute(NET_56)
    want = ([d[0] for d in cur.description], cur.fetchall())
    problem = diff(got[0], got[1], want[0], want[1])
    assert not problem, problem


CREDIT_MEMO = f"""
    SELECT h.company_name, h.no AS document_no, l.line_no, coalesce(l.store_no, h.store_no) AS store_no,
           CASE WHEN l.location_code = '' THEN s.location_code ELSE l.location_code END AS location_code,
           l.no AS item_no, l.variant_code, l.type, l.quantity, l.amount,
           coalesce({DAY.format(c='l.posting_date')}, {DAY.format(c='h.posting_date')}) AS posting_date,
           h.sell_to_customer_no, h.document_type, l.unit_price, {DAY.format(c='h.due_date')} AS due_date, h.reason_code,
           h.location_code AS header_location_code, l.location_code AS line_location_code
    FROM {_cur('credit_memo_headers')} h
    LEFT JOIN {_cur('credit_memo_lines')} l ON l.company_name = h.company_name AND l.document_no = h.no
    LEFT JOIN {_cur('stores')} s ON s.company_name = h.company_name AND s.no = coalesce(l.store_no, h.store_no)"""


def test_fact_credit_memo_columns_besides_keys(setup):
    from tillstock.plans import dimensions
    spark, inp, con = setup
    fact = documents.fact_credit_memo(inp, dimensions.dim_store(inp), dimensions.dim_location(inp))
    cur = con.execute(CREDIT_MEMO)
    want = ([d[0] for d in cur.description], cur.fetchall())
    got = rows_of(fact.select(*want[0]))
    problem = diff(got[0], got[1], want[0], want[1])
    assert not problem, problem
    keys = fact.select("store_skey", "location_skey").collect()
    assert all(r[0] is not None and r[1] is not None for r in keys)
