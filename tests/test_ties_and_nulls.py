"""Price ties, NULL quantity sums and snapshot reruns on hand-built or shared rows."""

import datetime as dt
import tempfile
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from compare import diff, rows_of
from conftest import data_dir
from tillstock.config import DEFAULT
from tillstock.functions.dates import parse_text_date
from tillstock.plans import snapshots, stock
from tillstock.plans.inputs import Inputs
from tillstock.sources.schemas import ALL_DDL


def _table(spark, table, rows):
    """Rows given as dicts; columns not named are NULL."""
    schema = spark.createDataFrame([], ALL_DDL[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_quantity_that_is_null_agrees_with_nothing(spark):
    landed = dt.datetime(2024, 1, 2, 2)
    ledger = [{"company_name": "C", "entry_no": n, "system_row_version": 1, "quantity": q, "extracted_at": landed}
              for n, q in ((1, None), (2, Decimal(3)), (3, Decimal(4)))]
    values = [{"company_name": "C", "entry_no": 10 + n, "item_ledger_entry_no": n, "system_row_version": 1,
               "item_ledger_entry_quantity": q, "extracted_at": landed} for n, q in ((1, None), (2, None), (3, Decimal(4)))]
    inp = Inputs(spark, "unused", documents={"item_ledger_entries": _table(spark, "item_ledger_entries", ledger),
                                             "value_entries": _table(spark, "value_entries", values)})
    found = {(r.entry_no, r.issue) for r in stock.ledger_cost_reconciliation(inp).collect()}
    assert found == {(1, "quantity_mismatch"), (2, "quantity_mismatch")}


def test_rerun_for_an_earlier_date_returns_no_later_weeks(spark):
    folder, path = data_dir("sf0.001"), f"{tempfile.mkdtemp(prefix='snap-')}/weeks"
    snapshots.write_weekly_closing_stock(Inputs(spark, folder), path)
    earlier = replace(DEFAULT, as_of=dt.date(2023, 12, 29))
    weeks = snapshots.write_weekly_closing_stock(Inputs(spark, folder, earlier), path)
    assert weeks.agg(F.max("week_start")).first()[0] == dt.date(2023, 12, 25)


def test_late_postings_rewrite_only_later_weeks(spark, tmp_path):
    """Entries and values of the last months land in part first; then the rest lands, some of it for old weeks."""
    source, folder, path = Path(data_dir("sf0.001")), tmp_path / "landing", f"{tmp_path}/weeks"
    folder.mkdir()
    for table in ("item_cards", "item_variants", "sales_prices"):
        (folder / f"{table}.parquet").symlink_to(source / f"{table}.parquet")
    recent = F.coalesce(parse_text_date("posting_date") >= F.lit("2024-03-04").cast("date"), F.lit(True))
    late = recent & (F.pmod(F.xxhash64("entry_no", "system_row_version"), F.lit(3)) == 0)
    tables = {table: spark.read.parquet(str(source / f"{table}.parquet")) for table in ("item_ledger_entries", "value_entries")}
    written = {}
    for part in (~late, late):
        for table, rows in tables.items():
            rows.where(part).write.mode("append").parquet(str(folder / f"{table}.parquet"))
        inp = Inputs(spark, str(folder))
        got, full = (rows_of(df) for df in (snapshots.write_weekly_closing_stock(inp, path), snapshots.weekly_closing_stock(inp)))
        assert not diff(*got, *full)
        before, written = written, {week.name: {f.name for f in week.glob("*.parquet")} for week in Path(path).glob("week_start=*")}
    kept = [week for week in written if written[week] == before[week]]
    assert max(kept) < min(set(written) - set(kept))
    assert len(kept) > 50


def test_balances_and_measures_share_a_kept_ledger(spark):
    landed = dt.datetime(2024, 1, 2, 2)
    key = {"company_name": "C", "location_code": None, "item_no": "I", "variant_code": "V", "system_row_version": 1, "extracted_at": landed}
    ledger = [key | {"entry_no": n, "location_code": place, "entry_type": "Purchase", "document_type": " ", "quantity": Decimal(n or 5),
                     "remaining_quantity": Decimal(1), "posting_date": day}
              for n, place, day in ((1, "L", "2024-01-01"), (2, "L", "2024-02-01"), (3, None, "2024-01-01"), (None, "L", None))]
    values = [key | {"entry_no": 10 + n, "item_ledger_entry_no": n, "location_code": "L", "cost_amount_actual": Decimal("1.5"),
                     "cost_amount_expected": Decimal(n)} for n in (1, 2, 3)]
    inp = Inputs(spark, "unused", documents={"item_ledger_entries": _table(spark, "item_ledger_entries", ledger * 2),
                                             "value_entries": _table(spark, "value_entries", values * 2)})

    def results():
        return snapshots.closing_spans(inp), stock.ledger_measures(stock.ledger_with_costs(inp))

    before = [rows_of(df) for df in results()]
    stock.keep_costed_ledger(inp)
    for df, rows in zip(results(), before, strict=True):
        assert df.inputFiles() and all("costed-ledger" in file for file in df.inputFiles())
        assert len(rows[1]) >= 2 and not diff(*rows_of(df), *rows)
