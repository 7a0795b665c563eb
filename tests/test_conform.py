"""Values held against a declared schema, on rows made up for the test."""

from decimal import Decimal

import pytest

from tillstock.operators.conform import conform


@pytest.mark.parametrize(("value", "fits"), [
    ("999999999999999.5", True), ("999999999999999.99999", True), ("1000000000000000", False), ("-1000000000000000", False),
    ("1.00000000000000000001", False), ("-1.00001", True), ("1.000010", True), ("0.000001", False), ("999999999999999999", False), (None, True), ("0", True)])
def test_numbers_are_not_rounded_to_fit(spark, value, fits):
    rows = spark.createDataFrame([(1, value and Decimal(value))], "id int, n decimal(38,20)")
    passed, broken = conform(rows, "n decimal(20,5)", ["id"])
    assert [tuple(r) for r in broken.collect()] == ([] if fits else [(1, "n", "precision")])
    assert dict(passed.dtypes)["n"] == "decimal(20,5)"
    assert [r.n for r in passed.collect()] == ([value and Decimal(value)] if fits else [])


def test_each_broken_rule_has_its_reason(spark):
    rows = spark.createDataFrame([(1, "abc", "2024-02-30", "x"), (2, None, "2024-02-29", "7"), (3, "ab ", None, None), (4, "é", "", "1.5")],
                                 "id int, code string, day string, n string")
    passed, broken = conform(rows, "code varchar(2) not null, day date, n decimal(4,1)", ["id"])
    assert sorted(map(tuple, broken.collect())) == [
        (1, "code", "max_length"), (1, "day", "type"), (1, "n", "type"), (2, "code", "not_null"), (3, "code", "max_length"), (4, "day", "type")]
    assert passed.dtypes == [("id", "int"), ("code", "string"), ("day", "date"), ("n", "decimal(4,1)")]
    assert passed.count() == 0
