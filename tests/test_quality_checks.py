"""Each data-quality check on rows with known violations."""

import pytest

from orderlens.operators import quality


def _found(report):
    return {r.subject: (r.check, r.violations, r.passed) for r in report.collect()}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [("a", 1, 10.0), ("a", 1, 0.0), ("b", 1, float("nan")), ("b", 2, None), (None, 1, -1.0),
         ("c", 1, 100.0), ("c", 1, 101.0), ("c", 1, 5.0)],
        "seller string, item int, price double")


def test_missing_values_include_nan(lines):
    assert _found(quality.not_null(lines, ["seller", "item", "price"], "lines.")) == {
        "lines.seller": ("not_null", 1, False), "lines.item": ("not_null", 0, True),
        "lines.price": ("not_null", 2, False)}


@pytest.mark.parametrize("low, high, strict, violations", [
    (0.0, 100.0, False, 4),  # -1, 101 and the two missing ones
    (0.0, 100.0, True, 5),   # and 0
    (None, 100.0, False, 3),
    (0.0, None, False, 3),
])
def test_value_ranges(lines, low, high, strict, violations):
    report = quality.value_ranges(lines, [("price", low, high, strict)])
    assert _found(report) == {"price": ("range", violations, False)}


def test_row_count_bounds(lines):
    for low, high, violations in [(1, None, 0), (8, 8, 0), (9, None, 1), (1, 7, 1)]:
        row = quality.row_count(lines, "lines", low, high).first()
        assert (row.violations, row.passed, row.rows) == (violations, not violations, 8)
    assert not quality.row_count(lines.limit(0), "lines").first().passed


def test_orphans_count_rows_not_keys(spark, lines):
    sellers = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert _found(quality.orphans(lines, sellers, "seller", "id", "seller")) == {
        "seller": ("referential", 5, False)}
    assert _found(quality.orphans(lines.where("seller = 'a'"), sellers, "seller", "id", "seller")) == {
        "seller": ("referential", 0, True)}


def test_unique_key_counts_keys_not_rows(lines):
    assert _found(quality.unique_key(lines, ["seller", "item"], "lines")) == {
        "lines": ("unique_key", 2, False)}
    assert _found(quality.unique_key(lines, ["seller", "item", "price"], "lines")) == {
        "lines": ("unique_key", 0, True)}
