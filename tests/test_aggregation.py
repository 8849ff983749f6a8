"""Grouping with nearly a group per row happens after the rows are dealt, in tasks of bounded size."""

import contextlib
import io

from tallyhouse.operators import analytics as A
from tallyhouse.operators import quality as Q
from tallyhouse.operators.gold import Gold
from tallyhouse.sources.schemas import CRM_SALES_DETAILS


def below_exchange(df, key: str) -> str:
    """The part of the physical plan below the last exchange that deals rows by `key` first."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().rsplit(f"Exchange hashpartitioning({key}", 1)[1]


def test_duplicate_lines_are_grouped_after_dealing(spark):
    line, empty = ("SO1", "A-1", 1, 20240101, 20240102, 20240103, 10, 1, 10), (None,) * 9
    found = Q.check_duplicate_sales_lines(spark.createDataFrame([line, line, ("so1", *line[1:]), empty, empty, empty], CRM_SALES_DETAILS))
    assert "partial_" not in below_exchange(found, "sls_ord_num")
    assert {tuple(r) for r in found.collect()} == {(*line, 2), (*empty, 3)}


def test_revenue_by_line_groups_orders_after_dealing(spark):
    products = spark.createDataFrame([(1, "Road"), (2, "Road")], "product_key bigint, product_line string")
    fact = spark.createDataFrame([("a", 1, 5, 1), ("a", 2, 5, 1), ("a", 1, 5, 1), ("b", 1, 2, 2), (None, 1, 1, 1), ("c", None, 7, 3)],
                                 "order_number string, product_key bigint, sales_amount int, quantity int")
    found = A.revenue_by_product_line(Gold(None, products, fact))
    assert "partial_" not in below_exchange(found, "product_key")
    assert {tuple(r) for r in found.collect()} == {("Road", 18, 6, 2), (None, 7, 3, 1)}
