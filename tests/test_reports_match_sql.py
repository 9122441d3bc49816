"""Every report with a SQL statement of its result matches DuckDB on the sample tables.

The SQL uses plain windows, cubes and unions, so it checks the distributed
operators and rewrites independently.  Runs on the 0.01 scale tables and on
the small tables with NULLs, repeated rows and repeated keys.
"""

import pytest

from ledgerwise.plans import customers, demand, geography, ledger, periods, products, purchasing, salespeople
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_connection

MODULES = [customers, demand, geography, ledger, periods, products, purchasing, salespeople]


def _pairs():
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, name.upper() + "_SQL", None)
            fn = getattr(module, name)
            own = getattr(fn, "__module__", None) == module.__name__
            if own and callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                yield name, fn, sql


PAIRS = sorted(_pairs())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_sql(spark, dataset, name, fn, sql):
    base = data_dir(dataset)
    actual = fn(spark, base)
    con = duck_connection(base)
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = result.fetchall()
    assert actual.columns == expected_cols
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rank_page_distributed_path_matches_sql(spark, dataset):
    base = data_dir(dataset)
    actual = customers.customer_rank_page(spark, base)
    result = duck_connection(base).execute(customers.CUSTOMER_RANK_PAGE_SQL)
    assert_same_rows(actual.collect(), result.fetchall())
