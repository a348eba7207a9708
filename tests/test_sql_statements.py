"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import pytest
from compare import duck, same_rows

from tickstream.plans import  prices, prices_sql


def test_compaction_keeps_rows(spark, tables_dir):
    got = [tuple(r) for r in prices.price_table_compaction(spark, tables_dir).collect()]
    want = duck(tables_dir, "SELECT DISTINCT * FROM (" + prices_sql.PRICE_TABLE_COMPACTION_SQL + ")")
    ok, msg = same_rows(got, want)
    assert ok, msg
