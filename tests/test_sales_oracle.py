"""Sales-star OLAP jobs against their reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from starloom.jobs import sales as jobs
from starloom.plans import sales_sql as sql
from tests.conftest import assert_same, duck, spark_rows

CASES = [
    (jobs.revenue_cuboid, sql.REVENUE_CUBOID_SQL),
    (jobs.revenue_slice, sql.REVENUE_SLICE_SQL),
    (jobs.revenue_dice, sql.REVENUE_DICE_SQL),
    (jobs.revenue_roll_up, sql.REVENUE_ROLL_UP_SQL),
    (jobs.revenue_drill_down, sql.REVENUE_DRILL_DOWN_SQL),
    (jobs.revenue_grouping_sets, sql.REVENUE_GROUPING_SETS_SQL),
    (jobs.revenue_cube, sql.REVENUE_CUBE_SQL),
    (jobs.revenue_union_all, sql.REVENUE_UNION_ALL_SQL),
    (jobs.cube_lookup, sql.CUBE_LOOKUP_SQL),
    (jobs.table_overview, sql.TABLE_OVERVIEW_SQL),
    (jobs.order_brand_list, sql.ORDER_BRAND_LIST_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_matches_reference_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), duck(sf001), query)


def test_cube_equals_grouping_sets_and_union(spark, sf001):
    cube = spark_rows(jobs.revenue_cube(spark, sf001))
    assert cube == spark_rows(jobs.revenue_grouping_sets(spark, sf001))
    union = spark_rows(jobs.revenue_union_all(spark, sf001))
    assert len(cube) == len(union)
