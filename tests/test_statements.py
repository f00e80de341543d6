"""Every result with a SQL statement equals that statement run in DuckDB,
on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from equitylens import jobs
from equitylens.statements import sql_files, sql_text
from tests.compare import assert_same

NAMES = sorted(n for n in sql_files() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql_text(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql_text(name))


def test_composite_rating_scores(spark, sf001, odd):
    for root in (sf001, odd):
        got = jobs.composite_rating(spark, root).drop("id", "date_create")
        assert_same(got, root, sql_text("composite_rating_scores"))


def test_industry_overview_scores(spark, sf001, odd):
    for root in (sf001, odd):
        got = jobs.industry_overview(spark, root).drop("createdate", "updatedate")
        assert_same(got, root, sql_text("industry_overview_scores"))


def test_point_in_time_differs_where_data_postdates_the_date(spark, sf001):
    plain = {r["ticker"]: r["growth"] for r in jobs.composite_rating(spark, sf001).collect()}
    pit = {r["ticker"]: r["growth"] for r in jobs.point_in_time_rating(spark, sf001).collect()}
    assert any(plain.get(t) != g for t, g in pit.items()) or plain.keys() != pit.keys()
