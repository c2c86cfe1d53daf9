"""Tests that anomaly scoring shuffles sales rows without their peer-group statistics."""

from __future__ import annotations

import re

from starloom.models import anomalies
from starloom.plans.silver import cleanse_sales
from starloom.sources.feeds import Feed
from starloom.sources.scratch import materialise
from tests.support import RUN_TIME, create_dataframe, get_query_plan, make_sales_row


def test_sales_shuffles_exclude_statistics_columns(spark, as_if_large, monkeypatch):
    plans = []

    def materialise_spy(df):
        plans.append(get_query_plan(df, "formatted"))
        return materialise(df)

    monkeypatch.setattr(anomalies, "materialise", materialise_spy)
    rows = [
        *(make_sales_row(f"O{i}") for i in range(9)),
        make_sales_row("dear", sales=2000, price=1000),
    ]
    sales_df = materialise(
        cleanse_sales(create_dataframe(spark, Feed.SALES.schema, rows))
    )
    products_df = create_dataframe(
        spark, "prd_key string, prd_start_dt date", [("P1", RUN_TIME.date())]
    )
    (anomaly,) = (
        anomalies.rank_anomalies(sales_df, products_df).filter("flagged").collect()
    )
    shuffle_inputs = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plans[0])
        if "sls_ord_num" in columns
    ]

    assert (anomaly.sls_ord_num, anomaly.reason) == ("dear", "price_for_product")
    assert len(shuffle_inputs) == 2 and not re.search(
        "usual_|_for_product", "".join(shuffle_inputs)
    )
