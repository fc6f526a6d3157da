"""Check that daily medians and the last known price are computed with a single sort."""

from tests.inputs import make_dataframe, record
from tests.test_plans import explain_plan
from tillhouse.plans.pricing import recovery


def test_store_price_lookup_plan_has_single_sort(spark, monkeypatch):
    plans, original_lookup = [], recovery.lookup

    def lookup_spy(df, table, *args, **kwargs):
        if "store_price" in table.columns:
            plans.append(explain_plan(table, "simple"))
        return original_lookup(df, table, *args, **kwargs)

    monkeypatch.setattr(recovery, "lookup", lookup_spy)
    recovery.impute_price_as_of(
        make_dataframe(spark, [record(), record(price_per_unit=None)])
    )
    assert [plan.count("- Sort ") for plan in plans] == [1]
