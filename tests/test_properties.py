"""Properties over generated inputs: normalisation is idempotent, encoding round-trips,
results do not depend on partitioning, and the cleaner is stable on its own output."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise import schema
from spokewise.functions import normalize_text

# Each example runs Spark jobs, so examples are few and failures are reported unshrunk.
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck),
                    phases=[Phase.explicit, Phase.reuse, Phase.generate])

texts = st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12), min_size=1,
                 max_size=20)


@SETTINGS
@given(texts)
def test_normalising_twice_changes_nothing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    once = df.select(normalize_text("t").alias("t"))
    twice = once.select(normalize_text("t").alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()]


records = st.lists(
    st.fixed_dictionaries(
        {
            "occ_year": st.sampled_from([2013, 2014, 2019, 2024, 2025, None]),
            "occ_month": st.sampled_from(["JULY", "DECEMBER", "N/A", "", None]),
            "premises": st.sampled_from(["OUTSIDE", "HOUSE", "", None]),
            "division": st.sampled_from(["D27", "D11", None]),
            "status": st.sampled_from(["STOLEN", "RECOVERED", "UNKNOWN", None]),
            "bike_cost": st.one_of(st.none(), st.decimals(min_value=0, max_value=5000, places=2).map(Decimal)),
        }
    ),
    min_size=1,
    max_size=60,
)
