"""Properties of the cleaning steps on generated rows, including odd ones."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import audit, dedup, validate
from ledgerline.schemas import ORDER_COLUMNS
from tests.compare import normalized

# Cell values mixing clean and made-up dirty text.
IDS = st.sampled_from(["20260701-001", "20260701-002", "20260702-001", "", None])
TIMES = st.sampled_from(["2026-07-01T10:00:00", "2026-07-01 23:59:59", "2026-07-02T00:00:00Z", "", None, "junk"])
PRODUCTS = st.sampled_from(["P100", "P101", "", None])
NAMES = st.sampled_from(["Tent", "Tent ", "TENT", "Café", "", None])
QUANTITIES = st.sampled_from(["1", "3", "0", "-2", "two", "2.0", "99999999999", "", None])
PRICES = st.sampled_from(["10.00", "1.005", "", None, "abc"])
AMOUNTS = st.sampled_from(["10.00", "0", "-1", "NaN", "Inf", "-Inf", "12.5.0", "", None])
EMAILS = st.sampled_from(["a@b.co", "A@B.CO", "a@b.co ", "not-an-email", "a b@c.de", "a@@b.co", "", None])
DATES = st.sampled_from(["2026-07-01", "2026-07-02"])

ROW = st.tuples(IDS, TIMES, PRODUCTS, NAMES, QUANTITIES, PRICES, AMOUNTS, EMAILS, DATES)
SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", folder_date string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("folder_date", F.col("folder_date").cast("date"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_split_dedup_and_audit_laws(spark, rows):
    df = frame(spark, rows)
    tagged = validate.tagged_orders(df)
    n_valid = validate.valid_rows(tagged).count()
    n_rejected = validate.rejected_rows(tagged).count()
    assert n_valid + n_rejected == len(rows)
    assert tagged.where(F.col("reject_reason").isNull()).count() == 0

    clean = dedup.keep_one_per_order(validate.valid_rows(tagged))
    spread = dedup.keep_one_per_order(validate.valid_rows(validate.tagged_orders(df.repartition(5))))
    assert normalized([tuple(r) for r in clean.collect()]) == normalized([tuple(r) for r in spread.collect()])
    keys = [(r["date"], r["order_id"]) for r in clean.collect()]
    assert len(keys) == len(set(keys))

    for a in audit.audit_by_date(tagged).collect():
        assert a["total"] == a["clean"] + a["rejected"] + a["duplicates_removed"]
        assert a["duplicates_removed"] >= 0
