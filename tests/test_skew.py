"""A key holding a third of the rows: results equal a plain-Python brute force."""

import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.operators import audit, dedup, marts, sales, validate
from ledgerline.schemas import ORDER_COLUMNS


def made_up_rows(n: int = 3000):
    # Made-up order rows: every third row repeats one hot order id with varying payloads.
    rows = []
    for i in range(n):
        order_id = "20260701-HOT" if i % 3 == 0 else f"20260701-{i:06d}"
        quantity = str(1 + i % 5) if i % 7 else "0"
        rows.append(
            (order_id, f"2026-07-01T{i % 24:02d}:{i % 60:02d}:00", f"P{100 + i % 4}", "Tent", quantity,
             f"{10 + i % 9}.50", f"{(1 + i % 5) * 10}.00", f"user{i % 50}@example.com", "2026-07-01")
        )
    return rows


def test_hot_key_dedup_audit_and_mart(spark):
    rows = made_up_rows()
    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", folder_date string"
    df = spark.createDataFrame(rows, schema).withColumn("folder_date", F.col("folder_date").cast("date"))
    df = df.repartition(12)

    tagged = validate.tagged_orders(df)
    clean = dedup.keep_one_per_order(validate.valid_rows(tagged)).collect()

    valid = [r for r in rows if r[4] != "0"]
    best = {}
    for r in valid:
        key = r[0]
        payload = (r[1], r[2], r[3], int(r[4]), float(r[5]), float(r[6]), r[7])
        if key not in best or payload < best[key]:
            best[key] = payload
    assert {r["order_id"]: (r["order_ts"], r["product_id"], r["product_name"], r["quantity"], r["unit_price"],
                            r["amount"], r["customer_email"]) for r in clean} == best

    counts = audit.audit_by_date(tagged).collect()[0]
    assert (counts["total"], counts["clean"], counts["rejected"]) == (len(rows), len(best), len(rows) - len(valid))

    shaped = sales.shape_sales(spark.createDataFrame(clean), "2026-07-02 05:00:00")
    mart = {(r["order_date"], r["store_id"]): r for r in marts.daily_store_sales(sales.stage_sales(shaped)).collect()}
    units = defaultdict(int)
    for key, payload in best.items():
        units[datetime.date(2026, 7, 1)] += payload[3]
    assert sum(r["units_sold"] for r in mart.values()) == units[datetime.date(2026, 7, 1)]
    assert sum(r["orders"] for r in mart.values()) == len(best)
