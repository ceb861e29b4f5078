import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

from citytally.plans.sales import baskets, jobs, products
from citytally.sources.feeds import PURCHASES
from tests.support import to_multiset, table, write_csv_file

FIELDS = "customer_id product_id sale_date item_cost"


def test_sales_summary_counts_distinct_customers_and_skips_invalid_rows(
    spark, tmp_path
):
    rows = [
        (7, "T1", "2018/02/28", "B, large", "0.10"),
        (8, "T2", "junk", "B, large", "0.20"),
        (7, "T3", "2018/03/01", "B, large", "-1"),
        (9, "T4", "2018/03/01", "A", "9999999999999999.99"),
        (9, "T4", "2018/03/01", "A", "0.02"),
        (None, "T5", "2018/03/01", "A", "1"),
        (6, "T6", "2018/03/01", "", "1"),
        (6, "T6", "2018/03/01", "C", "$4.99"),
    ]
    header = ["Customer ID", "Transaction ID", "Date", "Product ID", "Item Cost"]
    purchases_path = write_csv_file(tmp_path / "purchases.csv", header, rows)
    output_path = tmp_path / "summary.csv"
    jobs.write_sales_summary(spark, purchases_path, str(output_path))
    assert output_path.read_text().splitlines() == [
        "Product ID,Customer Count,Total Revenue",
        "A,1,10000000000000000.01",
        '"B, large",2,-0.70',
    ]


def test_returning_customer_starts_new_consecutive_run(spark):
    purchases = table(
        spark, PURCHASES, FIELDS, [(c, "P", None, "1") for c in (1, 1, 2, 1)]
    )
    assert products.count_customer_runs(purchases).collect() == [("P", 3, 2)]


def test_revenue_is_pivoted_by_year(spark):
    cost_by_date = {
        "2015/01/01": "1.01",
        "2019/12/31": "3",
        "2020/01/01": "50",
        "2017/02/29": "60",
    }
    purchases = table(
        spark, PURCHASES, FIELDS, [(1, "P", *sale) for sale in cost_by_date.items()]
    )
    trends = products.compute_revenue_trends(purchases)
    assert trends.collect() == [("P", Decimal("1.01"), 0, 0, 0, 3, 0.398)]


def test_load_quarantines_invalid_rows_and_overwrites_previous_load(spark, tmp_path):
    rows = [
        (1, "P", "2018/02/28", "-1.5"),
        (None, "N/A", "2018/02/28", "1"),
        (1, "N/A", "2018/02/28", "1"),
        (1, "P", "2018-02-28", "1"),
        (1, "P", "2018/02/28", None),
    ]
    purchases = table(spark, PURCHASES, FIELDS, rows)
    jobs.PurchaseStore(spark, str(tmp_path)).load(purchases.union(purchases))
    store = jobs.PurchaseStore(spark, str(tmp_path))
    store.load(purchases)
    assert store.typed.read().collect() == [
        (1, 1, "P", date(2018, 2, 28), Decimal("-1.5"))
    ]
    reasons = ["no_customer", "no_product", "bad_date", "bad_cost"]
    rejected = [(*row, reason) for row, reason in zip(purchases.collect()[1:], reasons)]
    assert to_multiset(store.quarantine.read()) == to_multiset(rejected)


def test_pair_counts_are_exact_when_large_baskets_are_split_into_blocks(spark):
    rng = random.Random(3)
    product_ids = [f"P{i}" for i in range(60)]
    transactions = [
        sorted(rng.sample(product_ids, size)) for size in [50, 50, 30, *[1, 2, 3] * 10]
    ]
    rows = [
        (f"T{i}", product)
        for i, basket in enumerate(transactions)
        for product in basket
    ]
    purchases = table(spark, PURCHASES, "transaction_id product_id", rows + rows[:40])
    item_counts = Counter(product for _, product in rows)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    assert to_multiset(
        baskets.find_frequent_product_pairs(purchases, block_products=8)
    ) == to_multiset(
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(transactions) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    )
