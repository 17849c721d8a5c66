import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators import sales as ops
from tidewater.operators import sales_landing, sketches
from tidewater.plans import sales_reports as rep
from tidewater.sources.csv import SALES_SCHEMA

from oracle import assert_same, duck

CASES = [
    ("clean_sales", rep.CLEAN_SALES_SQL, False),
    ("cleaning_audit", rep.CLEANING_AUDIT_SQL, False),
    ("region_category_stats", rep.REGION_CATEGORY_STATS_SQL, True),
    ("region_stats", rep.REGION_STATS_SQL, True),
    ("customer_stats", rep.CUSTOMER_STATS_SQL, False),
    ("top_region_categories", rep.TOP_REGION_CATEGORIES_SQL, True),
    ("top_customers", rep.TOP_CUSTOMERS_SQL, True),
    ("region_category_rank", rep.REGION_CATEGORY_RANK_SQL, False),
    ("daily_region_revenue", rep.DAILY_REGION_REVENUE_SQL, False),
    ("order_totals", rep.ORDER_TOTALS_SQL, False),
    ("quarantine_order_lines", rep.QUARANTINE_ORDER_LINES_SQL, False),
    ("duplicate_order_lines", rep.DUPLICATE_ORDER_LINES_SQL, False),
    ("sales_text_variants", rep.SALES_TEXT_VARIANTS_SQL, False),
    ("region_category_rollup_normalized", rep.REGION_CATEGORY_ROLLUP_NORMALIZED_SQL, False),
    ("customer_retention", rep.CUSTOMER_RETENTION_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sales_reports_match_sql(spark, data_root, name, sql, ordered, which):
    tables = f"{data_root}/{which}"
    assert_same(getattr(rep, name)(spark, tables), sql, tables, ordered=ordered)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


D = dt.date(2025, 1, 2)


def test_cleaning_rule_edge_cases(spark):
    rows = [
        (1, "C1", "A", "Tools", 2, 3.0, D, "North"),          # kept
        (2, "C1", None, "Tools", 2, 3.0, D, "North"),         # no product
        (3, "C1", "A", None, 2, 3.0, D, "North"),             # no category
        (4, "C1", "A", "Tools", 2, 3.0, D, None),             # no region
        (5, "C1", "A", "Tools", 0, 3.0, D, "North"),          # zero quantity
        (6, "C1", "A", "Tools", -1, 3.0, D, "North"),         # negative quantity
        (7, "C1", "A", "Tools", None, 3.0, D, "North"),       # null quantity
        (8, "C1", None, None, None, 3.0, D, None),            # several faults, removed once
        (None, None, " ", "Tools", 1, None, None, "north"),   # kept: nulls elsewhere, a blank product
        (9, "C1", "N/A", "Tools", 1, -5.0, D, " North"),      # kept: negative price
        (9, "C1", "N/A", "Tools", 1, -5.0, D, " North"),      # its copy is kept too
        (10, "C2", "B", "Toys", 100000, 35000.0, D, "West"),  # no overflow
    ]
    df = _rows(spark, rows)
    clean = ops.clean_sales(df)
    assert clean.count() == 5
    amounts = {r.order_id: r.total_amount for r in clean.collect()}
    assert amounts[10] == 3.5e9
    assert amounts[None] is None
    audit = ops.cleaning_audit(df).first()
    assert (audit.raw_count, audit.clean_count, audit.removed) == (12, 5, 7)
    q = {r.order_id: r.reasons for r in ops.quarantine(df).collect()}
    assert q[8] == ["missing_product", "missing_category", "missing_region", "bad_quantity"]
    assert q[7] == ["bad_quantity"] and q[2] == ["missing_product"]
    assert clean.count() + ops.quarantine(df).count() == df.count()


def test_rollup_null_revenue_sorts_last_and_counts_rows(spark):
    rows = [
        (1, "C1", "A", "Tools", 2, None, D, "North"),
        (2, "C1", "A", "Tools", 3, None, D, "North"),
        (3, None, "A", "Toys", 1, 10.0, D, "North"),
        (None, None, "A", "Toys", 1, 30.0, D, "North"),
    ]
    stats = ops.region_category_stats(ops.clean_sales(_rows(spark, rows))).collect()
    assert [r.category for r in stats] == ["Toys", "Tools"]
    toys, tools = stats
    assert toys.order_count == 1 and toys.total_revenue == 40.0 and toys.avg_order_value == 20.0
    assert tools.total_revenue is None and tools.avg_order_value is None
    assert tools.order_count == 2 and tools.total_quantity == 5
    cust = ops.customer_stats(ops.clean_sales(_rows(spark, rows))).collect()
    assert cust[0].customer_id is None and cust[0].total_spent == 40.0
    assert cust[1].customer_id == "C1" and cust[1].total_spent is None


def test_rank_and_share(spark):
    rows = [(1, "C", "A", c, 1, p, D, "R") for c, p in
            [("x", 10.0), ("y", 10.0), ("z", 5.0), ("w", None)]]
    ranked = {r.category: r for r in ops.region_category_rank(
        ops.region_category_stats(ops.clean_sales(_rows(spark, rows)))).collect()}
    assert ranked["x"].revenue_rank == 1 and ranked["y"].revenue_rank == 1
    assert ranked["z"].revenue_rank == 3 and ranked["w"].revenue_rank == 4
    assert ranked["z"].region_share == pytest.approx(0.2) and ranked["w"].region_share is None


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    a = ops.customer_stats(ops.clean_sales(lines)).collect()
    b = ops.customer_stats(ops.clean_sales(lines.repartition(13))).collect()
    assert len(a) == len(b)
    for x, y in zip(sorted(a, key=lambda r: str(r.customer_id)), sorted(b, key=lambda r: str(r.customer_id))):
        assert x.customer_id == y.customer_id and x.order_count == y.order_count
        assert (x.total_spent is None and y.total_spent is None) or math.isclose(x.total_spent, y.total_spent)


def test_revenue_law(spark, sf001):
    r = rep.region_category_stats(spark, sf001).agg(F.sum("total_revenue")).first()[0]
    c = rep.customer_stats(spark, sf001).agg(F.sum("total_spent")).first()[0]
    assert math.isclose(r, c, rel_tol=1e-9)


def test_describe_clean_schema(spark, sf001):
    rows = rep.describe_clean_schema(spark, sf001).collect()
    assert [(r.position, r.name, r.type) for r in rows] == [
        (1, "order_id", "int"), (2, "customer_id", "string"), (3, "product", "string"),
        (4, "category", "string"), (5, "quantity", "int"), (6, "unit_price", "double"),
        (7, "order_date", "date"), (8, "region", "string"), (9, "total_amount", "double")]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_bounds(spark, data_root, which):
    tables = f"{data_root}/{which}"
    _, exact = duck(f"SELECT region, COUNT(DISTINCT customer_id) AS d, COUNT(*) AS n "
                    f"FROM ({rep.CLEAN_SALES_SQL}) GROUP BY region", tables)
    got = {r.region: r for r in rep.approx_distinct_customers(spark, tables).collect()}
    assert len(got) == len(exact)
    for region, d, n in exact:
        g = got[region]
        assert g.lines == n
        tol = 0.05 * d if d >= 1000 else max(0.10 * d, 2)
        assert abs(g.approx_customers - d) <= tol


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_quantiles_against_brute_force(spark, sf001):
    got = rep.approx_line_value_quantiles(spark, sf001).collect()
    _, amounts = duck(f"SELECT region, category, total_amount FROM ({rep.CLEAN_SALES_SQL}) "
                      f"WHERE total_amount IS NOT NULL", sf001)
    groups = {}
    for region, category, amount in amounts:
        groups.setdefault((region, category), []).append(amount)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.region, r.category)]
        assert r.n == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, getattr(r, name), q), (r, name)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_heavy_hitters_against_exact_counts(spark, data_root, which):
    tables = f"{data_root}/{which}"
    _, exact = duck(f"SELECT product, COUNT(*) AS c FROM ({rep.CLEAN_SALES_SQL}) GROUP BY product",
                    tables)
    counts = dict(exact)
    n = sum(counts.values())
    got = {r.product: r.approx_lines for r in rep.heavy_hitter_products(spark, tables).collect()}
    for p, c in counts.items():
        if c > 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * n


def test_customer_segments_cover_every_customer(spark, sf001):
    seg = rep.customer_segments(spark, sf001)
    stats = rep.customer_stats(spark, sf001)
    assert seg.count() == stats.count()
    tiers = {r.spend_tier for r in seg.select("spend_tier").distinct().collect()}
    assert tiers <= {"high", "mid", "low", "none"} and {"high", "low"} <= tiers


def test_sketches_on_small_rows(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(1, 101)] + [("b", None)], "g string, v double")
    q = sketches.approx_quantiles(df, ["g"], "v", {"p50": 0.5}).collect()
    assert len(q) == 1 and q[0].n == 100 and q[0].p50 == 50.0


def test_normalized_rollup_folds_any_accent(spark):
    clean = ops.clean_sales(_rows(spark, [
        (1, "C1", "p", "To\u0161ky", 1, 2.0, None, "north"), (2, "C1", "p", " tos\u030cky", 2, 3.0, None, "NORTH\u00a0"),
        (3, "C1", "p", "\u00f8", 1, None, None, "\u2003")]))
    rows = {(r.region, r.category): tuple(r)[2:] for r in ops.region_category_rollup_normalized(clean).collect()}
    assert rows == {("north", "tosky"): (2, 8.0, 4.0, 3, 2), ("", "\u00f8"): (1, None, None, 1, 1)}


def test_landing_check_names_every_fault(spark):
    # Made-up CSV lines for the test, most of them faulty on purpose.
    cases = {
        '1,C1,"a, b",Toys,2,9.50,2025-01-31,North': [], "": ["blank"], "  ": ["blank"], ",,,,,,,": [],
        "1,C1,p": ["short"], "x,C1,p": ["short", "order_id"],
        "3000000000,C1,p,Toys,two,12.5.0,2025-02-30,North,,": ["long", "order_id", "quantity", "unit_price", "order_date"],
        '1,C1,p,Toys,-1,"12,50",14/03/2025,North': ["unit_price", "order_date"], "1,C1,p,Toys,1.0,-15,2025-3-1,N": ["quantity", "order_date"],
    }
    lines = [("f.csv", k, line) for k, line in enumerate(["order_id,customer_id", *cases], 1)]
    landed = spark.createDataFrame(lines + lines[-1:], "path string, line_no long, line string")
    checked = sales_landing.checked_lines(landed)
    assert {r.line: r.faults for r in checked.collect()} == cases
    assert [tuple(r) for r in sales_landing.file_summary(checked).collect()] == [("f.csv", 9, 7)]


def test_products_bought_together_matches_sql(spark, data_root, monkeypatch):
    from tidewater.operators import baskets
    from tidewater.plans import sales_reports
    for block in (200, 2):                      # small blocks spread every order over tasks
        monkeypatch.setattr(baskets, "BLOCK", block)
        for which in ("sf0.01", "odd"):
            tables = f"{data_root}/{which}"
            assert_same(sales_reports.products_bought_together(spark, tables), sales_reports.PRODUCTS_BOUGHT_TOGETHER_SQL,
                        tables)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_beats_the_yearly_mean(spark, data_root, which):
    """Over the first four of the last five weeks, with errors of three quarters at most."""
    from tidewater.operators.sales_forecast import weekly_sales_forecast
    from tidewater.plans import sales_reports
    clean = sales_reports.clean_lines(spark, f"{data_root}/{which}").filter("order_date is not null").withColumn(
        "week", F.trunc("order_date", "week"))
    last = clean.agg(F.max("week")).first()[0]
    weeks = [last - dt.timedelta(7 * k) for k in range(1, 5)]
    past = clean.filter(F.col("week") < min(weeks))
    lines = {(r.category, r.week): r["count"] for r in clean.groupBy("category", "week").count().collect()}
    found = {(r.category, r.week_start): r.forecast_lines for r in weekly_sales_forecast(past).collect()}
    year = past.filter(F.col("week") >= min(weeks) - dt.timedelta(52 * 7)).groupBy("category").count().collect()
    mean = {r.category: r["count"] / 52 for r in year}
    keys = [(category, week) for category in {category for category, _ in [*lines, *found]} for week in weeks]
    assert {week for _, week in found} == set(weeks) and min(found.values()) >= 0
    error = lambda expect: sum(abs(lines.get(key, 0) - expect(key)) for key in keys)
    assert error(lambda key: found.get(key, 0)) <= 0.75 * error(lambda key: mean.get(key[0], 0))


def test_forecast_of_no_sales(spark):
    from tidewater.operators.sales_forecast import weekly_sales_forecast
    assert weekly_sales_forecast(ops.clean_sales(_rows(spark, []))).count() == 0


def test_copies_are_counted_by_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(ops, "LINES_PER_TASK", 5)
    lines = spark.range(100).selectExpr("if(id < 3, null, id div 2) as order_id", "concat('Pen ', id div 10) as product")
    copies = ops.duplicate_lines(lines)
    assert copies.rdd.getNumPartitions() == 20
    found = {r.order_id: r.copies for r in copies.collect()}
    assert found == {None: 3, **{i: 2 for i in range(2, 50)}}
