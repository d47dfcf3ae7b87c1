"""Retail plan queries: landed pages to bills compared with the benchmark offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import retail as R
from gridlens.sources.tables import read_table


def _plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.residential_electricity(read_table(spark, base_dir, "plan_responses"))


def _bench(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.benchmark_prices(read_table(spark, base_dir, "dmo_prices"))


def explode_plan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per plan of each retailer's readable pages."""
    return R.plan_rows(R.explode_plan_pages(read_table(spark, base_dir, "plan_responses"), R.PLAN_NAME))


def plan_outlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outline fields of residential electricity plans."""
    return R.plan_outlines(_plans(spark, base_dir))


def plan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pricing model, tariff-period count and optional-part flags per plan."""
    return R.plan_features(_plans(spark, base_dir))


def simple_tariff_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-rate plans with one tariff period, no demand charge and one rate."""
    return R.simple_tariff_plans(_plans(spark, base_dir))


def read_benchmark_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark offers with money and usage parsed to numbers."""
    return _bench(spark, base_dir)


def assign_plan_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """First benchmark zone among each plan's distributors."""
    return R.assign_zone(plan_outlines(spark, base_dir), read_table(spark, base_dir, "dmo_prices"))


def attach_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark price and usage per plan by zone and controlled-load flag."""
    plans = _plans(spark, base_dir)
    zoned = R.assign_zone(R.plan_outlines(plans), read_table(spark, base_dir, "dmo_prices"))
    return R.attach_benchmark(zoned, R.plan_features(plans), _bench(spark, base_dir))


def _bills(spark: SparkSession, base_dir: str) -> DataFrame:
    plans = _plans(spark, base_dir)
    zoned = R.assign_zone(R.plan_outlines(plans), read_table(spark, base_dir, "dmo_prices"))
    return R.estimate_bills(R.simple_tariff_plans(plans), zoned, _bench(spark, base_dir))


def estimate_annual_bill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual bill of each simple plan at benchmark usage and its gap to the benchmark."""
    return _bills(spark, base_dir)


def plans_above_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans billed at or above the benchmark, with the excess and the count per zone."""
    return R.above_benchmark(_bills(spark, base_dir))


def bill_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills per zone in ten equal bins beside the zone's benchmark."""
    return R.bill_histogram(_bills(spark, base_dir))


def order_plan_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened plan table: identity columns first, then tariff columns by name."""
    plans = _plans(spark, base_dir)
    flat = R.plan_outlines(plans).drop("distributors").join(R.flatten_tariff(plans), "plan_id")
    return R.order_columns(flat, ["plan_id", "brand", "brand_name", "display_name"])


# ---------------------------------------------------------------- SQL statements
# Plain SQL over the raw plan_responses and dmo_prices tables; tests run it with DuckDB and compare rows.

# plans of each retailer's pages, read in page order up to the first empty, failed or missing page
EXPLODED_PLANS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plan_responses),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY retailer, page ORDER BY fetched_at DESC,
                                                  response_id DESC) AS rn FROM d)
      WHERE rn = 1 AND page >= 1),
p AS (SELECT retailer, page, status,
             CASE WHEN json_valid(body) THEN json_extract(body, '$.data.plans') END AS plans FROM u),
f AS (SELECT *, NOT (status = 200 AND coalesce(json_array_length(plans) > 0, false))
                OR page <> row_number() OVER (PARTITION BY retailer ORDER BY page) AS bad FROM p),
s AS (SELECT retailer, min(CASE WHEN bad THEN page END) AS stop FROM f GROUP BY retailer),
r AS (SELECT f.* FROM f JOIN s USING (retailer) WHERE s.stop IS NULL OR f.page < s.stop),
e AS (SELECT retailer, page, unnest(generate_series(0, CAST(json_array_length(plans) AS BIGINT) - 1)) AS i, plans
      FROM r)
SELECT retailer, page, CAST(i + 1 AS INTEGER) AS pos, json_extract(plans, '$[' || i || ']') AS plan FROM e
"""

# one row per plan of the landed pages with its id and brand
EXPLODE_PLAN_PAGES_SQL = f"""
SELECT retailer, page, pos, json_extract_string(plan, '$.planId') AS plan_id,
       json_extract_string(plan, '$.brand') AS brand
FROM ({EXPLODED_PLANS_SQL})
"""

# outline fields of residential electricity plans, first occurrence per plan id
PLAN_OUTLINES_SQL = f"""
WITH x AS (SELECT *, json_extract_string(plan, '$.planId') AS plan_id FROM ({EXPLODED_PLANS_SQL})
           WHERE json_extract_string(plan, '$.fuelType') = 'ELECTRICITY'
             AND json_extract_string(plan, '$.customerType') = 'RESIDENTIAL'),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY retailer, page, pos) AS rn FROM x
                     WHERE plan_id IS NOT NULL) WHERE rn = 1)
SELECT plan_id, json_extract_string(plan, '$.brand') AS brand, json_extract_string(plan, '$.brandName') AS brand_name,
       json_extract_string(plan, '$.fuelType') AS fuel_type, json_extract_string(plan, '$.type') AS plan_type,
       json_extract_string(plan, '$.customerType') AS customer_type,
       json_extract_string(plan, '$.displayName') AS display_name,
       json_extract_string(plan, '$.effectiveFrom') AS effective_from,
       coalesce(CAST(json_extract(plan, '$.geography.distributors') AS VARCHAR[]), []) AS distributors
FROM f
"""


def _money_sql(c: str) -> str:
    return f"TRY_CAST(nullif(trim(replace(replace({c}, '$', ''), ',', '')), '') AS DOUBLE) AS {c}"


# benchmark money and usage text parsed to numbers
READ_BENCHMARK_PRICES_SQL = f"""
SELECT distribution_zone, controlled_load,
       {", ".join(_money_sql(c) for c in ("dmo_price", "dmo_kw", "cl_kw", "cl1_usage", "cl2_usage"))}
FROM dmo_prices
"""

# first benchmark zone, in ascending order, among each plan's distributors
ASSIGN_PLAN_ZONE_SQL = f"""
WITH o AS ({PLAN_OUTLINES_SQL}), z AS (SELECT DISTINCT distribution_zone AS zone FROM dmo_prices
                                       WHERE distribution_zone IS NOT NULL)
SELECT plan_id, min(zone) AS zone FROM (SELECT plan_id, unnest(distributors) AS zone FROM o) JOIN z USING (zone)
GROUP BY plan_id
"""

# residential electricity plans, first occurrence per plan id, with the plan JSON
_RESIDENTIAL_PLANS_SQL = PLAN_OUTLINES_SQL.split("\nSELECT plan_id, json_extract_string(plan, '$.brand')")[0] + """
SELECT plan_id, json_extract(plan, '$.electricityContract') AS c FROM f
"""

# pricing model, tariff-period count and which optional contract parts are present
PLAN_FEATURES_SQL = f"""
WITH p AS ({_RESIDENTIAL_PLANS_SQL})
SELECT plan_id, json_extract_string(c, '$.pricingModel') AS pricing_model,
       CAST(coalesce(json_array_length(json_extract(c, '$.tariffPeriod')), 0) AS INTEGER) AS n_periods,
       {", ".join(f"coalesce(list_contains(json_keys(c), '{k}'), false) AS {f}" for f, k in (
           ("has_controlled_load", "controlledLoad"), ("has_discounts", "discounts"), ("has_incentives", "incentives"),
           ("has_eligibility", "eligibility"), ("has_green_power", "greenPowerCharges"),
           ("has_solar", "solarFeedInTariff")))}
FROM p
"""

# single-rate plans with one tariff period, no demand charge and one rate
SIMPLE_TARIFF_PLANS_SQL = f"""
WITH p AS ({_RESIDENTIAL_PLANS_SQL}), t AS (SELECT plan_id, c, json_extract(c, '$.tariffPeriod') AS tp FROM p)
SELECT plan_id, CAST(json_extract(tp, '$[0].dailySupplyCharges') AS DOUBLE) AS daily_supply,
       CAST(json_extract(tp, '$[0].singleRate.rates[0].unitPrice') AS DOUBLE) AS unit_price
FROM t
WHERE json_extract_string(c, '$.pricingModel') = 'SINGLE_RATE' AND json_array_length(tp) = 1
  AND coalesce(json_array_length(json_extract(tp, '$[0].demandCharges')), 0) = 0
  AND json_array_length(json_extract(tp, '$[0].singleRate.rates')) = 1
"""

# benchmark price and usage per plan by zone and controlled-load flag
ATTACH_BENCHMARK_SQL = f"""
WITH z AS ({ASSIGN_PLAN_ZONE_SQL}), f AS ({PLAN_FEATURES_SQL}), b AS (SELECT DISTINCT * FROM ({READ_BENCHMARK_PRICES_SQL}))
SELECT z.plan_id, z.zone, f.has_controlled_load AS controlled_load, b.dmo_price, b.dmo_kw, b.cl_kw
FROM z JOIN f USING (plan_id)
LEFT JOIN b ON b.distribution_zone = z.zone AND b.controlled_load = f.has_controlled_load
"""

# annual bill of each simple plan at benchmark usage, and its gap to the benchmark
ESTIMATE_ANNUAL_BILL_SQL = f"""
WITH s AS ({SIMPLE_TARIFF_PLANS_SQL}), z AS ({ASSIGN_PLAN_ZONE_SQL}),
b AS (SELECT DISTINCT * FROM ({READ_BENCHMARK_PRICES_SQL}) WHERE NOT controlled_load),
x AS (SELECT s.plan_id, z.zone, s.daily_supply * 366 / 100 + b.dmo_kw * s.unit_price / 100 AS bill, b.dmo_price
      FROM s JOIN z USING (plan_id) LEFT JOIN b ON b.distribution_zone = z.zone)
SELECT plan_id, zone, bill, dmo_price, bill - dmo_price AS gap FROM x
"""

# plans billed at or above the benchmark, with the count per zone
PLANS_ABOVE_BENCHMARK_SQL = f"""
WITH e AS ({ESTIMATE_ANNUAL_BILL_SQL})
SELECT plan_id, zone, bill, gap AS excess, count(*) OVER (PARTITION BY zone) AS n_in_zone
FROM e WHERE bill >= dmo_price
"""

# bills per zone in ten equal bins between the zone's lowest and highest bill
BILL_HISTOGRAM_SQL = f"""
WITH e AS (SELECT * FROM ({ESTIMATE_ANNUAL_BILL_SQL}) WHERE bill IS NOT NULL),
s AS (SELECT zone, min(bill) AS lo, max(bill) AS hi, max(dmo_price) AS dmo FROM e GROUP BY zone),
bins AS (SELECT zone, b, lo + (b - 1) * ((hi - lo) / 10) AS bin_low, lo + b * ((hi - lo) / 10) AS bin_high, dmo
         FROM s, range(1, 11) t(b)),
a AS (SELECT e.zone, CASE WHEN s.hi = s.lo THEN 1
                          ELSE least(CAST(floor((e.bill - s.lo) / ((s.hi - s.lo) / 10)) AS INTEGER) + 1, 10) END AS b
      FROM e JOIN s USING (zone))
SELECT bins.zone, CAST(bins.b AS INTEGER) AS bin, bins.bin_low, bins.bin_high, count(a.b) AS n, bins.dmo AS dmo_price
FROM bins LEFT JOIN a ON a.zone = bins.zone AND a.b = bins.b
GROUP BY ALL
"""
