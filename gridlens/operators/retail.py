"""Retail plans: landed API pages -> plans -> features -> bills against the benchmark.

Landed responses are parsed once with an explicit nested schema.  The contract
object is also kept as raw JSON text so that the presence of optional keys can
be tested exactly (a key present with an empty or null value still counts).
Superseded responses and pages past the stop page are neither parsed nor moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.numeric import parse_money
from gridlens.session import materialize

_S, _D = T.StringType(), T.DoubleType()

RATE = T.StructType([T.StructField("unitPrice", _D)])
TARIFF_PERIOD = T.StructType([
    T.StructField("startDate", _S),
    T.StructField("endDate", _S),
    T.StructField("dailySupplyCharges", _D),
    T.StructField("demandCharges", T.ArrayType(T.StructType([T.StructField("amount", _D)]))),
    T.StructField("singleRate", T.StructType([T.StructField("rates", T.ArrayType(RATE))])),
    T.StructField("timeOfUseRates", T.ArrayType(T.StructType([
        T.StructField("type", _S), T.StructField("rates", T.ArrayType(RATE))]))),
])
CONTRACT = T.StructType([
    T.StructField("pricingModel", _S),
    T.StructField("tariffPeriod", T.ArrayType(TARIFF_PERIOD)),
])
PLAN = T.StructType([
    T.StructField("planId", _S),
    T.StructField("brand", _S),
    T.StructField("brandName", _S),
    T.StructField("fuelType", _S),
    T.StructField("type", _S),
    T.StructField("customerType", _S),
    T.StructField("displayName", _S),
    T.StructField("effectiveFrom", _S),
    T.StructField("geography", T.StructType([T.StructField("distributors", T.ArrayType(_S))])),
    # kept as raw JSON text: typed below, and its keys are tested for presence
    T.StructField("electricityContract", _S),
])
#: The fields that name a plan, for listings that need no more.
PLAN_NAME = T.StructType([PLAN["planId"], PLAN["brand"]])


def _page(plan: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("data", T.StructType([T.StructField("plans", T.ArrayType(plan))]))])


PLAN_PAGE = _page(PLAN)

# optional contract parts and the flag that records their presence
OPTIONAL_PARTS = {
    "has_controlled_load": "controlledLoad",
    "has_discounts": "discounts",
    "has_incentives": "incentives",
    "has_eligibility": "eligibility",
    "has_green_power": "greenPowerCharges",
    "has_solar": "solarFeedInTariff",
}


def pages_read(responses: DataFrame) -> DataFrame:
    """``retailer, page, response_id`` of the pages that reading in order takes in: up to the first empty, failed or missing one.

    Per (retailer, page) the latest response counts, then the one with the largest id.  All of this is decided on columns
    without the bodies, and the result is kept, so that the bodies are read once more only for the chosen responses.
    """
    n_plans = F.json_array_length(F.get_json_object("body", "$.data.plans"))
    ok = F.coalesce((F.col("status") == 200) & (n_plans > 0), F.lit(False))
    light = responses.where(F.col("retailer").isNotNull() & (F.col("page") >= 1)).select(
        "retailer", "page", "fetched_at", "response_id", ok.alias("ok"))
    newest = materialize(light.groupBy("retailer", "page").agg(F.max(F.struct("fetched_at", "response_id", "ok")).alias("_r")).select(
        "retailer", "page", "_r.response_id", "_r.ok"))
    # A page stops the read when it failed or is empty, or when the page before it is missing.
    before = newest.select("retailer", (F.col("page") + 1).alias("page"), F.lit(True).alias("_after"))
    bad = ~F.col("ok") | ((F.col("page") != 1) & F.col("_after").isNull())
    stop = newest.join(before, ["retailer", "page"], "left").groupBy("retailer").agg(F.min(F.when(bad, F.col("page"))).alias("_stop"))
    return newest.join(stop, "retailer").where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))).select("retailer", "page", "response_id")


def _listed_plans(responses: DataFrame, plan: T.DataType) -> DataFrame:
    """``retailer, page, pos, plan`` of the pages read; a response that landed twice gives its plans twice."""
    read = responses.join(pages_read(responses), ["retailer", "page", "response_id"], "left_semi")
    plans = F.from_json("body", _page(plan))["data"]["plans"]
    return read.select("retailer", "page", F.posexplode(plans).alias("pos", "plan")).withColumn("pos", (F.col("pos") + 1).cast("int"))


def explode_plan_pages(responses: DataFrame, plan: T.DataType = PLAN) -> DataFrame:
    """One row per plan of each retailer's pages read in order up to the first empty, failed or missing page.

    Only the pages read are parsed, and of their plans only the fields of ``plan``.
    Output: ``retailer, page, pos, plan`` with ``plan`` the parsed plan struct.
    """
    return _listed_plans(responses, plan).dropDuplicates(["retailer", "page", "pos"])


def plan_rows(exploded: DataFrame) -> DataFrame:
    return exploded.select("retailer", "page", "pos", F.col("plan.planId").alias("plan_id"),
                           F.col("plan.brand").alias("brand"))


def _first_per_plan(exploded: DataFrame) -> DataFrame:
    """One occurrence per plan id: the first by (retailer, page, pos)."""
    top = exploded.where(F.col("plan.planId").isNotNull()).groupBy(F.col("plan.planId").alias("plan_id")).agg(
        F.min(F.struct("retailer", "page", "pos", "plan")).alias("_p"))
    return top.select("plan_id", F.col("_p.plan").alias("plan"))


def residential_electricity(responses: DataFrame) -> DataFrame:
    """``plan_id, plan`` of the residential electricity plans on the pages read, one per id."""
    kept = _listed_plans(responses, PLAN).where((F.col("plan.fuelType") == "ELECTRICITY") & (F.col("plan.customerType") == "RESIDENTIAL"))
    return _first_per_plan(kept)


def plan_outlines(plans: DataFrame) -> DataFrame:
    p = F.col("plan")
    return plans.select(
        "plan_id", p["brand"].alias("brand"), p["brandName"].alias("brand_name"), p["fuelType"].alias("fuel_type"),
        p["type"].alias("plan_type"), p["customerType"].alias("customer_type"),
        p["displayName"].alias("display_name"), p["effectiveFrom"].alias("effective_from"),
        F.coalesce(p["geography"]["distributors"], F.array().cast("array<string>")).alias("distributors"))


def _contract(plans: DataFrame) -> DataFrame:
    raw = F.col("plan.electricityContract")
    return plans.select("plan_id", raw.alias("_raw"), F.from_json(raw, CONTRACT).alias("c"),
                        F.coalesce(F.json_object_keys(raw), F.array().cast("array<string>")).alias("_keys"))


def plan_features(plans: DataFrame) -> DataFrame:
    c = _contract(plans)
    return c.select(
        "plan_id", F.col("c.pricingModel").alias("pricing_model"),
        F.coalesce(F.size("c.tariffPeriod"), F.lit(0)).cast("int").alias("n_periods"),
        *[F.array_contains("_keys", key).alias(flag) for flag, key in OPTIONAL_PARTS.items()])


def simple_tariff_plans(plans: DataFrame) -> DataFrame:
    """Single-rate plans with one tariff period, no demand charge and a single rate."""
    c = _contract(plans)
    first = F.get(F.col("c.tariffPeriod"), 0)
    rates = first["singleRate"]["rates"]
    keep = ((F.col("c.pricingModel") == "SINGLE_RATE") & (F.size("c.tariffPeriod") == 1)
            & F.coalesce(F.size(first["demandCharges"]) <= 0, F.lit(True)) & (F.size(rates) == 1))
    return c.where(keep).select("plan_id", first["dailySupplyCharges"].alias("daily_supply"),
                                F.get(rates, 0)["unitPrice"].alias("unit_price"))


def benchmark_prices(dmo: DataFrame) -> DataFrame:
    """Benchmark money and usage text parsed to numbers; blanks stay NULL."""
    cols = ["dmo_price", "dmo_kw", "cl_kw", "cl1_usage", "cl2_usage"]
    return dmo.select("distribution_zone", "controlled_load", *[parse_money(c).alias(c) for c in cols])


def assign_zone(outlines: DataFrame, dmo: DataFrame) -> DataFrame:
    """First benchmark zone (ascending, exact match) among each plan's distributors; plans with none drop."""
    zones = dmo.select(F.col("distribution_zone").alias("zone")).where(F.col("zone").isNotNull()).distinct()
    dist = outlines.select("plan_id", F.explode("distributors").alias("zone"))
    return dist.join(zones, "zone").groupBy("plan_id").agg(F.min("zone").alias("zone"))


def attach_benchmark(zoned: DataFrame, features: DataFrame, bench: DataFrame) -> DataFrame:
    b = bench.dropDuplicates(["distribution_zone", "controlled_load"]).select(
        F.col("distribution_zone").alias("zone"), "controlled_load", "dmo_price", "dmo_kw", "cl_kw")
    j = zoned.join(features.select("plan_id", F.col("has_controlled_load").alias("controlled_load")), "plan_id")
    return j.join(b, ["zone", "controlled_load"], "left").select(
        "plan_id", "zone", "controlled_load", "dmo_price", "dmo_kw", "cl_kw")


def estimate_bills(simple: DataFrame, zoned: DataFrame, bench: DataFrame, days: int = 366) -> DataFrame:
    """Annual bill at benchmark usage (without controlled load) and its gap to the zone benchmark."""
    b = bench.where(~F.col("controlled_load")).dropDuplicates(["distribution_zone"]).select(
        F.col("distribution_zone").alias("zone"), "dmo_price", "dmo_kw")
    j = simple.join(zoned, "plan_id").join(b, "zone", "left")
    bill = F.col("daily_supply") * days / 100 + F.col("dmo_kw") * F.col("unit_price") / 100
    return j.select("plan_id", "zone", bill.alias("bill"), "dmo_price").withColumn(
        "gap", F.col("bill") - F.col("dmo_price"))


def above_benchmark(bills: DataFrame) -> DataFrame:
    over = bills.where(F.col("bill").isNotNull() & F.col("dmo_price").isNotNull() & (F.col("bill") >= F.col("dmo_price")))
    per_zone = over.groupBy("zone").agg(F.count(F.lit(1)).alias("n_in_zone"))
    return over.join(per_zone, "zone").select("plan_id", "zone", "bill", F.col("gap").alias("excess"), "n_in_zone")


def bill_histogram(bills: DataFrame, n_bins: int = 10) -> DataFrame:
    """Bills per zone in ``n_bins`` equal bins from the zone's lowest to highest bill (last bin closed)."""
    valid = bills.where(F.col("bill").isNotNull())
    stats = valid.groupBy("zone").agg(F.min("bill").alias("lo"), F.max("bill").alias("hi"),
                                      F.max("dmo_price").alias("dmo_price"))
    width = (F.col("hi") - F.col("lo")) / n_bins
    j = valid.select("zone", "bill").join(stats.select("zone", "lo", "hi"), "zone")
    b0 = (F.floor((F.col("bill") - F.col("lo")) / width) + 1).cast("int")

    def low_edge(b):
        return F.col("lo") + (b - 1) * width

    adj = (F.when(F.col("bill") < low_edge(b0), b0 - 1).when(F.col("bill") >= low_edge(b0 + 1), b0 + 1).otherwise(b0))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(adj, F.lit(1)), F.lit(n_bins)))
    counts = j.select("zone", b.alias("bin")).groupBy("zone", "bin").agg(F.count(F.lit(1)).alias("n"))
    spine = stats.select("zone", "lo", "hi", "dmo_price", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    return spine.join(counts, ["zone", "bin"], "left").select(
        "zone", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "dmo_price")


def attach_plan_details(outlines: DataFrame, responses: DataFrame) -> DataFrame:
    """Outlines with the contract JSON of their plan's detail response (inner on brand and plan id).

    ``responses`` hold ``response_id, brand, plan_id, status, fetched_at, body``.  Failed responses and those without a
    contract are left out; of several, the latest one counts, then the one with the largest id.
    """
    contract = F.get_json_object("body", "$.data.electricityContract")
    details = responses.where((F.col("status") == 200) & contract.isNotNull()).groupBy("brand", "plan_id").agg(
        F.max(F.struct("fetched_at", "response_id", contract.alias("contract")))["contract"].alias("electricity_contract"))
    return outlines.join(details, ["brand", "plan_id"])


def order_columns(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Identity columns first, in the given order, then every other column sorted by name."""
    rest = sorted(c for c in df.columns if c not in identity)
    return df.select(*[c for c in identity if c in df.columns], *rest)


def flatten_tariff(plans: DataFrame) -> DataFrame:
    """Plan id and brand with the first tariff period's fields as ``tariff_<field>`` columns."""
    c = _contract(plans)
    first = F.get(F.col("c.tariffPeriod"), 0)
    return c.select(
        "plan_id", F.col("c.pricingModel").alias("pricing_model"),
        first["startDate"].alias("tariff_start_date"), first["endDate"].alias("tariff_end_date"),
        first["dailySupplyCharges"].alias("tariff_daily_supply"),
        F.get(first["singleRate"]["rates"], 0)["unitPrice"].alias("tariff_single_rate"),
        F.size(first["timeOfUseRates"]).alias("tariff_tou_rates"),
        F.coalesce(F.size(first["demandCharges"]) > 0, F.lit(False)).alias("tariff_has_demand"),
    )


# half-hour slots in a daily usage profile
PROFILE_SLOTS = 48


def load_profile(usage: DataFrame, key: str = "distributor", values: str = "usage") -> DataFrame:
    """Expand one array of 48 half-hour usage values per distributor into one row per half hour.

    Slot ``i`` (0-based) runs from ``i/2`` to ``(i+1)/2`` hours; the last slot ends
    at 24 rather than 0 so that hours sort and subtract naturally.  An array of any
    other length gives one row with null slot and usage, so that it can be traced.
    """
    ok = F.size(values) == PROFILE_SLOTS
    rows = usage.select(key, F.posexplode_outer(F.when(ok, F.col(values))).alias("slot", "usage"))
    start_min, known = F.col("slot") * 30, F.col("slot").isNotNull()
    return rows.select(
        key, F.col("slot").cast("int").alias("slot"),
        F.when(known, F.format_string("%02d:%02d:00", (start_min / 60).cast("int"), start_min % 60)).alias("time_start"),
        F.when(known, F.format_string("%02d:%02d:00", (((start_min + 30) / 60).cast("int")) % 24, (start_min + 30) % 60))
        .alias("time_end"),
        (start_min / 60.0).alias("start_hour"),
        ((start_min + 30) / 60.0).alias("end_hour"),
        F.col("usage").cast("double").alias("usage"))
