"""Cloud cost model: the price book, unit prices, provider selection, demand and costs.

The price book is configuration: a handful of providers overlaid from the latest
pricing file, key by key. Demand is one grouped aggregate over the measurements (mean
and exact p95 per crypto category); costs combine each demand row with each selected
provider's settings, which are expanded into the rows as a literal array, so no join is
needed between the two small tables.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import lower_strip, to_num
from .quantiles import grouped_quantiles

MS = "response_ms"

# Default providers, in order: name -> settings (values as JSON text).
DEFAULT_PROVIDERS = [
    ("AWS", {"billing_model": "vps", "region": "us-east-1",
             "hourly_usd": 0.0864, "vcpus": 2}),
    ("GCP", {"billing_model": "cpu", "usd_per_vcpu_second": 0.000011}),
    ("Azure", {"billing_model": "vps", "region": "eastus",
               "hourly_usd": 0.012, "vcpus": 1,
               "free_tier": {"months": 12, "hours_per_month": 730, "hourly_usd": 0.0}}),
]
# Default cost-model settings.
DEFAULT_COST_MODEL = {"target_utilization": 0.7, "assumed_vcpu_per_operation": 1, "hours_per_month": 730}
UTILIZATION_BOUNDS = (0.05, 0.98)
DEFAULT_MONTHLY_OPS = 1_000_000_000

# Stripped, lower-cased environment name -> priced provider.
PROVIDER_ALIASES = {
    "google cloud platform": "GCP", "gcp": "GCP", "google": "GCP",
    "azure": "Azure", "microsoft azure": "Azure",
    "aws": "AWS", "aws ec2": "AWS", "amazon web services": "AWS", "amazon ec2": "AWS", "ec2": "AWS",
}
SETTING_KEYS = ["billing_model", "hourly_usd", "vcpus", "usd_per_vcpu_second", "free_tier", "region"]
PRICE_COLUMNS = ["position", "provider", "billing_model", "hourly_usd", "vcpus", "usd_per_vcpu_second",
                 "free_tier_months", "free_tier_hours", "region", "utilization", "vcpu_per_op", "hours_per_month"]


def _json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _settings_map(settings: dict) -> Column:
    pairs = []
    for k, v in settings.items():
        pairs += [F.lit(k), F.lit(_json_text(v)).cast("string")]
    return F.create_map(*pairs)


def latest_price_file(price_files: DataFrame) -> DataFrame:
    """Exactly one row holding the body of the newest pricing file (NULL when there is none)."""
    newest = price_files.agg(F.max("modified_at").alias("_m"))
    cand = price_files.join(newest, price_files["modified_at"] == newest["_m"])
    return cand.agg(F.min_by("body", "path").alias("body"), F.min("path").alias("path"))


def _override(base: Column, over: Column, key: str) -> Column:
    """Key-by-key overlay: a key present in ``over`` wins, even with a null value."""
    return F.when(F.coalesce(F.map_contains_key(over, key), F.lit(False)), over[key]).otherwise(base[key])


def _price_rows(price_files: DataFrame) -> DataFrame:
    one = latest_price_file(price_files).select(F.from_json("body", "map<string,string>").alias("_top"))
    top = F.col("_top")
    cost_model = F.from_json(top["cost_model"], "map<string,string>")
    providers = F.from_json(top["providers"], "map<string,string>")
    defaults = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("provider"),
                                  _settings_map(s).alias("base"))
                         for i, (name, s) in enumerate(DEFAULT_PROVIDERS)])
    base_rows = one.select(F.explode(defaults).alias("_d"), providers.alias("_prov"), cost_model.alias("_cm")).select(
        F.col("_d.position").alias("position"), F.col("_d.provider").alias("provider"), F.col("_d.base").alias("base"),
        F.from_json(F.col("_prov")[F.col("_d.provider")], "map<string,string>").alias("over"), "_cm")
    default_names = [n for n, _ in DEFAULT_PROVIDERS]
    new_rows = (one.select(F.posexplode(providers).alias("_i", "provider", "_v"), cost_model.alias("_cm"))
                .withColumn("over", F.from_json("_v", "map<string,string>"))
                .where(~F.col("provider").isin(default_names) & F.col("over").isNotNull()))
    new_rows = new_rows.select(
        (F.lit(len(default_names)) + F.row_number().over(Window.orderBy("_i"))).alias("position"), "provider",
        F.create_map().cast("map<string,string>").alias("base"), "over", "_cm")
    rows = base_rows.unionByName(new_rows)
    empty = F.create_map().cast("map<string,string>")
    over = F.coalesce(F.col("over"), empty)
    merged = {k: _override(F.col("base"), over, k) for k in SETTING_KEYS}
    cm = F.coalesce(F.col("_cm"), empty)
    util = F.coalesce(to_num(cm["target_utilization"]), F.lit(DEFAULT_COST_MODEL["target_utilization"]))
    vpo = to_num(cm["assumed_vcpu_per_operation"])
    hpm = to_num(cm["hours_per_month"])
    free = F.from_json(merged["free_tier"], "map<string,string>")
    return rows.select(
        F.col("position").cast("int"), "provider", merged["billing_model"].alias("billing_model"),
        to_num(merged["hourly_usd"]).alias("hourly_usd"), to_num(merged["vcpus"]).alias("vcpus"),
        to_num(merged["usd_per_vcpu_second"]).alias("usd_per_vcpu_second"),
        F.floor(to_num(free["months"])).cast("int").alias("free_tier_months"),
        to_num(free["hours_per_month"]).alias("free_tier_hours"), merged["region"].alias("region"),
        F.least(F.greatest(util, F.lit(UTILIZATION_BOUNDS[0])), F.lit(UTILIZATION_BOUNDS[1])).alias("utilization"),
        F.when(vpo > 0, vpo).otherwise(F.lit(float(DEFAULT_COST_MODEL["assumed_vcpu_per_operation"])))
        .alias("vcpu_per_op"),
        hpm.alias("_hpm"))


def _finish_prices(p: DataFrame) -> DataFrame:
    hpm = F.when(F.col("_hpm").isNull(), F.lit(DEFAULT_COST_MODEL["hours_per_month"])).otherwise(
        F.greatest(F.lit(1), F.col("_hpm").try_cast("int")))
    return p.withColumn("hours_per_month", hpm.cast("int")).select(*PRICE_COLUMNS)


def provider_prices(price_files: DataFrame) -> DataFrame:
    """The price book: one row per provider (defaults first, then new ones in file order).

    Settings come from the newest pricing file overlaid key by key on the defaults; a
    NULL, unparsable or non-object body leaves the defaults. Non-numeric numbers are NULL.
    """
    return _finish_prices(_price_rows(price_files))


def price_book(price_files: DataFrame) -> DataFrame:
    """:func:`provider_prices` as fixed rows, so that selection and prices read no file again."""
    prices = provider_prices(price_files)
    return prices.sparkSession.createDataFrame(prices.collect(), prices.schema)  # a row per provider


def billing_model(prices: DataFrame) -> Column:
    """Stated model, stripped and lower-cased; else vps when an hourly price is set, else cpu."""
    stated = lower_strip("billing_model")
    implied = F.when(F.col("hourly_usd").isNotNull() & (F.col("hourly_usd") != 0), F.lit("vps")).otherwise(F.lit("cpu"))
    return F.when(stated.isNull() | (stated == ""), implied).otherwise(stated)


def unit_price() -> Column:
    """Price per vCPU-second: the direct price if positive, else hourly / (vCPUs * 3600)."""
    direct, hourly, vcpus = F.col("usd_per_vcpu_second"), F.col("hourly_usd"), F.col("vcpus")
    return (F.when(direct > 0, direct)
            .when((hourly > 0) & (vcpus > 0), hourly / (vcpus * 3600.0)))


def unit_prices(prices: DataFrame) -> DataFrame:
    """Providers not billed as VPS that have a unit price."""
    not_vps = F.coalesce(lower_strip("billing_model"), F.lit("")) != "vps"
    return prices.where(not_vps).select("provider", unit_price().alias("unit_price")).where(
        F.col("unit_price").isNotNull())


def select_providers(prices: DataFrame, environments: DataFrame | None, name_col: str = "environment",
                     order_col: str = "order") -> DataFrame:
    """Priced providers chosen by environment names through the alias table.

    ``environments`` has a name and an order column. Duplicates keep their first position;
    no names or no match means every provider in price-book order. ``matched`` tells
    whether any name mapped to an existing provider.
    """
    spark = prices.sparkSession
    aliases = spark.createDataFrame(list(PROVIDER_ALIASES.items()), "_alias string, provider string")
    if environments is not None:
        named = environments.select(lower_strip(name_col).alias("_alias"), F.col(order_col).alias("_o"))
        hits = (named.join(F.broadcast(aliases), "_alias")
                .join(prices.select("provider"), "provider", "left_semi")
                .groupBy("provider").agg(F.min("_o").alias("_o")))
        matched = hits.limit(1).count() > 0
    else:
        matched = False
    if matched:
        w = Window.orderBy("_o")
        return hits.select(F.row_number().over(w).cast("int").alias("position"), "provider",
                           F.lit(True).alias("matched"))
    w = Window.orderBy("position")
    return prices.select(F.row_number().over(w).cast("int").alias("position"), "provider",
                         F.lit(False).alias("matched"))


def vcpu_demand(flat: DataFrame, monthly_ops: float = DEFAULT_MONTHLY_OPS, vcpu_per_op: float = 1.0) -> DataFrame:
    """vCPU-seconds a month per crypto category from mean and exact p95 latency."""
    rows = flat.withColumn("category", lower_strip("crypto_type"))
    g = grouped_quantiles(rows, ["category"], {"p95_ms": (MS, 0.95)}, aggs=[F.avg(MS).alias("mean_ms")])

    def demand(c: str) -> Column:
        x = F.col(c)
        return F.when(x.isNotNull(), F.greatest(x, F.lit(0.0)) / 1000.0 * float(monthly_ops) * float(vcpu_per_op))
    return g.select("category", "mean_ms", "p95_ms", demand("mean_ms").alias("req_mean_vcpu_s"),
                    demand("p95_ms").alias("req_p95_vcpu_s"))


def _fixed(c: Column, d: int) -> Column:
    return F.regexp_replace(F.format_number(c, d), ",", "")


def _provider_array(providers: list[dict]) -> Column:
    fields = []
    for p in providers:
        fields.append(F.struct(*[F.lit(p[k]).cast(t).alias(k) for k, t in (
            ("provider", "string"), ("model", "string"), ("hourly_usd", "double"), ("vcpus", "double"),
            ("free_tier_hours", "double"), ("unit_price", "double"), ("utilization", "double"))]))
    return F.array(*fields)


def selected_provider_settings(prices: DataFrame, selected: DataFrame) -> list[dict]:
    """The settings of the selected providers, in selection order (a few rows of configuration)."""
    p = prices.join(selected.select("provider", F.col("position").alias("_sel")), "provider")
    rows = p.select("_sel", "provider", billing_model(p).alias("model"), "hourly_usd", "vcpus", "free_tier_hours",
                    unit_price().alias("unit_price"), "utilization").orderBy("_sel").collect()
    return [r.asDict() for r in rows]


def _expand(demand: DataFrame, providers: list[dict], model: str) -> DataFrame:
    chosen = [p for p in providers if p["model"] == model]
    if not chosen:
        return demand.limit(0).select("category", F.lit(None).alias("_p")).where(F.lit(False))
    return demand.select("*", F.explode(_provider_array(chosen)).alias("_p"))


def vps_cost(demand: DataFrame, providers: list[dict], period: str = "post_free") -> DataFrame:
    """Instance hours and monthly cost on VPS-billed providers (free-tier hours when asked)."""
    period = (period or "post_free").strip().lower()
    x = _expand(demand, providers, "vps")
    if "req_mean_vcpu_s" not in x.columns:
        return _empty_vps(demand)
    offer = {name: F.col(f"_p.{name}") for name in ("hourly_usd", "vcpus", "utilization", "free_tier_hours")}
    unpriced = ~F.coalesce((offer["hourly_usd"] >= 0) & (offer["vcpus"] > 0), F.lit(False))
    free = F.when(F.lit(period in ("free", "free_tier")) & (offer["free_tier_hours"] > 0), offer["free_tier_hours"])
    columns = {}
    for statistic, label in (("mean", "(media)"), ("p95", "(P95)")):
        hours = F.col(f"req_{statistic}_vcpu_s") / (offer["vcpus"] * offer["utilization"] * 3600.0)
        over = F.coalesce(hours - free, hours)
        billed = F.when(over < 0, 0.0).otherwise(over)  # unknown hours stay unknown
        used = F.concat(F.lit("VPS: ~"), _fixed(hours, 1), F.lit("h"))
        terms = F.when(free.isNotNull(), F.concat(
            F.lit(" (P95), free " if statistic == "p95" else ", free "), _fixed(free, 0), F.lit("h -> cobrado "),
            _fixed(billed, 1), F.lit("h"))).otherwise(F.concat(
                F.lit(f" {label} @ "), F.floor(offer["utilization"] * 100).cast("bigint").cast("string"), F.lit("%")))
        columns[f"{statistic}_hours"] = F.when(~unpriced, hours)
        columns[f"cost_{statistic}_usd"] = F.when(unpriced, 0.0).otherwise(billed * offer["hourly_usd"])
        columns[f"pricing_note_{statistic}"] = F.when(unpriced, "VPS: preco/h nao configurado").when(
            offer["hourly_usd"] == 0, "VPS FREE").otherwise(F.concat(used, terms))
    columns["is_missing_price"] = unpriced
    order = ("mean_hours", "p95_hours", "cost_mean_usd", "cost_p95_usd", "is_missing_price", "pricing_note_mean",
             "pricing_note_p95")
    return x.select(F.col("_p.provider").alias("provider"), "category", *[columns[c].alias(c) for c in order])


def _empty_vps(demand: DataFrame) -> DataFrame:
    return demand.where(F.lit(False)).select(
        F.lit(None).cast("string").alias("provider"), "category", F.lit(None).cast("double").alias("mean_hours"),
        F.lit(None).cast("double").alias("p95_hours"), F.lit(None).cast("double").alias("cost_mean_usd"),
        F.lit(None).cast("double").alias("cost_p95_usd"), F.lit(None).cast("boolean").alias("is_missing_price"),
        F.lit(None).cast("string").alias("pricing_note_mean"), F.lit(None).cast("string").alias("pricing_note_p95"))


def cpu_cost(demand: DataFrame, providers: list[dict]) -> DataFrame:
    """Monthly cost on providers billed per vCPU-second: demand times unit price."""
    x = _expand(demand, providers, "cpu")
    if "req_mean_vcpu_s" not in x.columns:
        return demand.where(F.lit(False)).select(
            F.lit(None).cast("string").alias("provider"), "category", F.lit(None).cast("double").alias("unit_price"),
            F.lit(None).cast("double").alias("cost_mean_usd"), F.lit(None).cast("double").alias("cost_p95_usd"),
            F.lit(None).cast("boolean").alias("is_missing_price"),
            F.lit(None).cast("string").alias("pricing_note_mean"), F.lit(None).cast("string").alias("pricing_note_p95"))
    price = F.col("_p.unit_price")
    missing = price.isNull()
    note = F.when(missing, F.lit("CPU: preco por vCPU-s nao configurado")).otherwise(
        F.concat(F.lit("CPU: "), _fixed(price, 8), F.lit(" US$/vCPU-s")))
    return x.select(F.col("_p.provider").alias("provider"), "category", price.alias("unit_price"),
                    F.when(missing, F.lit(0.0)).otherwise(F.col("req_mean_vcpu_s") * price).alias("cost_mean_usd"),
                    F.when(missing, F.lit(0.0)).otherwise(F.col("req_p95_vcpu_s") * price).alias("cost_p95_usd"),
                    missing.alias("is_missing_price"), note.alias("pricing_note_mean"),
                    note.alias("pricing_note_p95"))


COST_COLUMNS = ["provider", "category", "pricing_model", "cost_mean_usd", "cost_p95_usd", "is_missing_price",
                "pricing_note_mean", "pricing_note_p95"]


def cloud_cost(demand: DataFrame, providers: list[dict], period: str = "post_free") -> DataFrame:
    """Every category with every selected provider, by each provider's billing model.

    Models other than vps and cpu give no row; the selected environments choose providers
    and never filter the measurements.
    """
    v = vps_cost(demand, providers, period).withColumn("pricing_model", F.lit("vps"))
    c = cpu_cost(demand, providers).withColumn("pricing_model", F.lit("cpu"))
    return v.select(*COST_COLUMNS).unionByName(c.select(*COST_COLUMNS))


def cost_settings(prices: DataFrame) -> dict:
    """The cost-model settings (the same on every price-book row)."""
    r = prices.select("utilization", "vcpu_per_op", "hours_per_month").first()
    if r is None:
        return {"utilization": DEFAULT_COST_MODEL["target_utilization"], "vcpu_per_op": 1.0,
                "hours_per_month": DEFAULT_COST_MODEL["hours_per_month"]}
    return r.asDict()


def environments_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "environment string, order int")


def cost_per_million_ops(cost: DataFrame, monthly_ops: float = DEFAULT_MONTHLY_OPS) -> DataFrame:
    """Monthly cost turned into US$ per million operations, per provider and category.

    Lets providers with different billing models be compared at any volume; rows with a
    missing price keep their flag and read 0.
    """
    per = float(monthly_ops) / 1_000_000.0
    return cost.select("provider", "category", "pricing_model",
                       (F.col("cost_mean_usd") / per).alias("usd_per_million_mean"),
                       (F.col("cost_p95_usd") / per).alias("usd_per_million_p95"), "is_missing_price")
