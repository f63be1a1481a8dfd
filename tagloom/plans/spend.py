"""Spend tags: what people bought or serviced, where, and for how much.

Transactions are valid car orders and settled workshop lines of the trailing
year on vehicles that have an owner. Horizons are each vehicle's latest
transaction, 90 days and 365 days. For the categorical tags, a vehicle's
workshop lines are reduced to one row per visit and day (all lines of one
visit-day carry the same plate, site, date, model and colours), and values are
made distinct per phone key before they are attached to people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.config import LATEST, Settings
from tagloom.functions.columns import fixed, int_text, money_text, present, right_closed_band
from tagloom.operators.distribution import average_rank_fraction, exact_quantiles
from tagloom.operators.joins import attach_owners, lookup
from tagloom.operators.windows import horizon_labels, latest_per_key
from tagloom.plans import facts
from tagloom.plans.identity import owners
from tagloom.plans.keyed import name_col, to_people
from tagloom.sources.tables import Tables

NEW_CAR, SERVICE = "new car", "service"
# A sale wins a same-day tie with a service visit.
TYPE_RANK = {NEW_CAR: 0, SERVICE: 1}
# Amount bands: right-closed steps of 2000 up to 10000, then one open band.
BAND_EDGES = (0, 2000, 4000, 6000, 8000, 10000)
BAND_LABELS = ("0-2000", "2000-4000", "4000-6000", "6000-8000", "8000-10000")
BAND_ABOVE = ">10000"


def listed_vehicles(t: Tables) -> DataFrame:
    """Every listed vehicle, once per plate: plate, phone_key (may be null), model and colours.

    Transactions are defined over all listed vehicles, owned or not: they all
    count in the populations that percentiles and spending-power quartiles
    rank against, and only owned ones reach people (a null or unheld key
    matches nobody when tags are attached).
    """
    return (t.vehicles.where(F.col("plate").isNotNull())
            .dropDuplicates(["plate"])
            .select("plate", "phone_key", F.col("model_code").alias("vehicle_model"), "exterior", "interior"))


def last_visits(vd: DataFrame) -> DataFrame:
    """Per plate: the latest settled visit-day's date and amount (see ``spend_last_visit``)."""
    per_visit_day = vd.select("plate", "event_date", "first_row_id",
                              F.coalesce("amount", F.lit(0)).alias("amount"))
    return latest_per_key(per_visit_day, ["plate"],
                          [F.negative(F.datediff("event_date", F.lit("1970-01-01"))), F.col("first_row_id")],
                          ["event_date", "amount"]).withColumnRenamed("event_date", "last_date")


def spend_last_visit(t: Tables, s: Settings) -> DataFrame:
    """(plate, last_date, amount) of each plate's latest settled visit in the trailing year."""
    return last_visits(facts.settled_visit_days(t, s)).select(
        "plate", "last_date", F.col("amount").cast("long").alias("amount"))


class SpendFacts:
    """The shared inputs of every spend tag, built once per run."""

    def __init__(self, t: Tables, s: Settings):
        self.t, self.s = t, s
        self.vehicles = t.derived("listed_vehicles", lambda: listed_vehicles(t))
        self.orders = facts.valid_orders(t, s)
        self.lines = facts.recent_lines(t, s, True)
        self.visit_days = facts.settled_visit_days(t, s)
        self.last = last_visits(self.visit_days)

    def sales_tx(self) -> DataFrame:
        return (self.orders.join(self.vehicles, "plate")
                .select("row_id", "plate", "phone_key", F.lit(NEW_CAR).alias("type"), "dealer", "dept",
                        "event_date", "age", "amount", "model_code", "payment", "exterior", "interior"))

    def service_tx(self, per_line: bool) -> DataFrame:
        """Settled workshop transactions: one per line, or one per visit-day when ``per_line`` is false."""
        if per_line:
            base = (self.lines.dropDuplicates(["row_id"])
                    .select("row_id", "plate", "dealer", "dept", "event_date", "age"))
        else:
            base = self.visit_days.select(F.col("first_row_id").alias("row_id"), "plate", "dealer", "dept",
                                          "event_date", "age")
        # One plate may hold a tenth of all lines: they meet a single join by plate, which Spark can split.
        plates = self.vehicles.join(self.last.select("plate", "amount"), "plate")
        return (base.join(plates, "plate")
                .select("row_id", "plate", "phone_key", F.lit(SERVICE).alias("type"), "dealer", "dept",
                        "event_date", "age", "amount", F.col("vehicle_model").alias("model_code"),
                        F.lit(None).cast("string").alias("payment"), "exterior", "interior"))

    def tx(self, per_line: bool = False) -> DataFrame:
        if per_line:
            return self.sales_tx().unionByName(self.service_tx(True))
        return self.t.derived(("spend_tx", self.s), lambda: self.sales_tx().unionByName(self.service_tx(False)))

    def latest(self) -> DataFrame:
        """Each vehicle's latest transaction: latest date, a sale before a service, then lowest row_id."""
        def build() -> DataFrame:
            tx = self.tx()
            rank = F.when(F.col("type") == NEW_CAR, F.lit(TYPE_RANK[NEW_CAR])).otherwise(
                F.lit(TYPE_RANK[SERVICE]))
            payload = [c for c in tx.columns if c != "plate"]
            return latest_per_key(tx, ["plate"], [F.col("age"), rank, F.col("row_id")], payload)
        return self.t.derived(("spend_latest", self.s), build)

    def by_horizon(self) -> DataFrame:
        tx = self.tx()
        windows = tx.withColumn("h", F.explode(horizon_labels(F.col("age"), self.s.spend_windows)))
        latest = self.latest().withColumn("h", F.lit(LATEST))
        return windows.unionByName(latest.select(*windows.columns))

    def amounts(self) -> DataFrame:
        """(plate, phone_key, h, amount): latest amount per vehicle; per window one per sale and one
        per vehicle with its summed settled line amounts."""
        return self.t.derived(("spend_amounts", self.s), self._amounts)

    def _amounts(self) -> DataFrame:
        windows = self.s.spend_windows
        latest = self.latest().select("plate", "phone_key", F.lit(LATEST).alias("h"), "amount")
        sales = (self.sales_tx().select("plate", "phone_key", "amount",
                                        F.explode(horizon_labels(F.col("age"), windows)).alias("h"))
                 .select("plate", "phone_key", "h", "amount"))
        age = F.col("age")
        per_plate = self.visit_days.groupBy("plate").agg(*[
            agg for i, (_, days) in enumerate(windows) for agg in (
                F.sum(F.when(age <= days, F.col("amount"))).alias(f"a{i}"),
                F.max(F.when(age <= days, F.lit(True))).alias(f"in{i}"))])
        service = (per_plate.join(self.vehicles.select("plate", "phone_key"), "plate")
                   .select("plate", "phone_key", F.inline(F.array(*[
                       F.struct(F.lit(label).alias("h"), F.col(f"a{i}").alias("amount"), F.col(f"in{i}").alias("_in"))
                       for i, (label, _) in enumerate(windows)])))
                   .where(F.col("_in")).drop("_in"))
        return latest.unionByName(sales).unionByName(service)

    def totals(self) -> DataFrame:
        """(phone_key, h, m, f) per trailing window for keys with a transaction in the longest window."""
        return self.t.derived(("spend_totals", self.s), lambda: facts.key_year_totals(
            self.t, self.s, self.s.spend_windows).withColumnRenamed("window", "h"))


def _pairs(df: DataFrame, items: dict[str, Column]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(k).alias("item"), v.cast("string").alias("value")) for k, v in items.items()])
    return (df.select("phone_key", "h", F.inline(arr))
            .where(present(F.col("value")))
            .select("phone_key", F.concat(name_col("spend", F.col("h"), ""), F.col("item")).alias("tag_name"),
                    F.col("value").alias("tag_value")))


CATEGORICAL = {
    "brand_type": ("brand", "type"),
    "site": ("city", "site"),
    "payment": ("payment",),
    "model": ("model", "seats", "energy", "body"),
    "colour": ("exterior", "interior"),
}


def categorical_key_tags(sf: SpendFacts, items: tuple[str, ...], hx: DataFrame | None = None) -> DataFrame:
    hx = sf.by_horizon() if hx is None else hx
    want_model = any(i in items for i in ("model", "seats", "energy", "body"))
    want_site = any(i in items for i in ("city", "site"))
    if want_model:
        hx = lookup(hx, sf.t.car_models.select("model_code", "model", "seats", "energy", "body"), ["model_code"])
    if want_site:
        hx = lookup(hx, sf.t.dealer_sites.select("dealer", "dept", "site", F.col("city").alias("site_city")),
                    ["dealer", "dept"])
    exprs = {
        "brand": F.lit(sf.s.brand), "type": F.col("type"), "payment": F.col("payment"),
        "exterior": F.col("exterior"), "interior": F.col("interior"),
    }
    if want_model:
        exprs.update(model=F.col("model"), seats=F.col("seats"), energy=F.col("energy"), body=F.col("body"))
    if want_site:
        exprs.update(city=F.col("site_city"), site=F.col("site"))
    return _pairs(hx, {i: exprs[i] for i in items})


def latest_amount_key_tags(sf: SpendFacts) -> DataFrame:
    return sf.latest().select("phone_key", F.lit(f"spend_{LATEST}.amount").alias("tag_name"),
                              money_text("amount").alias("tag_value"))


def totals_key_tags(sf: SpendFacts) -> DataFrame:
    tot = sf.totals()
    return tot.select("phone_key", F.inline(F.array(
        F.struct(name_col("spend", F.col("h"), "amount").alias("tag_name"), money_text("m").alias("tag_value")),
        F.struct(name_col("spend", F.col("h"), "count").alias("tag_name"), int_text("f").alias("tag_value")))))


def _level(v: Column, p25: Column, p75: Column) -> Column:
    return F.when(v.isNull() | (v < p25), F.lit("low")).when(v < p75, F.lit("mid")).otherwise(F.lit("high"))


def power_key_tags(sf: SpendFacts) -> DataFrame:
    """Low, mid or high against quartiles: of vehicles' latest amounts, or of people's window totals.

    Both populations are stacked by horizon so one distribution pass gives all
    quartiles (at most one row per horizon, joined back as a broadcast).
    """
    latest = sf.latest().select("phone_key", F.lit(LATEST).alias("h"), F.col("amount").alias("v"))
    people_totals = attach_owners(sf.totals(), owners(sf.t)).select("phone_key", "h", F.col("m").alias("v"))
    q = F.broadcast(exact_quantiles(latest.unionByName(people_totals.select("phone_key", "h", "v")), "v",
                                    (0.25, 0.75), ("p25", "p75"), by=["h"]))
    by_key = latest.unionByName(sf.totals().select("phone_key", "h", F.col("m").alias("v")))
    return (by_key.join(q, "h", "left")
            .select("phone_key", name_col("spend", F.col("h"), "power").alias("tag_name"),
                    _level(F.col("v"), F.col("p25"), F.col("p75")).alias("tag_value")))


def percentile_key_tags(sf: SpendFacts) -> DataFrame:
    ranked = average_rank_fraction(sf.amounts(), "amount", by=["h"], out="pct")
    return ranked.where(F.col("pct").isNotNull()).select(
        "phone_key", name_col("spend", F.col("h"), "percentile").alias("tag_name"),
        fixed(F.col("pct"), 4).alias("tag_value"))


def band_key_tags(sf: SpendFacts) -> DataFrame:
    band = right_closed_band(F.col("amount"), BAND_EDGES, BAND_LABELS, BAND_ABOVE)
    return (sf.amounts().select("phone_key", name_col("spend", F.col("h"), "band").alias("tag_name"),
                                band.alias("tag_value"))
            .where(F.col("tag_value").isNotNull()))


def spend_transactions(t: Tables, s: Settings) -> DataFrame:
    """One row per transaction (valid order or settled line) and owner of its vehicle."""
    tx = SpendFacts(t, s).tx(per_line=True)
    return (attach_owners(tx, owners(t))
            .select("row_id", "person_id", "type", "plate", "dealer", "dept", "event_date",
                    F.col("amount").cast("long").alias("amount"), "model_code", "payment", "exterior", "interior"))


def spend_brand_type(t, s): return to_people(categorical_key_tags(SpendFacts(t, s), CATEGORICAL["brand_type"]), t)
def spend_site(t, s): return to_people(categorical_key_tags(SpendFacts(t, s), CATEGORICAL["site"]), t)
def spend_payment(t, s): return to_people(categorical_key_tags(SpendFacts(t, s), CATEGORICAL["payment"]), t)
def spend_model(t, s): return to_people(categorical_key_tags(SpendFacts(t, s), CATEGORICAL["model"]), t)
def spend_colour(t, s): return to_people(categorical_key_tags(SpendFacts(t, s), CATEGORICAL["colour"]), t)
def spend_latest(t, s): return to_people(latest_amount_key_tags(SpendFacts(t, s)), t)
def spend_totals(t, s): return to_people(totals_key_tags(SpendFacts(t, s)), t)
def spend_power(t, s): return to_people(power_key_tags(SpendFacts(t, s)), t)
def spend_percentile(t, s): return to_people(percentile_key_tags(SpendFacts(t, s)), t)
def spend_band(t, s): return to_people(band_key_tags(SpendFacts(t, s)), t)


def spend_tags(t: Tables, s: Settings) -> DataFrame:
    """All spend tag rows per person, sharing one set of spend inputs."""
    sf = SpendFacts(t, s)
    items = tuple(i for group in CATEGORICAL.values() for i in group)
    key_tags = (categorical_key_tags(sf, items)
                .unionByName(latest_amount_key_tags(sf))
                .unionByName(totals_key_tags(sf))
                .unionByName(power_key_tags(sf))
                .unionByName(percentile_key_tags(sf))
                .unionByName(band_key_tags(sf)))
    return to_people(key_tags, t)
