"""Every query of the library as a function of (spark, folder of input tables).

Each function reads the tables under ``base`` with their declared schemas,
runs one job for ``settings`` (default run date 2026-06-30) and returns its
result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.config import DEFAULT, EXAMPLE_AES_KEY_HEX, Settings
from tagloom.functions import crypto
from tagloom.plans import (attribution, audiences, campaign, contact, conversion, households, identity, last_contact,
                           mileage, next_car, phone_match, preorder, profile, propensity, quality, refresh, runs,
                           sessions, spend, tag_reports, value, web, workload)
from tagloom.session import scratch_path
from tagloom.sources import ingest
from tagloom.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def identity_resolution(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return identity.identity_resolution(_t(spark, base))


def annual_value(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return value.annual_value(_t(spark, base), settings)


def annual_value_quartiles_approx(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return value.annual_value_quartiles_approx(_t(spark, base), settings)


def profile_contribution(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return value.profile_contribution(_t(spark, base), settings)


def profile_loyalty(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return value.profile_loyalty(_t(spark, base), settings)


def profile_value_class(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return value.profile_value_class(_t(spark, base), settings)


def workshop_visits(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return value.workshop_visits(_t(spark, base), settings)


def campaign_events(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return campaign.campaign_events(_t(spark, base), settings)


def campaign_latest(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return campaign.campaign_latest(_t(spark, base), settings)


def campaign_top_type(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return campaign.campaign_top_type(_t(spark, base), settings)


def campaign_count(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return campaign.campaign_count(_t(spark, base), settings)


def contact_events(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_events(_t(spark, base), settings)


def contact_need(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_need(_t(spark, base), settings)


def contact_model(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_model(_t(spark, base), settings)


def contact_case_topics(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_case_topics(_t(spark, base), settings)


def contact_case_count(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_case_count(_t(spark, base), settings)


def contact_city(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_city(_t(spark, base), settings)


def contact_weekday(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_weekday(_t(spark, base), settings)


def contact_channel(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_channel(_t(spark, base), settings)


def contact_recency(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_recency(_t(spark, base), settings)


def contact_weekend_habit(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return contact.contact_weekend_habit(_t(spark, base), settings)


def profile_membership(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_membership(_t(spark, base), settings)


def profile_demographics(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_demographics(_t(spark, base), settings)


def profile_milestones(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_milestones(_t(spark, base), settings)


def profile_location(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_location(_t(spark, base), settings)


def profile_vehicle_flags(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_vehicle_flags(_t(spark, base), settings)


def profile_fleet(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_fleet(_t(spark, base), settings)


def profile_service_recency(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_service_recency(_t(spark, base), settings)


def profile_usage(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_usage(_t(spark, base), settings)


def profile_usage_recent(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_usage_recent(_t(spark, base), settings)


def profile_repurchase_gap(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_repurchase_gap(_t(spark, base), settings)


def profile_maturity(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_maturity(_t(spark, base), settings)


def profile_test_drives(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return profile.profile_test_drives(_t(spark, base), settings)


def preorder_net_units(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.net_units(_t(spark, base), settings)


def preorder_totals(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.preorder_totals(_t(spark, base), settings)


def preorder_status(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.preorder_status(_t(spark, base), settings)


def preorder_engagement(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.engagement(_t(spark, base), settings)


def preorder_activity_score(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.activity_score(_t(spark, base), settings)


def preorder_heat(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.preorder_heat(_t(spark, base), settings)


def preorder_heat_rank(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.preorder_heat_rank(_t(spark, base), settings)


def spend_last_visit(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_last_visit(_t(spark, base), settings)


def spend_transactions(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_transactions(_t(spark, base), settings)


def spend_latest(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_latest(_t(spark, base), settings)


def spend_brand_type(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_brand_type(_t(spark, base), settings)


def spend_totals(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_totals(_t(spark, base), settings)


def spend_power(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_power(_t(spark, base), settings)


def spend_site(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_site(_t(spark, base), settings)


def spend_payment(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_payment(_t(spark, base), settings)


def spend_model(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_model(_t(spark, base), settings)


def spend_colour(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_colour(_t(spark, base), settings)


def spend_percentile(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_percentile(_t(spark, base), settings)


def spend_band(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return spend.spend_band(_t(spark, base), settings)


def lookup_miss_report(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Fact rows whose model code or dealer site is missing from the reference lists."""
    return quality.lookup_miss_report(_t(spark, base))


def shared_phone_households(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """People grouped into households by shared phone keys and messenger ids."""
    return households.shared_phone_households(_t(spark, base))


def phone_key_encrypt(spark: SparkSession, base: str, settings: Settings = DEFAULT,
                      key_hex: str = EXAMPLE_AES_KEY_HEX, prehash: bool = False) -> DataFrame:
    """Joinable AES-ECB keys of the plain phone column (optionally of its SHA-256 hex)."""
    phones = _t(spark, base).phones.select("pii_token", "phone")
    return crypto.encrypt_phones(phones, "phone", key_hex, prehash)


def ingest_preorder_sheets(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Validates the pre-order sheets into a new staging table (and a quarantine); returns the staged rows."""
    t = _t(spark, base)
    root = scratch_path(spark, "preorder-ingest")
    return ingest.ingest_preorder_sheets(spark, t.path("preorder_sheets"), f"{root}/staging",
                                         f"{root}/quarantine")


def ingest_workshop_lines(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stages the last year of workshop lines without exact repeats; returns the staged rows."""
    t = _t(spark, base)
    return ingest.ingest_workshop_lines(spark, t.path("workshop_lines"),
                                        f"{scratch_path(spark, 'workshop-ingest')}/staging", settings)


def web_devices(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return web.web_devices(_t(spark, base), settings)


def web_top_weekdays(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return web.web_top_weekdays(_t(spark, base), settings)


def web_top_hours(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return web.web_top_hours(_t(spark, base), settings)


def campaign_online_events(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return campaign.campaign_online_events(_t(spark, base), settings)


def campaign_tags_with_online(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return campaign.campaign_tags_with_online(_t(spark, base), settings)


def preorder_message_score(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    return preorder.message_score(_t(spark, base), settings)


def campaign_conversion_report(spark: SparkSession, base: str, settings: Settings = DEFAULT,
                               days: int = 90) -> DataFrame:
    """Customers each campaign reached, and those with a test drive or car order within ``days`` days."""
    return conversion.campaign_conversion_report(_t(spark, base), settings, days)


def grade_history(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every person's yearly spend and grades at the last twelve month-ends."""
    return value.grade_history(_t(spark, base), settings)


def purchase_propensity(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each person's learned chance of ordering a car within a year, for the past year and the next."""
    return propensity.purchase_propensity(_t(spark, base), settings)


def tag_change_feed(spark: SparkSession, base: str, settings: Settings = DEFAULT,
                    previous: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Tags added and removed between the run of ``previous`` and that of the run date."""
    t, root = _t(spark, base), scratch_path(spark, "tag-changes")
    return tag_reports.tag_changes(runs.store_given_tags(t, settings.with_as_of(previous), f"{root}/before"),
                                   runs.store_given_tags(t, settings, f"{root}/after"))


def tag_coverage_report(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """How many people carry each tag, with listed tags nobody got and given tags the catalogue lacks."""
    t = _t(spark, base)
    return tag_reports.tag_coverage(runs.store_given_tags(t, settings, scratch_path(spark, "tag-coverage")), t, settings)


def order_last_contact(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """The latest contact before each valid car order."""
    return last_contact.order_last_contact(_t(spark, base), settings)


def web_sessions(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Visits to the website, cut where a visitor paused for long."""
    return sessions.web_sessions(_t(spark, base))


def preorder_phone_match(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hand-typed phones of the pre-order sheets and the known phones they stand for."""
    return phone_match.preorder_phone_match(_t(spark, base))


def time_to_next_car(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per model, the share of owners who have got another car after each month."""
    return next_car.time_to_next_car(_t(spark, base), settings)


def vehicle_mileage(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distance each vehicle has really driven between its workshop visits."""
    return mileage.vehicle_mileage(_t(spark, base), settings)


def campaign_attribution(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each campaign's share in car orders, by the orders that would be lost without it."""
    return attribution.campaign_attribution(_t(spark, base), settings)


def workshop_load_forecast(spark: SparkSession, base: str, settings: Settings = DEFAULT) -> DataFrame:
    """Expected workshop visits per site for the next 13 weeks, and a test on the past 13."""
    return workload.workshop_load_forecast(_t(spark, base), settings)


def tag_overlap(spark: SparkSession, base: str, settings: Settings = DEFAULT, min_share: float = 0.05) -> DataFrame:
    """Estimated number of people who carry two tags at once, for every pair of common tags."""
    t = _t(spark, base)
    return audiences.tag_overlap(t, runs.store_given_tags(t, settings, scratch_path(spark, "tag-overlap")), min_share)
