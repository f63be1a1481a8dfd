"""Hand-worked cases of the web-log and messenger-feed tags (all ids, tags and times made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import ago, tables
from tagloom import schemas
from tagloom.config import DEFAULT
from tagloom.plans import campaign, preorder, web


def tags(df):
    return sorted((r["person_id"], r["tag_name"], r["tag_value"]) for r in df.collect())


def at(day: dt.date, hh: int, mm: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hh, mm))


def with_feeds(spark, t, messages, activities):
    """The tables with the given messenger tags and activity list."""
    return t.with_frames(
        messenger_tags=spark.createDataFrame(messages, schemas.MESSENGER_TAGS),
        activities=spark.createDataFrame([(*a, None)[:3] for a in activities], schemas.ACTIVITIES))


MON, TUE, WED, THU, SUN = (dt.date(2026, 6, 29), dt.date(2026, 6, 23), dt.date(2026, 6, 24),
                           dt.date(2026, 6, 25), dt.date(2026, 6, 28))


def web_fixture(spark):
    views = [("h1", at(MON, 9, 15), "desktop"), ("h1", at(MON, 9, 40), "desktop"), ("h1", at(MON, 9, 59), "desktop"),
             ("h1", at(TUE, 10), "desktop"), ("h1", at(TUE, 10, 30), "desktop"),
             ("h1", at(WED, 23, 59), "Tablet"), ("h1", at(WED, 23), "tablet"), ("h1", at(THU, 1), "未知"),
             ("h2", at(SUN, 0), "desktop"),
             ("h2", at(ago(-1), 5), "phone"),    # after the run date
             (None, at(MON, 9), "desktop"),      # no visitor id
             ("hz", at(MON, 9), "desktop")]      # visitor without a key
    keys = [("h1", "K1"), ("h1", "K1"), ("h2", "K2"), ("hx", None), (None, "K2")]
    return tables(spark, people=[{"person_id": i, "pii_token": f"t{i}"} for i in (1, 2, 3, 4)],
                  phones=[{"pii_token": "t1", "phone_key": "K1"}, {"pii_token": "t2", "phone_key": "K1"},
                          {"pii_token": "t3", "phone_key": "K2"}, {"pii_token": "t4", "phone_key": None}],
                  page_views=[{"view_id": i, "visitor_id": v, "viewed_at": ts, "device": d}
                              for i, (v, ts, d) in enumerate(views)],
                  visitor_keys=[{"visitor_id": v, "phone_key": k} for v, k in keys])


def test_devices_weekdays_and_hours(spark):
    t = web_fixture(spark)
    devices = tags(web.web_devices(t, DEFAULT))
    assert devices == sorted([(p, "web.device", d) for p in (1, 2) for d in ("desktop", "Tablet", "tablet")]
                             + [(3, "web.device", "desktop")])
    days = tags(web.web_top_weekdays(t, DEFAULT))
    assert days == sorted([(p, "web.top_weekday", d) for p in (1, 2) for d in ("星期一", "星期二", "星期三")]
                          + [(3, "web.top_weekday", "星期日")])
    hours = tags(web.web_top_hours(t, DEFAULT))
    assert hours == sorted([(p, "web.top_hour", h) for p in (1, 2) for h in ("09:00-10:00", "10:00-11:00", "23:00-24:00")]
                           + [(3, "web.top_hour", "00:00-01:00")])
    assert tags(web.web_tags(t, DEFAULT)) == sorted(devices + days + hours)


def test_hour_slot_labels_every_hour(spark):
    df = spark.range(24).select(F.make_timestamp_ntz(F.lit(2026), F.lit(6), F.lit(1), F.col("id").cast("int"),
                                                     F.lit(59), F.lit(59)).alias("ts"))
    got = [r["s"] for r in df.select(web.hour_slot(F.col("ts")).alias("s")).orderBy("s").collect()]
    assert got == [f"{h:02d}:00-{h + 1:02d}:00" for h in range(24)]
    assert spark.range(1).select(web.hour_slot(F.lit(None).cast("timestamp_ntz")).alias("s")).first()["s"] is None


def test_online_participations(spark):
    t = tables(spark, people=[{"person_id": 1, "pii_token": "t1"}],
               phones=[{"pii_token": "t1", "phone_key": "K1"}],
               web_accounts=[{"member_id": "W1", "uuid": "u1", "messenger_id": "U1", "phone_key": "K1",
                              "created_at": at(ago(900), 9)},
                             {"member_id": "W2", "uuid": "u2", "messenger_id": "U1", "phone_key": "K1",
                              "created_at": at(ago(900), 9)},
                             {"member_id": "W3", "uuid": "u3", "messenger_id": "U2", "phone_key": None,
                              "created_at": at(ago(900), 9)}])
    acts = [("Owner Night", 2), (None, 1), ("Owner Night", 3)]
    msgs = [
        ("U1", "T1", "Owner Night", at(ago(10), 9)), ("U1", "T1", "Owner Night", at(ago(10), 18)),
        ("U1", "T1", "Owner Night", at(ago(20), 9)),
        ("U1", "T9", "夏日活動", at(ago(5), 9)),          # not listed, admitted by the keyword
        ("U1", "T3", "Service", at(ago(5), 9)),            # neither listed nor a keyword match
        ("U1", "T1", "Owner Night", at(ago(400), 9)),      # older than a year
        ("U1", "T1", "Owner Night", at(ago(-3), 9)),       # after the run date
        ("U1", "T4", None, at(ago(5), 9)),
        ("U2", "T1", "Owner Night", at(ago(1), 9)),        # account without a phone key
    ]
    got = sorted((r["person_id"], r["campaign"], r["type"], r["event_date"], r["age"])
                 for r in campaign.campaign_online_events(with_feeds(spark, t, msgs, acts), DEFAULT).collect())
    assert got == sorted([(1, "Owner Night", "online", ago(10), 10), (1, "Owner Night", "online", ago(20), 20),
                          (1, "夏日活動", "online", ago(5), 5)])


def test_message_score_adds_listed_activities_once_per_tag(spark):
    sheets = [{"sheet": "order", "wave": 1, "phone": p, "project": "P1", "amount": 1000, "status": "paid",
               "submitted_at": at(ago(50), 9)} for p in ("0900000001", "0900000002")]
    t = tables(spark, people=[{"person_id": i, "pii_token": f"t{i}"} for i in (1, 2)],
               phones=[{"pii_token": "t1", "phone_key": "K1", "phone": "0900000001"},
                       {"pii_token": "t2", "phone_key": "K2", "phone": "0900000002"}],
               preorder_sheets=sheets,
               web_accounts=[{"member_id": "W1", "uuid": "u1", "messenger_id": "U1", "phone_key": "K1",
                              "created_at": at(ago(900), 9)}],
               collectibles=[{"token_id": 1, "uuid": "u1", "claimed_on": ago(10),
                              "revealed_on": DEFAULT.reveal_placeholder}])
    acts = [("Owner Night", 2, ago(100))]               # held 100 days ago: weight 2, multiplier 1.0
    msgs = [
        ("U1", "T1", "Owner Night", None),              # when someone was tagged doesn't matter
        ("U1", "T1", "Owner Night", at(ago(10), 9)),    # same tag again: not counted
        ("U1", "T2", "Other", at(ago(10), 9)),          # not listed
    ]
    got = sorted((r["person_id"], r["collectible_score"], r["message_score"], r["score"])
                 for r in preorder.message_score(with_feeds(spark, t, msgs, acts), DEFAULT).collect())
    assert got == [(1, 4.5, 2.0, 6.5), (2, None, None, None)]


def test_campaign_tags_count_online_and_offline_together(spark):
    t = tables(spark, people=[{"person_id": 1, "pii_token": "t1"}],
               phones=[{"pii_token": "t1", "phone_key": "K1"}],
               web_accounts=[{"member_id": "W1", "uuid": "u1", "messenger_id": "U1", "phone_key": "K1",
                              "created_at": at(ago(900), 9)}],
               crm_contacts=[{"row_id": 1, "source": "lead", "phone_key": "K1", "campaign": "Spring Days",
                              "event_ts": at(ago(10), 9), "loaded_at": at(ago(10), 9)},
                             {"row_id": 2, "source": "lead", "phone_key": "K1", "campaign": "Owner Night",
                              "event_ts": at(ago(100), 9), "loaded_at": at(ago(100), 9)}])
    acts = [("Owner Night", 2)]
    msgs = [
        ("U1", "T1", "Owner Night", at(ago(10), 18)),     # same day as the offline lead: offline stays latest
        ("U1", "T1", "Owner Night", at(ago(50), 9)),
        ("U1", "T1", "Owner Night", at(ago(60), 9)),
    ]
    got = {r["tag_name"]: r["tag_value"] for r in campaign.campaign_tags_with_online(with_feeds(spark, t, msgs, acts), DEFAULT).collect()}
    assert got == {"campaign_latest.type": "offline", "campaign_latest.days_since": "10",
                   "campaign_90d.count": "4", "campaign_180d.count": "5", "campaign_365d.count": "5",
                   "campaign_90d.top_type": "online", "campaign_180d.top_type": "online",
                   "campaign_365d.top_type": "online"}
    offline_only = {(r["tag_name"], r["tag_value"]) for r in campaign.campaign_tags(t, DEFAULT).collect()}
    assert ("campaign_365d.count", "2") in offline_only and ("campaign_365d.top_type", "offline") in offline_only
