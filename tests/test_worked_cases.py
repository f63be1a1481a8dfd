"""Each tag and report on a small made-up dealership, with results worked out by hand."""

import datetime as dt

import pytest
from helpers import AS_OF, ago, tables, ts
from tagloom.config import DEFAULT
from tagloom.plans import campaign, contact, identity, preorder, profile, quality, spend, tag_reports

PEOPLE = dict(people=[{"person_id": i, "pii_token": f"t{i}"} for i in (1, 2, 3, 4)],
              # 1 and 2 share a phone; 4 has none that can be read.
              phones=[{"pii_token": f"t{i}", "phone_key": k, "phone": p}
                      for i, k, p in ((1, "K", "0911"), (2, "K", "0911"), (3, "L", "0922"), (4, None, None))])
LISTS = dict(car_models=[{"model_code": "m1", "model": "One", "seats": 5, "energy": "petrol"}],
             dealer_sites=[{"dealer": "D", "dept": "S", "site": "North", "city": "Mistbay"},
                           {"dealer": "D", "dept": "T", "site": "South"}])


def at(days: int) -> dt.datetime:
    return dt.datetime.combine(ago(days), dt.time(23, 59))


def by_person(df):
    """{person: {tag name: its values}}"""
    out = {}
    for r in df.collect():
        out.setdefault(r["person_id"], {}).setdefault(r["tag_name"], []).append(r["tag_value"])
    return {p: {name: sorted(values) for name, values in tags.items()} for p, tags in out.items()}


def each_horizon(prefix, item, latest, short, year):
    """Tags of one item over the three horizons, without those that have no value."""
    found = zip(("latest", "90d", "365d"), (latest, short, year))
    return {f"{prefix}_{h}.{item}": sorted(values) for h, values in found if values}


@pytest.fixture(scope="module")
def garage(spark):
    """K's car P: two sales and a visit. L's car Q: three visits, one without amount. R has no owner, S no history."""
    def order(i, plate, status, age, amount, dept="S", code="m1"):
        return {"row_id": i, "plate": plate, "status": status, "event_date": ago(age), "amount": amount, "dealer": "D",
                "dept": dept, "model_code": code}

    def line(i, plate, visit, n, age, amount, status="settled", dept="S"):
        return {"row_id": i, "plate": plate, "dealer": "D", "dept": dept, "order_no": f"{visit:>10}{n:02d}", "status": status,
                "event_date": ago(age), "amount": amount}

    lines = [line(1, "Q", "V1", 1, 10, 200), line(2, "Q", "V1", 2, 10, 50), line(3, "Q", "V1", 3, 12, 1_000),
             line(4, "Q", "V2", 1, 10, 7), line(5, "Q", "V4", 1, 1, 999, "open"), line(6, "Q", "V3", 1, 200, None, dept="T"),
             line(7, "P", "W1", 1, 3, 40)]
    return tables(
        spark, **PEOPLE, **LISTS, workshop_lines=[*lines, lines[0]],
        vehicles=[{"plate": "P", "phone_key": "K", "model_code": "m1", "exterior": "white", "interior": "black"},
                  {"plate": "Q", "phone_key": "L", "model_code": "m2", "exterior": "red"}, {"plate": "R"},
                  {"plate": "S", "phone_key": "K", "exterior": "green"}],
        car_orders=[order(1, "P", "ordered", 3, 900), order(2, "P", "delivered", 100, 5_000, None, "m3"),
                    order(3, "P", "quoted", 1, 777), order(4, "R", "ordered", 2, 100)])


def test_last_visits_and_transactions(garage):
    # On its last day with settled lines, Q has two visits; the one with the lowest row id counts.
    assert {r.plate: r.amount for r in spend.spend_last_visit(garage, DEFAULT).collect()} == {"P": 40, "Q": 250}
    rows = sorted((r.person_id, r.type, (AS_OF - r.event_date).days, r.amount) for r in spend.spend_transactions(garage, DEFAULT).collect())
    of_k = [("new car", 3, 900), ("new car", 100, 5_000), ("service", 3, 40)]
    of_l = [("service", age, 250) for age in (10, 10, 10, 12, 200)]
    assert rows == sorted([(p, *r) for p in (1, 2) for r in of_k] + [(3, *r) for r in of_l])


def test_spend_types_totals_and_power(garage):
    def brands(*types):
        return each_horizon("spend", "brand", *[["AURA"]] * 3) | each_horizon("spend", "type", *types)
    of_k, of_l = brands(["new car"], *[["new car", "service"]] * 2), brands(*[["service"]] * 3)
    assert by_person(spend.spend_brand_type(garage, DEFAULT)) == {1: of_k, 2: of_k, 3: of_l}
    of_k = {"spend_90d.amount": ["940.00"], "spend_90d.count": ["2"], "spend_365d.amount": ["5940.00"], "spend_365d.count": ["3"]}
    of_l = {"spend_90d.amount": ["1257.00"], "spend_90d.count": ["2"], "spend_365d.amount": ["1257.00"], "spend_365d.count": ["3"]}
    assert by_person(spend.spend_totals(garage, DEFAULT)) == {1: of_k, 2: of_k, 3: of_l}
    # Latest amounts 100, 250 and 900 have quartiles 175 and 575; people's totals 940, 940, 1257 and 5940, 5940, 1257.
    of_k, of_l = (each_horizon("spend", "power", *x) for x in ((["high"], ["mid"], ["high"]), (["mid"], ["high"], ["low"])))
    assert by_person(spend.spend_power(garage, DEFAULT)) == {1: of_k, 2: of_k, 3: of_l}


def test_spend_sites_models_and_colours(garage):
    of_k = each_horizon("spend", "site", *[["North"]] * 3) | each_horizon("spend", "city", *[["Mistbay"]] * 3)
    of_l = of_k | {"spend_365d.site": ["North", "South"]}
    assert by_person(spend.spend_site(garage, DEFAULT)) == {1: of_k, 2: of_k, 3: of_l}
    of_k = {k: v for item, value in (("model", "One"), ("seats", "5"), ("energy", "petrol"))
            for k, v in each_horizon("spend", item, *[[value]] * 3).items()}
    assert by_person(spend.spend_model(garage, DEFAULT)) == {1: of_k, 2: of_k}
    of_k = each_horizon("spend", "exterior", *[["white"]] * 3) | each_horizon("spend", "interior", *[["black"]] * 3)
    assert by_person(spend.spend_colour(garage, DEFAULT)) == {1: of_k, 2: of_k, 3: each_horizon("spend", "exterior", *[["red"]] * 3)}


@pytest.fixture(scope="module")
def desk(spark):
    """K's contacts: a lead and a test drive on one day, then a case without a topic, and older cases."""
    def row(i, source, age, key="K", **more):
        return {"row_id": i, "source": source, "phone_key": key, "event_ts": at(age), **more}

    return tables(spark, **PEOPLE, **LISTS, crm_contacts=[
        row(1, "lead", 5, dealer="D", dept="S", model_code="m1", channel="Web Form ", campaign="Fair"),
        row(2, "test_drive", 5, dealer="D", dept="T", model_code="m9"), row(3, "case", 100, category="  Warranty"), row(4, "case", 3),
        *[row(5 + i, "case", 200 + i, category=c) for i, c in enumerate("aabcd")],
        row(10, "lead", -1, campaign="Fair", channel="later"), row(11, "lead", 1, None, campaign="Fair"), row(12, "lead", 366, campaign="Old")])


def test_contact_tags(desk):
    def both(tags):
        return {1: tags, 2: tags}
    items = ["lead", "test drive"]
    assert by_person(contact.contact_need(desk, DEFAULT)) == both(
        each_horizon("contact", "brand", *[["AURA"]] * 3) | each_horizon("contact", "type", ["support"], *[["new car", "support"]] * 2)
        | each_horizon("contact", "item", [], items, [*items, "  Warranty", *"abcd"]))
    assert by_person(contact.contact_model(desk, DEFAULT)) == both({
        k: v for item, value in (("model", "One"), ("seats", "5"), ("energy", "petrol"))
        for k, v in each_horizon("contact", item, [], [value], [value]).items()})
    assert by_person(contact.contact_city(desk, DEFAULT)) == both(each_horizon("contact", "city", [], ["Mistbay"], ["Mistbay"]))
    assert by_person(contact.contact_channel(desk, DEFAULT)) == both(each_horizon("contact", "channel", [], ["Web Form "], ["Web Form "]))
    assert by_person(contact.contact_recency(desk, DEFAULT)) == both({"contact_latest.days_since": ["3"]})
    # The run date is a Tuesday.
    days = {f"{ago(age):%A}" for age in (5, 3, 100, *range(200, 205))}
    assert by_person(contact.contact_weekday(desk, DEFAULT)) == both(
        each_horizon("contact", "weekday", ["Saturday"], ["Saturday", "Thursday"], days))
    assert by_person(contact.contact_case_count(desk, DEFAULT)) == both({"contact_90d.case_count": ["1"], "contact_365d.case_count": ["7"]})
    assert by_person(contact.contact_case_topics(desk, DEFAULT)) == both({"contact_365d.case_topic": ["  Warranty", "a", "b"]})


def test_campaign_events(desk):
    rows = sorted((r.row_id, r.person_id, r.campaign, r.type, r.event_date, r.age) for r in campaign.campaign_events(desk, DEFAULT).collect())
    assert rows == [(1, p, "Fair", "offline", ago(5), 5) for p in (1, 2)]


def test_membership_milestones_and_location(spark):
    t = tables(spark, people=[
        {"person_id": 1, "pii_token": "a", "sso_id": "s", "is_sso_member": 1, "member_type": 1, "is_owner": 1, "is_driver": -1,
         "messenger_id": "m", "channel": 2, "lead_status": "D", "registered_at": ts("2020-02-29 23:59:59.999"),
         "last_test_drive_at": ts("2030-01-01 00:00:00"), "longitude": 121.5, "latitude": float("nan"), "workshop_km": 12.25},
        {"person_id": 2, "pii_token": "b", "sso_id": "x", "is_sso_member": 0, "is_owner": 0, "is_driver": 5, "messenger_id": "",
         "channel": 9, "lead_status": "y"}])
    assert by_person(profile.profile_membership(t, DEFAULT)) == {
        1: {"member.sso_id": ["s"], "member.is_member": ["yes"], "member.has_car": ["yes"], "member.is_owner": ["yes"],
            "member.is_driver": ["former"], "member.has_messenger": ["yes"], "member.channel": ["online"],
            "member.lead_status": ["lost or stale"]},
        2: {"member.is_member": ["no"], "member.has_car": ["no"], "member.is_owner": ["no"], "member.has_messenger": ["no"]}}
    assert by_person(profile.profile_milestones(t, DEFAULT)) == {1: {
        "milestone.registered": ["2020-02-29 23:59:59"], "milestone.last_test_drive": ["2030-01-01 00:00:00"]}}
    assert by_person(profile.profile_location(t, DEFAULT)) == {1: {
        "location.longitude": ["121.500000"], "location.workshop_km": ["12.3"]}}


def test_vehicles_and_their_use(spark):
    def line(i, plate, age, odometer, status="settled"):
        return {"row_id": i, "plate": plate, "order_no": f"{i:010d}01", "status": status, "event_date": ago(age), "odometer": odometer}

    t = tables(
        spark, **PEOPLE,
        vehicles=[{"plate": "A", "phone_key": "K", "warranty_ends": AS_OF, "points": -1, "delivered_on": ago(731)},
                  {"plate": "B", "phone_key": "K", "warranty_ends": ago(-1), "insurance_ends": ago(1), "points": 0, "points_end": ago(-1)},
                  {"plate": "C", "phone_key": "L"}],
        workshop_lines=[line(1, "A", 100, 1_000), line(2, "A", 50, 1_500), line(3, "A", 0, None), line(4, "B", 9, 70),
                        line(5, "C", 30, 1, "open"), line(6, "C", 40, 1, "void"), line(7, "C", -1, 1), line(8, "C", 366, 1)])
    flags = {"vehicle.warranty_expired": ["no", "yes"], "vehicle.insurance_expired": ["no", "yes"], "vehicle.has_points": ["no", "yes"],
             "vehicle.points_expired": ["no"]}
    plain = {name: ["no"] for name in flags if name != "vehicle.points_expired"}
    assert by_person(profile.profile_vehicle_flags(t, DEFAULT)) == {1: flags, 2: flags, 3: plain}
    fleet = {"vehicle.count": ["2"], "vehicle.repeat_buyer": ["yes"], "vehicle.age": ["2.00"]}
    assert by_person(profile.profile_fleet(t, DEFAULT)) == {
        1: fleet, 2: fleet, 3: {"vehicle.count": ["1"], "vehicle.repeat_buyer": ["no"]}}
    since = {1: "0", 2: "0", 3: "30"}
    assert by_person(profile.profile_service_recency(t, DEFAULT)) == {p: {"vehicle.days_since_service": [d]} for p, d in since.items()}
    # 500 km between the readings, 100 days between the first and last visit; 50 between the two with readings.
    assert by_person(profile.profile_usage(t, DEFAULT)) == {p: {"vehicle.daily_distance": ["5.00"]} for p in (1, 2)}
    assert [tuple(r) for r in profile.profile_usage_recent(t, DEFAULT).collect()] == [("A", 10.0)]


def test_test_drives_count_for_360_days(spark):
    t = tables(spark, **PEOPLE, crm_contacts=[{"row_id": i, "source": "test_drive", "phone_key": "K", "event_ts": at(age)}
                                              for i, age in enumerate((2, 360, 361, -1))])
    of_k = {"test_drive.count": ["2"], "test_drive.days_since": ["2"]}
    assert by_person(profile.profile_test_drives(t, DEFAULT)) == {1: of_k, 2: of_k, 3: {"test_drive.count": ["0"]}}


def test_preorder_totals_and_heat_rank(spark):
    def sheet(phone, amount, project="P1", kind="order", status="paid"):
        return {"sheet": kind, "phone": phone, "project": project, "amount": amount, "status": status if kind == "order" else None}

    t = tables(spark, **PEOPLE,
               preorder_sheets=[sheet("0911", 1_500), sheet("0911", 1_500), sheet("0911", 1_500, kind="cancel"),
                                sheet("0922", 1_000), sheet("0922", 1_000, kind="cancel"), sheet("0922", 9_000, status="pending"),
                                sheet("0933", 1_000, "P2", "cancel"), sheet(None, 5_000)],
               web_accounts=[{"member_id": "W", "uuid": "U", "messenger_id": "M", "phone_key": "K", "birthday": dt.date(1990, 1, 1),
                              "city": "Mistbay"}],
               collectibles=[{"token_id": 1, "uuid": "U", "claimed_on": ago(91), "revealed_on": ago(90)}])
    assert tuple(preorder.preorder_totals(t, DEFAULT).first()) == (4, 2, 1)
    assert tuple(preorder.preorder_totals(tables(spark), DEFAULT).first()) == (0, 0, 0)
    assert sorted(tuple(r) for r in preorder.preorder_heat_rank(t, DEFAULT).collect()) == [(1, "EHVM", 3), (2, "EHVM", 3)]


def test_identities(spark):
    t = tables(spark, people=[*PEOPLE["people"], {"person_id": 5, "pii_token": "unknown"}], phones=PEOPLE["phones"],
               web_accounts=[{"member_id": m, "uuid": m.lower(), "phone_key": k} for m, k in (("V", "K"), ("W", "K"), ("X", None))])
    rows = sorted((tuple(r) for r in identity.identity_resolution(t).collect()), key=repr)
    assert rows == [(1, "t1", "K", "0911", "V", "v"), (1, "t1", "K", "0911", "W", "w"), (2, "t2", "K", "0911", "V", "v"),
                    (2, "t2", "K", "0911", "W", "w"), (3, "t3", "L", "0922", None, None), (4, "t4", None, None, None, None),
                    (5, "unknown", None, None, None, None)]


def test_lookup_misses(spark):
    t = tables(spark, **LISTS, vehicles=[{"plate": "P", "model_code": "m1 "}, {"plate": "Q", "model_code": "m1"}],
               car_orders=[{"row_id": i, "model_code": "zz", "dealer": "D", "dept": dept} for i, dept in enumerate(("S", None, "X"))],
               workshop_lines=[{"row_id": 1, "dealer": "E", "dept": "S"}] * 2, crm_contacts=[{"row_id": 1, "source": "case"}])
    assert sorted(tuple(r) for r in quality.lookup_miss_report(t).collect()) == [
        ("car_orders", "model", "zz", 3), ("car_orders", "site", "D/X", 1), ("vehicles", "model", "m1 ", 1),
        ("workshop_lines", "site", "E/S", 2)]


def test_tag_coverage(spark):
    def listed(name, family="spend", brand="AURA", retired=None):
        return {"tag_id": f"{name}{brand}{retired}", "tag_name": name, "family": family, "brand": brand, "retired_at": retired}

    t = tables(spark, **PEOPLE, tag_catalogue=[listed("a"), listed("nobody"), listed("b", brand="VELO"), listed("c", retired=at(1))])
    tags = spark.createDataFrame([(1, "a", "y"), (1, "a", "y"), (1, "a", "x"), (2, "a", "x"), (3, "a", "y"), (1, "b", "z"), (1, "c", "z")],
                                 "person_id long, tag_name string, tag_value string").selectExpr("*", "'spend' as family")
    assert sorted(tuple(r) for r in tag_reports.tag_coverage(tags, t, DEFAULT).collect()) == [
        ("spend", "a", True, 3, 2, "x", 0.75), ("spend", "b", False, 1, 1, "z", 0.25), ("spend", "c", False, 1, 1, "z", 0.25),
        ("spend", "nobody", True, 0, 0, None, 0.0)]
