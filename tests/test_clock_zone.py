"""Run dates and run times don't depend on the clock zone of the machine that plans a job."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import datetime as dt
from helpers import ago, tables
from tagloom.config import DEFAULT
from tagloom.operators.reshape import stamp
from tagloom.plans import contact
from tagloom.session import local_session
spark = local_session(2, 2, "zone-test")
times = [dt.datetime.combine(ago(0), dt.time(20)), dt.datetime.combine(ago(366), dt.time(20)),
         dt.datetime.combine(ago(365), dt.time(0))]
rows = spark.createDataFrame([(i, t.isoformat(" ")) for i, t in enumerate(times)], "i int, s string")
t = tables(spark, people=[{"person_id": 1, "pii_token": "t"}], phones=[{"pii_token": "t", "phone_key": "K"}])
contacts = rows.selectExpr("cast(i as long) row_id", "'lead' source", "'K' phone_key", "cast(s as timestamp_ntz) event_ts")
full = t.crm_contacts.unionByName(contacts, allowMissingColumns=True)
events = contact.contact_events(t.with_frames(crm_contacts=full), DEFAULT)
print("KEPT", sorted(r["row_id"] for r in events.collect()))
stamped = stamp(spark.range(1), dt.datetime(2026, 7, 1), "job").selectExpr("cast(created_at as string) s").first()["s"]
print("STAMP", stamped)
"""


def test_results_in_another_clock_zone():
    here = Path(__file__).resolve().parent
    env = os.environ | {"TZ": "Asia/Taipei", "PYTHONPATH": f"{here}:{here.parent}"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert "KEPT [0, 2]" in out.stdout and "STAMP 2026-07-01 00:00:00" in out.stdout, out.stdout + out.stderr[-2000:]
