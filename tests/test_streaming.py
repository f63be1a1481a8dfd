"""Streaming jobs equal their batch results, whatever the batch boundaries, and survive a restart."""

import datetime as dt
import os
import tempfile

from helpers import ago, frame, tables
from tagloom.config import DEFAULT
from tagloom.streaming import campaign_counts, workshop_dedupe


def at(days_ago, hour=9):
    return dt.datetime.combine(ago(days_ago), dt.time(hour))


def contacts():
    rows = []
    for i in range(40):
        rows.append({"row_id": i, "source": "lead" if i % 4 else "case", "phone_key": f"K{i % 5}",
                     "campaign": None if i % 7 == 0 else f"C{i % 3}", "event_ts": at(i * 11 - 30),
                     "loaded_at": at(i * 11 - 31) if i % 9 else at(-1)})
    return rows


def write_parts(df, folder, parts):
    rows = sorted(df.collect(), key=lambda r: r["loaded_at"])
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        df.sparkSession.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_campaign_counts_stream_equals_batch_after_restart(spark):
    t = tables(spark, people=[{"person_id": i, "pii_token": f"t{i}"} for i in range(7)],
               phones=[{"pii_token": f"t{i}", "phone_key": f"K{i % 6}"} for i in range(6)],
               crm_contacts=contacts())
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "source")
    write_parts(t.crm_contacts, source, 5)
    stream = campaign_counts.read_stream(spark, source, 1)
    store, ckpt = os.path.join(root, "store"), os.path.join(root, "ckpt")
    first = campaign_counts.run(spark, stream, store, ckpt)
    again = campaign_counts.run(spark, stream, store, ckpt)
    assert first >= 2 and again == 0
    got = sorted(tuple(r) for r in campaign_counts.person_counts(
        t, campaign_counts.current_counts(spark, store, DEFAULT)).collect())
    want = sorted(tuple(r) for r in campaign_counts.batch_person_counts(t, DEFAULT).collect())
    assert got == want
    assert any(n == 0 for _, n in got) and any(n > 0 for _, n in got)


def test_workshop_stream_keeps_each_row_id_once_across_batches(spark):
    base = [{"row_id": i, "plate": "P", "order_no": f"A{i:011d}", "status": "settled", "event_date": ago(i),
             "amount": i, "loaded_at": at(i)} for i in range(12)]
    repeats = [dict(r, loaded_at=r["loaded_at"]) for r in base[:5]]
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "source")
    frame(spark, "workshop_lines", base[:6]).coalesce(1).write.parquet(source)
    frame(spark, "workshop_lines", base[6:] + repeats).coalesce(1).write.mode("append").parquet(source)
    stream = workshop_dedupe.read_stream(spark, source)
    staging, ckpt = os.path.join(root, "staging"), os.path.join(root, "ckpt")
    workshop_dedupe.run(stream, staging, ckpt)
    frame(spark, "workshop_lines", repeats).coalesce(1).write.mode("append").parquet(source)
    workshop_dedupe.run(stream, staging, ckpt)
    ids = sorted(r["row_id"] for r in workshop_dedupe.staged_lines(spark, staging).collect())
    assert ids == list(range(12))


def test_campaign_counts_restored_state_counts_rows_added_after_a_stop(spark):
    t = tables(spark, people=[{"person_id": i, "pii_token": f"t{i}"} for i in range(7)],
               phones=[{"pii_token": f"t{i}", "phone_key": f"K{i % 6}"} for i in range(6)],
               crm_contacts=contacts())
    rows = sorted(t.crm_contacts.collect(), key=lambda r: r["loaded_at"])
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "source")
    spark.createDataFrame(rows[:25], t.crm_contacts.schema).coalesce(1).write.parquet(source)
    stream = campaign_counts.read_stream(spark, source)
    store, ckpt = os.path.join(root, "store"), os.path.join(root, "ckpt")
    assert campaign_counts.run(spark, stream, store, ckpt) >= 1
    spark.createDataFrame(rows[25:], t.crm_contacts.schema).coalesce(1).write.mode("append").parquet(source)
    assert campaign_counts.run(spark, stream, store, ckpt) >= 1
    got = sorted(tuple(r) for r in campaign_counts.person_counts(
        t, campaign_counts.current_counts(spark, store, DEFAULT)).collect())
    want = sorted(tuple(r) for r in campaign_counts.batch_person_counts(t, DEFAULT).collect())
    assert got == want


def test_one_stream_serves_later_run_dates(spark):
    t = tables(spark, people=[{"person_id": 1, "pii_token": "t1"}], phones=[{"pii_token": "t1", "phone_key": "K"}],
               crm_contacts=[{"row_id": i, "source": "lead", "phone_key": "K", "campaign": "C", "event_ts": at(days),
                              "loaded_at": at(days)} for i, days in enumerate((300, 200, 10, -100))])
    root = tempfile.mkdtemp(prefix="stream-test-")
    t.crm_contacts.write.parquet(os.path.join(root, "source"))
    stream = campaign_counts.read_stream(spark, os.path.join(root, "source"))
    campaign_counts.run(spark, stream, os.path.join(root, "store"), os.path.join(root, "ckpt"))
    for days, n in ((0, 3), (100, 3), (200, 2), (365, 1)):
        s = DEFAULT.with_as_of(ago(-days))
        counts = campaign_counts.current_counts(spark, os.path.join(root, "store"), s)
        assert campaign_counts.person_counts(t, counts).first()["participations"] == n
        assert campaign_counts.batch_person_counts(t, s).first()["participations"] == n
