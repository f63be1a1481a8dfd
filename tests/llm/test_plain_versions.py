"""Corpus operators against plain versions of the same rules; all texts and numbers are made up here."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tagloom.llm import lexicon_fingerprint, personal_data, quality_rules, repeated_passages, simhash
from tagloom.llm.text import stored, stored_result
from tagloom.session import shared_dir


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def sentences(rng, vocabulary, n):
    """Words of which some are far more frequent than others."""
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(n))


@pytest.mark.parametrize("shingle_words", [1, 4, 5])
def test_simhash_bits(shingle_words):
    def plain(text):
        word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        word = [w for w in word.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        k = min(shingle_words, len(word))
        hashes = [xxhash.xxh64_intdigest(" ".join(word[i:i + k]).encode(), 42) for i in range(len(word) - k + 1)] if word else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    rng = random.Random(4)
    signs = [*"aBcÉß中 \t\n\x0b\x1c\x85　", "  ", "Same words here ", "Word "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(1_000)]
    assert [simhash.simhash(t, shingle_words) for t in texts] == [plain(t) for t in texts]


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def chained(*values):
    """The hash of several integers, each (value, bytes), one after the other."""
    seed = 42
    for value, size in values:
        seed = xxhash.xxh64_intdigest(value.to_bytes(size, "little", signed=True), seed)
    return signed(seed)


def plain_fingerprint(text, lexicon):
    known = sorted({signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in text.split() if w in lexicon})
    if not known:
        return None
    own = int(math.log2(len(known)))
    levels = []
    for number in [*([lexicon_fingerprint.WHOLE_LEVEL] if own > lexicon_fingerprint.WHOLE_LEVEL else []), own, own + 1]:
        parts = [[] for _ in range(lexicon_fingerprint.PARTS)]
        for word in known:
            part = chained((word, 8), (number, 4)) % (1 << number)
            if part < len(parts):
                parts[part] += [(part, 8), (word, 8)]
        levels.append(f"{number}:" + ",".join(
            f"{chained(*p) % 2**32:08X}" if p else "" for p in parts))
    return ";".join(levels)


def plain_likeness(one, other):
    if one == other:
        return 1.0
    if one[0] == "=" or other[0] == "=":
        return 0.0
    a, b = ([(x.split(":")[0], x.split(":")[1].split(",")) for x in f.split(";")] for f in (one, other))

    def level(x, y):
        used = [(p, q) for p, q in zip(x, y) if p or q]
        return sum(p == q for p, q in used) / len(used) if used else 0.0
    best = max((level(x, y) for i, x in a for j, y in b if i == j), default=0.0)
    first = level(a[0][1], b[0][1]) if a[0][0] == b[0][0] else 0.0
    return (lexicon_fingerprint.PARTS * best + first) / (lexicon_fingerprint.PARTS + 1)


def test_fingerprints_and_likeness(spark):
    rng = random.Random(6)
    texts = [sentences(rng, 2_000, rng.choice([5, 40, 300])) for _ in range(120)] + ["alone", "", "w0 w0"]
    n = Counter(w for t in texts for w in set(t.split()))
    lexicon = {w for w in n if 2 <= n[w] <= lexicon_fingerprint.MOST_FREQUENT * len(texts)}
    assert "w0" not in lexicon and len(lexicon) > 500
    rows = lexicon_fingerprint.edit_report(table(spark, texts)).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        following = (i + 1) % len(texts)
        cut = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - cut] + texts[following][:cut]
        for text, found in ((texts[i], row.fingerprint), (edited, row.edited_fingerprint)):
            want = plain_fingerprint(text, lexicon)
            assert found == want if want else found.startswith("=")
        assert row.near_edited == pytest.approx(plain_likeness(row.fingerprint, row.edited_fingerprint))
        assert row.near_next == pytest.approx(plain_likeness(row.fingerprint, rows[following].fingerprint))


def test_a_slot_follows_its_most_frequent_word(spark, monkeypatch):
    monkeypatch.setattr(lexicon_fingerprint, "SLOTS", 64)
    rng = random.Random(7)
    texts = [sentences(rng, 90, 12) for _ in range(60)]
    n = Counter(w for t in texts for w in set(t.split()))
    most = {}
    for word, count in n.items():
        slot = xxhash.xxh64_intdigest(word.encode(), 42) % 64
        most[slot] = max(most.get(slot, 0), count)
    (mask,) = lexicon_fingerprint.lexicon(table(spark, texts)).first().bits
    assert {i for i in range(64) if mask >> i & 1} == {slot for slot, count in most.items() if 2 <= count <= 6}


def test_telling_terms(spark):
    # Each letter holds at most one invented number, between words that no other letter has.
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [a + b + "o" for a in letters[:13] for b in letters[:13]]
    texts, held, terms = [], [], []
    for i in range(300):
        value = rng.choice([None, None, 1, 2, 3, 4, 5])
        own = {rng.choice(names) for _ in range(8)}
        if value and rng.random() < 0.9:
            own.add(names[value * 7])
        beside = "q" + letters[i % 26] + letters[i // 26]
        number = f"{beside}x +1 555 010 000{value} {beside}y" if value else ""
        texts.append(f"{' '.join(sorted(own))} {'z' * 70} {number} end")
        held.append(value)
        terms.append(own | {"z" * 70, "end"} | ({beside + "x", beside + "y"} if value else set()))
    n_term, n_value = Counter(t for own in terms for t in own), Counter(v for v in held if v)
    both = Counter((v, t) for v, own in zip(held, terms) if v for t in own)
    telling = {(v, t) for (v, t), n in both.items() if n >= personal_data.MIN_CONTEXTS and math.log(
        len(texts) * n / (n_value[v] * n_term[t])) >= personal_data.DISCLOSURE * math.log(len(texts) / n_value[v])}
    want = {i: sorted(t for v, t in telling if v == held[i]) for i in range(len(texts)) if held[i]}
    found = {r.doc_id: r.terms for r in personal_data.telling_terms(table(spark, texts)).collect()}
    assert len(telling) >= 3 and found == {i: t for i, t in want.items() if t}


def test_thresholds_follow_exact_quartiles(spark):
    rng = np.random.default_rng(3)
    n_words = rng.integers(20, 400, 4_000)
    counts = {"n_words": n_words, "word_chars": n_words * rng.normal(5, 0.8, 4_000).clip(2), "n_symbols": n_words * rng.random(4_000) ** 2,
              "n_dup_lines": rng.integers(0, 8, 4_000), "n_lines": np.full(4_000, 20), "n_repeat_words": n_words * rng.random(4_000) * 0.7}
    rows = [("en", "site", *map(int, row)) for row in zip(*counts.values())]
    measured = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{name} long" for name in counts))
    value = np.array([r[2:] for r in rows], float)
    failed = (value[:, 0] < 50) | (100 * value[:, 5] > 50 * value[:, 0])
    limits = quality_rules.thresholds(quality_rules.sketches(measured)).first()
    judged = quality_rules.judge(measured, quality_rules.thresholds(quality_rules.sketches(measured)))
    assert judged.where("base_failed").count() == failed.sum() and judged.where("base_failed and kept").count() == 0
    good = value[~failed]
    ratio = {"symbols_per_word": good[:, 2] / good[:, 0], "dup_line_share": good[:, 3] / good[:, 4],
             "repeat_share": good[:, 5] / good[:, 0], "mean_word_chars": good[:, 1] / good[:, 0]}
    for name, own in ratio.items():
        low, high = np.quantile(own, [0.25, 0.75], method="inverted_cdf")
        want = high + max(quality_rules.SPREAD * (high - low), quality_rules.MARGINS[name])
        assert abs(limits[f"max_{name}"] - want) <= 0.04 * (4 * high + 3 * low)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_good_documents_are_those_with_a_good_verdict(spark, broadcast):
    """Rows are kept or go by text, language and source together, with either kind of join."""
    rng = random.Random(12)
    texts = [sentences(rng, 300, rng.randint(30, 120)) for _ in range(150)] + [None, "", "# " * 200, "same words again " * 60]
    rows = [(i, text, lang, source, i) for i, text in enumerate(texts) for lang, source in (("en", "a"), (None, "b"), ("b", None))]
    # One source is full of signs, so the same text may be usual there and unusual elsewhere.
    signs = [sentences(rng, 300, 60) + " #" * 30 for _ in range(40)]
    rows += [(1_000 + i, text, "en", "signs", i) for i, text in enumerate(signs)] + [(2_000, signs[0], "en", "a", 0)]
    rows += [rows[0], rows[0], (None, texts[0], "en", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, digest long").repartition(3)
    report = quality_rules.quality_report(docs).where("kept").select("doc_id", "lang", "source").collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        good = quality_rules.keep_good(docs)
        assert good.columns == docs.columns
        kept = good.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert Counter((r.doc_id, r.lang, r.source) for r in kept) == Counter(tuple(r) for r in report)
    found = {(r.doc_id, r.source) for r in kept}
    assert (1_000, "signs") in found and (2_000, "a") not in found and 0 < len(kept) < len(rows)


def test_repeated_passages_against_all_runs_of_words(spark):
    """What goes is repeated text, and of every long repeat all but a few words at its ends goes."""
    rng = random.Random(11)
    passages = [[f"p{rng.randrange(10**6)}" for _ in range(rng.randint(30, 150))] for _ in range(12)]
    docs = []
    for _ in range(60):
        word = [f"x{rng.randrange(10**9)}" for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            own = rng.choice(passages)
            start = rng.randint(0, len(own) // 3)
            word += own[start:rng.randint(len(own) // 2, len(own))] + [f"x{rng.randrange(10**9)}" for _ in range(rng.randint(1, 40))]
        docs.append(word)
    run = repeated_passages.RUN_WORDS
    rows = repeated_passages.remove_repeats(table(spark, [" ".join(word) for word in docs])).collect()
    removed = {r.row.doc_id: [(s.start, s.stop) for s in r.cleaned.removed] for r in rows}
    seen, n_long = set(), 0
    for i, word in enumerate(docs):
        repeated, starts = np.zeros(len(word) + 2, bool), np.cumsum([0, *[len(w) + 1 for w in word]])
        inside = set()
        for k in range(len(word) - run + 1):
            gram = tuple(word[k:k + run])
            if gram in seen or gram in inside:
                repeated[k + 1:k + 1 + run] = True
            inside.add(gram)
        gone = np.array([any(a <= at < b for a, b in removed[i]) for at in starts[:-1].tolist()], bool)
        assert not (gone & ~repeated[1:-1]).any()
        for a, b in np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2).tolist():
            if b - a >= repeated_passages.MIN_WORDS + 2 * (repeated_passages.NEAR_STARTS - 1):
                edge = repeated_passages.NEAR_STARTS - 1
                assert gone[a + edge:b - edge].all()
                n_long += 1
        seen |= inside
    assert n_long > 20


def test_tables_on_the_way_go_and_the_result_stays(spark):
    def folders():
        return {name.rsplit("-", 1)[0] for name in os.listdir(shared_dir(spark).removeprefix("file:"))}

    def step():
        return stored(spark.range(5), "way-one").join(stored(spark.range(3), "way-two"), "id")
    result = stored_result(step, "way-result")
    assert result.count() == 3
    assert "way-result" in folders() and not {"way-one", "way-two"} & folders()
