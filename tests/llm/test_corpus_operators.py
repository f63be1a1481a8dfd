"""Corpus operators against brute force, exact round trips and held-out labels; all texts are made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagloom.llm import (byte_bpe, lexicon_fingerprint, packing, personal_data, quality_model, quality_rules, queries,
                         repeated_passages, simhash, suffix_dedup, token_store)
from tagloom.llm.packing import default_tokenizer
from tagloom.llm.suffix_array import suffix_array
from tagloom.llm.token_ids import word_encoder
from tagloom.llm.text import stored
from tagloom.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, hash string, kept string"
WORDS = "river stone Apple café 中文 l'été 42 don't green, tall. winter? market road; song".split()


def prose(seed, n, spread=30):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, spread)) for _ in range(n))


ODD = [None, "", " ", "\n\n", "word", "a" * 70_000, "same same same same", "tab\tand\x0bspace\x1c\x85end", prose(1, 80),
       prose(1, 80), prose(1, 79) + " changed", prose(2, 3_000), "x\n" * 400]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, a null id, and extra columns named like the operators' own."""
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or ""), "r", "h", "k") for i, t in enumerate(ODD)]
    rows += [rows[8], (None, prose(5, 60), None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def collected(df):
    return [tuple(r) for r in df.collect()]


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_every_operator_takes_an_empty_table(spark, empty):
    path = scratch_path(spark, "test-store")
    token_store.write_token_store(empty, path, default_tokenizer(queries.WORD_TOKENIZER), 1)
    model = quality_model.train(empty, spark.createDataFrame([], "doc_id long, quality int"))
    for result in (token_store.read_token_store(spark, path), suffix_dedup.remove_repeated_substrings(empty),
                   byte_bpe.encode(empty, default_tokenizer(queries.RANKS)), personal_data.mask_personal_data(empty),
                   quality_model.score(empty, model, ["doc_id"]), lexicon_fingerprint.edit_report(empty),
                   simhash.near_duplicate_groups(empty), simhash.keep_one_per_group(empty),
                   quality_rules.keep_good(empty), repeated_passages.clean_documents(empty),
                   packing.pack(empty, default_tokenizer(queries.BYTE_TOKENIZER), 0)):
        assert result.collect() == []


def whole_text_tokenizer(path):
    """The library's own encoder, which takes the strings of special tokens as ordinary text."""
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    return library


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_in_the_whole_text(name):
    signs = [*"aAbsZtTdmlrev09 ,.<>=&-_'\n\t \x85\u3000\u200b\u0301\u0338éÉñßİıΣς中あ🙂\x1c\x00ﬁ²½Ⅳ",
             "'s", "'ll", "<|endoftext|>", " Word", "  ", "don't"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 25))) for _ in range(5_000)]
    library = whole_text_tokenizer(default_tokenizer(name))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in word_encoder(default_tokenizer(name)).encode(texts)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_store_gives_back_the_ids_of_whole_texts(spark, odd):
    tokenizer = default_tokenizer(queries.WORD_TOKENIZER)
    path = scratch_path(spark, "test-store")
    token_store.write_token_store(odd, path, tokenizer, 1)
    library = whole_text_tokenizer(tokenizer)
    want = sorted((-1 if i is None else i, np.array([*library.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes())
                  for i, t in texts_of(odd))
    got = sorted(collected(token_store.read_token_store(spark, path)), key=lambda r: r[1])
    assert sorted((-1 if r[0] is None else r[0], bytes(r[3])) for r in got) == want
    start = 0
    for _, first, n, ids in got:
        assert (first, n) == (start, len(ids) // 4)
        start += n
    assert [r.doc_id for r in token_store.read_token_store(spark, path, [4, 9]).orderBy("doc_id").collect()] == [4, 9]


def test_suffix_array_against_sorting():
    rng = random.Random(3)
    for _ in range(3_000):
        text = [rng.randint(1, rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_many_runs_of_one_core_make_several_suffix_arrays(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ARRAY_SYMBOLS", 1_000)
    n, core = suffix_dedup.LENGTH, "c" * suffix_dedup.CORE
    columns = {"core": [7] * 60, "block": sorted(i % 6 for i in range(60)), "split": [True] * 60, "doc_id": range(60),
               "text_hash": [0] * 60, "start": [0] * 60, "anchor": [0] * 60, "stop": [1] * 60,
               "bytes": [(core + f"{i:03d}" * n)[:n].encode() for i in range(60)]}
    arrays = list(suffix_dedup._edges(iter([pa.RecordBatch.from_pydict({k: list(v) for k, v in columns.items()})])))
    assert len(arrays) == 6
    assert sorted(i for a in arrays for i in a.column(0).to_pylist()) == list(range(60))


def test_only_slices_that_can_repeat_are_sorted(monkeypatch):
    """Three runs share their core; a 200-byte string occurs in two of them, and they differ soon after it."""
    sorted_symbols = []
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda text: sorted_symbols.append(len(text)) or suffix_array(text))
    rng = random.Random(7)
    core = bytes(rng.choices(b"abcdefgh", k=suffix_dedup.CORE))
    left, right = (bytes(rng.choices(b"abcdefgh", k=99)) for _ in range(2))
    data = [left + core + right, b"x" * 59 + left[59:] + core + right[:60] + b"x" * 39, b"y" * 99 + core + b"y" * 99]
    columns = {"core": [7] * 3, "block": [0] * 3, "split": [False] * 3, "doc_id": range(3), "text_hash": [0] * 3,
               "start": [10] * 3, "anchor": [109] * 3, "stop": [110] * 3, "bytes": data}
    edges, = suffix_dedup._edges(iter([pa.RecordBatch.from_pydict({k: list(v) for k, v in columns.items()})]))
    found = {(r["doc_id"], i) for r in edges.to_pylist() for i in range(r["start"], r["stop"])}
    n = suffix_dedup.LENGTH
    count = Counter(d[i:i + n] for d in data for i in range(100))
    assert found == {(doc, 10 + i) for doc, d in enumerate(data) for i in range(100) if count[d[i:i + n]] > 1} != set()
    assert sum(sorted_symbols) < 250  # all runs together have 600


@pytest.mark.parametrize("block_runs, broadcast", [(2, 0), (2_000, 2_000_000)])
def test_repeated_substrings_against_brute_force(spark, monkeypatch, block_runs, broadcast):
    monkeypatch.setattr(suffix_dedup, "BLOCK_RUNS", block_runs)
    monkeypatch.setattr(suffix_dedup, "BROADCAST_RANGES", broadcast)
    monkeypatch.setattr(suffix_dedup, "ARRAY_SYMBOLS", 3_000)
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(900)) for _ in range(2)]

    def piece():
        return rng.choice(base)[rng.randint(0, 300):rng.randint(400, 900)]
    texts = [None, "", "a" * 199, "a" * 200, "a" * 900, "é" * 150]
    texts += [piece() + "".join(rng.choice("ab") for _ in range(rng.randint(0, 250))) + piece() for _ in range(40)]
    n = suffix_dedup.LENGTH
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    want = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - n + 1):
            if count[d[i:i + n]] > 1:
                gone[i:i + n] = True
        want.append((len(d), int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = suffix_dedup.remove_repeated_substrings(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in got] == want
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_removed for r in got)


def test_merge_replay_equals_the_library_and_decodes(spark, odd):
    path = default_tokenizer(queries.RANKS)
    with open(path, encoding="ascii") as lines:
        ranks = byte_bpe.read_ranks(lines)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.WORD, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(ranks, byte_bpe.WORD)
    rng = random.Random(1)
    texts = ["".join(rng.choice("aaab bcdéß中文\n\t \x1c\x85!?1'st") for _ in range(50)) for _ in range(500)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]
    found = byte_bpe.encode(odd, path).withColumn("text", byte_bpe.decode(F.col("ids"), path)).collect()
    assert Counter((r.doc_id, bytes(r.text).decode()) for r in found) == Counter(texts_of(odd))


PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(v - 9 * (v > 9) for v in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))) % 10 == 0


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PERSONAL.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, m.end(), kind))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(out))


def test_personal_data_against_plain_patterns(spark, odd):
    # Invented addresses and numbers; the card number is the well-known test number.
    rng = random.Random(8)
    parts = ["a.b@c.de", "@", "x@y", ".com", "1.2.3.4", ".5", "999.1.1.1", "4111 1111 1111 1111", "-", "+1 (555) 010-9999",
             "é", " ", "_", "%", "12", "+"]
    texts = ["".join(rng.choice(parts) for _ in range(12)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    docs = docs.unionByName(odd.select("doc_id", "text"))
    found = personal_data.find_personal_data(docs).select("row.text", personal_data.span_list(F.col("base")).alias("spans"))
    for row in found.collect():
        assert row.spans == plain_spans(row.text or "")


def test_terms_that_give_a_value_away_are_masked(spark):
    # Made-up people: one name always stands next to one number, in differing sentences.
    rows = [(i, f"{a} call Brunhilde at +1 555 010 9999 {b} today") for i, (a, b) in enumerate(
        [("please", "early"), ("never", "late"), ("maybe", "again"), ("soon", "before lunch")])]
    rows += [(i, f"please call them early or late, report number {i} says") for i in range(10, 60)]
    got = dict(collected(personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert "Brunhilde" not in got[0] and got[0].startswith("please ")
    assert "+1 555" not in "".join(got.values())
    assert got[10] == rows[4][1]


def test_terms_far_from_a_value_give_it_away_too(spark):
    # Made-up letters: a short name in the greeting, and always the same number at the end.
    rows = [(i, f"Dear Wu, {prose(i, 60)} the {end} is +1 555 010 9999") for i, end in enumerate(
        ["office", "new number", "direct line", "desk by the window"])]
    rows += [(i, f"Dear all, {prose(i, 60)} the office is the new number") for i in range(10, 60)]
    got = dict(collected(personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert all(got[i].startswith("Dear [term], ") for i in range(4))
    assert got[10] == rows[4][1]


def test_quality_model_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = queries.quality_scores(spark, folder)
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(rows) > 20
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9


def test_factorisation_machine_pairs_by_definition():
    rng = np.random.default_rng(0)
    model = quality_model.FactorisationMachine(0.1, rng.normal(size=quality_model.N_FEATURES).astype("f4"),
                                               rng.normal(size=(quality_model.N_FEATURES, 3)).astype("f4"))
    slots = np.array([5, 900, quality_model.WORD_SLOTS + 3])
    value = np.array([1 / np.sqrt(3), 1 / np.sqrt(3), 1.0])
    raw = 0.1 + (model.weight[slots] * value).sum() + sum(
        model.factor[slots[i]] @ model.factor[slots[j]] * value[i] * value[j] for i in range(3) for j in range(i))
    assert model.score([slots])[0] == pytest.approx(1 / (1 + np.exp(-raw)), abs=1e-4)


@pytest.mark.parametrize("between", [" "])
def test_a_text_full_of_addresses(spark, between):
    """Made-up addresses, far more than in any ordinary text."""
    n = 30_000
    docs = spark.createDataFrame([(1, between.join(f"user{i}@mail.example" for i in range(n)))], "doc_id long, text string")
    row = personal_data.find_personal_data(docs).select(personal_data.count_kind(F.col("base"), "email").alias("n"),
                                                        F.element_at("base", -1)["stop"].alias("stop"), F.length("row.text").alias("size")).first()
    assert row.n == n and row.stop == row.size
    assert personal_data.mask_personal_data(docs).first().text == between.join(["[email]"] * n)


def test_fingerprints_follow_edits(spark, odd):
    texts = [prose(i, 150, 300) for i in range(200)]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    rows = lexicon_fingerprint.edit_report(docs).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        quarter = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert sum(r.near_edited > r.near_next for r in rows) > 180
    same = {r.text: set() for r in odd.collect()}
    for r in lexicon_fingerprint.fingerprints(odd).collect():
        same.setdefault(r.text, set()).add(r.fingerprint)
    assert all(len(v) <= 1 for v in same.values())


def test_every_word_of_a_long_text_counts_in_its_fingerprint(spark):
    word = [f"word{i}" for i in range(2_000)]
    texts = [" ".join(word), *[" ".join(word[:i] + word[i + 1:]) for i in range(0, 2_000, 50)]]
    every = F.array_repeat(F.lit(-1).cast("long"), lexicon_fingerprint.SLOTS // lexicon_fingerprint.WORD_BITS)
    prints = lexicon_fingerprint.with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "f", every)
    whole = prints.where(F.col("text") == texts[0]).select(F.col("f").alias("whole"))
    rows = prints.crossJoin(whole).select("f", lexicon_fingerprint.likeness(F.col("f"), F.col("whole")).alias("near")).collect()
    assert len({r.f for r in rows}) == len(texts)
    assert sorted(r.near for r in rows)[-2] < 1 and min(r.near for r in rows) > 0.85


@pytest.mark.parametrize("max_bits,block", [(1, 8192), (3, 8192), (4, 8192), (4, 4)])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, max_bits, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(2)
    prints = {0, 2**64 - 1}
    for _ in range(25):
        one = rng.getrandbits(64)
        for _ in range(12):
            prints.add(one)
            for _ in range(rng.randint(1, 4)):
                one ^= 1 << rng.randrange(64)
    prints = np.array(sorted(prints), np.uint64)
    signed = prints.view(np.int64).tolist()

    def groups(links):
        root = {x: x for x in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(y for y in signed if find(y) == find(x)) for x in signed}
    near = [(signed[i], signed[j]) for i in range(len(prints)) for j in range(i)
            if int(prints[i] ^ prints[j]).bit_count() <= max_bits]
    found = collected(simhash.links_between(spark.createDataFrame([(x,) for x in signed], "fp long"), max_bits))
    assert groups(found) == groups(near)


def test_search_keys_are_not_broadcast(spark):
    """A small table of fingerprints has thirty times as many keys, too many for one machine to hold."""
    fps = stored(spark.range(100).select(F.xxhash64("id").alias("fp")), "fingerprints")
    plan = simhash.links_between(fps)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("max_bits", [1, 2, 4, 6])
def test_keys_of_different_starts_never_meet(spark, max_bits):
    prints = spark.range(30_000).select(F.xxhash64("id").alias("fp"))
    keys = prints.select(F.explode(simhash._keys(F.col("fp"), max_bits)).alias("k")).select("k.*")
    assert keys.groupBy("key").agg(F.count_distinct("start").alias("n")).where("n > 1").count() == 0


def test_near_duplicates_keep_one(spark, odd):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd).collect()}
    assert {(8, 8), (9, 8), (0, 0), (1, 0), (2, 0), (3, 0)} <= groups
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None).count(8) == 1


def test_only_near_duplicates_are_dropped(spark):
    rows = [(1, prose(20, 80)), (2, prose(20, 80)), (2, prose(21, 80)), (2, prose(22, 80)), (None, prose(20, 80)),
            *[(None, prose(i, 80)) for i in (23, 24, 25, 25)]]
    kept = collected(simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")))
    assert Counter(kept) == Counter([rows[0], rows[2], rows[3], *rows[5:8]])


def test_quality_rules_count_as_defined(spark, odd):
    for r in quality_rules.measure(odd, ["text"]).collect():
        text = r.text or ""
        word = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(word[i:i + 3]) for i in range(len(word) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(word), sum(map(len, word)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_thresholds_follow_the_source(spark):
    rows = [(i, prose(i, 80) + (" #" * 30 if i < 150 else ""), "en", "symbols" if i < 150 else "plain") for i in range(400)]
    rows.append((999, prose(999, 80) + " #" * 60, "en", "plain"))
    got = {r.doc_id: r.kept for r in quality_rules.quality_report(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not got.pop(999) and all(got.values())


@pytest.mark.parametrize("size", [20, 99, 100])
def test_small_sources_keep_their_own_style(spark, size):
    rows = [(i, prose(i, 80) + (" #" * 30 if i < size else ""), "en", "symbols" if i < size else "plain") for i in range(1_500)]
    rows += [(-1, prose(999, 80) + " #" * 30, "en", "single")]
    got = {r.doc_id: r.kept for r in quality_rules.quality_report(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not got.pop(-1) and all(got.values())


def test_packed_pieces_hold_every_id_once(spark, odd):
    tokenizer = default_tokenizer(queries.BYTE_TOKENIZER)
    library = whole_text_tokenizer(tokenizer)
    pieces = packing.pack(odd.dropDuplicates(["doc_id"]), tokenizer, 0, size=64, most_open=3).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in texts_of(odd.dropDuplicates(["doc_id"])):
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        want = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in own) == want and own[0].doc_tokens == len(want) // 4
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        assert [p.offset for p in sequence] == np.cumsum([0, *[p.length for p in sequence[:-1]]]).tolist()
        total = sum(p.length for p in sequence)
        assert total <= 64 and total & (total - 1) == 0


def test_repeated_passages_go_and_short_phrases_stay(spark, odd):
    passage = ("The ferry left before dawn, and nobody on the pier had seen the captain since the storm. "
               "Two crates of oranges stood under the lamp, wet and unclaimed, until the harbour master came.")
    rows = [(3, f"A first text that begins on its own. {passage} It ends on its own."), (1, f"Opening words {passage}\nAll rights reserved."),
            (2, "All rights reserved."), (4, "Clean.")]
    got = {r[0]: r[1:] for r in collected(repeated_passages.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "cleaned.text", "cleaned.removed"))}
    assert [got[i][0] for i in (1, 2, 4)] == [rows[1][1], rows[2][1], rows[3][1]]
    (span,) = got[3][1]
    assert "captain" not in got[3][0] and "captain" in rows[0][1][span.start:span.stop]
    assert got[3][0] == rows[0][1][:span.start] + rows[0][1][span.stop:]
    assert repeated_passages.clean_documents(odd).columns == odd.columns


@pytest.mark.parametrize("sign,gap", [("w{} ", " "), ("{}", "")])
def test_passages_inside_running_text_go(spark, sign, gap):
    # Made-up text without punctuation: numbered words, or Han characters without spaces.
    def running(seed, n):
        numbers = random.Random(seed).choices(range(20_000), k=n)
        return "".join(sign.format(i if gap else chr(0x4E00 + i)) for i in numbers)
    passage = running(0, 50)
    rows = [(i, running(2 * i + 1, 40) + passage + running(2 * i + 2, 40)) for i in range(40)]
    for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        stretches = [r.row.text[x.start:x.stop] for x in r.cleaned.removed]
        assert len(stretches) == (r.row.doc_id > 0) and all(x in passage for x in stretches)


def test_rows_without_an_id_lose_passages_to_each_other(spark):
    passage = prose(0, 60, 9_999)
    rows = [(None, f"{prose(i, 40, 9_999)}\n{passage}\n") for i in range(1, 5)]
    kept = collected(repeated_passages.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sum(passage in text for _, text in kept) == 1


def test_pipeline_runs_over_the_odd_tables(spark, data_dir):
    import corpus_pipeline
    pieces = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert pieces.count() > 0
    assert zlib.crc32(bytes(pieces.first().ids)) == pieces.select(F.crc32("ids")).first()[0]
