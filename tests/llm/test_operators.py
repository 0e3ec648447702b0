"""The corpus operators on small invented rows: odd inputs, and results against plain Python."""

import datetime as dt
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

import corpus_pipeline
from voxlake.llm import (fixity, mixing, near_duplicates, packing, personal_data, quality_classifier,
                         quality_rules, search, text_arrays, url_lists)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, rules string, personal string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnop") for _ in range(RANDOM.randint(2, 8))) for _ in range(900)]


def prose(n, seed):
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(n))


def changed(text, places):
    words = text.split()
    for k in places:
        words[k] = f"new{k}"
    return " ".join(words)


SHARED = prose(70, 99)
#: Invented documents: copies, near copies, a shared passage, nulls, blanks, ties and a long text.
TEXTS = [
    None, "", " \n\t", "one", "two words", prose(200, 1), prose(200, 1), changed(prose(200, 1), [20]),
    changed(prose(200, 1), [20, 90]), prose(60, 2) + " " + SHARED + " " + prose(50, 3), SHARED + " " + prose(90, 4),
    prose(6000, 5), "same line here\n" * 40, "of%%% and### the$$$ " * 30, "é😀 ñandú über " * 30, prose(120, 6),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None, len(t or ""), "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(130, 8), "en", None, 1, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_tokens_equal_the_tokenizers_own(spark):
    from tokenizers import Tokenizer
    import pyarrow as pa
    own, whole = text_arrays.WordTokenizer(text_arrays.tokenizer_path()), Tokenizer.from_file(text_arrays.tokenizer_path())
    texts = ["", None, " a\x0bb\x0cc ", "It's I'LL. ΑΣ, x|y || | <|endoftext|> 3½ é!?", *TEXTS[5:]]
    ids, ends = own.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_quality_measures_equal_plain_python(docs, empty):
    rows = quality_rules.judge(docs).select("text", "rules.*").collect()
    assert len(rows) == docs.count() and quality_rules.judge(empty).count() == 0
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])
    kept = {r["text"] for r in rows if r["kept"]}
    assert "of%%% and### the$$$ " * 30 not in kept


def test_personal_data_spans_and_masking(spark, empty):
    # Addresses and numbers are made up for this test.
    texts = {
        1: "é😀 joe@mail.example.com_x@y.z at 10.1.2.3.4 and 1.2.3.256", 2: None, 3: "",
        4: "card 4111 1111 1111 1111, not 4111111111111112; +1 (436) 555-6159.", 5: "9" * 30_000, 6: "a" * 30_000,
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find(table).select(
        "doc_id", personal_data.span_list(F.col("personal.strict")).alias("spans")).collect()}
    assert found[1]["spans"] == "email:3:23,email:23:29,ip:33:41"
    assert [s.split(":")[0] for s in found[4]["spans"].split(",")] == ["card", "phone"]
    assert not any(found[k]["spans"] for k in (2, 3, 5, 6))
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert masked[1] == "é😀 <email><email> at <ip>.4 and 1.2.3.256"
    assert masked[4] == "card <card>, not 4111111111111112; <phone>."
    assert masked[2] is None and masked[5] == texts[5]
    assert personal_data.find(empty).count() == 0


def test_labelers_add_spans_that_the_strict_patterns_miss(spark):
    # Addresses and numbers are made up for this test.
    rows = [f"{prose(5, n)} mail joe{n}@example.org or call +49 30 555 0{n:03d} {prose(4, n)}" for n in range(80)]
    rows += [f"{prose(5, n)} invoice 2024 3005 {n:04d} {prose(4, n)}" for n in range(60)]
    rows += ["please mail ann (at) example (dot) org today", "or call 030 5550 1234 now", "see invoice 7700 1200 3400 first"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    added = {r.doc_id: r.added for r in personal_data.find(table).select("doc_id", personal_data.span_list(
        F.col("personal.added")).alias("added")).filter("added != ''").collect()}
    assert added == {140: "email:12:38", 141: "phone:8:21"}


def test_votes_of_reliable_labelers_win():
    counts = [
        {"kind": 0, "form": 1, "known": 1, "context": 1, "n": 80}, {"kind": 0, "form": 1, "known": 1, "context": 0, "n": 10},
        {"kind": 0, "form": 0, "known": 0, "context": 0, "n": 60}, {"kind": 0, "form": 0, "known": 1, "context": 1, "n": 5},
    ]
    sure = personal_data.reliabilities(counts)
    assert sure[0] > 0.95 and sure[2] < 0.05


def test_duplicate_classes_equal_brute_force(docs, empty):
    assert near_duplicates.duplicate_classes(empty).count() == 0
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = (r["text"] or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
    found = near_duplicates.duplicate_classes(docs).collect()
    assert Counter((r["doc_id"], r["links"]) for r in found) == Counter((r["doc_id"], links[i]) for i, r in enumerate(rows))
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert [classes[k] for k in (5, 6, 7, 8)] == [5] * 4 and classes[15] == 15 and classes[None] is None


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    base = prose(150, 30)
    texts = [changed(base, [k]) for k in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK", 13)
    found = near_duplicates.duplicate_classes(table).collect()
    assert {(r["class_id"], r["links"]) for r in found} == {(0, 59)}


def test_packing_keeps_every_token(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(text_arrays.tokenizer_path())
    assert packing.placed_pieces(packing.pack(empty)).count() == 0
    rows = packing.placed_pieces(packing.pack(docs, capacity=512)).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        texts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in docs.filter("doc_id != 5").collect():
        joined = [i for _, part in sorted(texts[doc["doc_id"]]) for i in part]
        assert joined == tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [packing.SEPARATOR]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512


def test_patterns_cover_a_histogram_with_little_room_left():
    own, histogram = random.Random(1), Counter()
    for _ in range(3000):  # sequences that can be filled without any room left
        room = 64
        while room:
            size = min(room, own.randint(3, 40))
            histogram[size] += 1
            room -= size
    chosen = packing.patterns(histogram, 64)
    used = Counter()
    for pattern, times in chosen:
        assert sum(size * n for size, n in pattern.items()) <= 64
        for size, n in pattern.items():
            used[size] += n * times
    assert used == histogram
    assert sum(times for _, times in chosen) <= 3000 * 1.005 + len(histogram) / 4


def test_search_with_repeated_ids(spark):
    rows = [(1, "red fox"), (1, "red fox"), (2, "red fox"), (3, "red hen"), (4, "red"), (4, "a red fox"), (None, "red fox"), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = search.search(table, table, 3).collect()
    once = search.search(table, spark.createDataFrame(rows[1:2], table.schema), 3).collect()
    assert [r for r in found if r.query_id == 1] == once
    assert [r.doc_id for r in once] == [2, 4, 3]
    assert len({(r.query_id, r.doc_id) for r in found}) == len(found)


def test_search_equals_scoring_every_document(spark, docs, empty, monkeypatch):
    assert search.search(empty, docs).count() == 0 and search.search(docs, empty).count() == 0
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "SHARD", 50)
    texts = [prose(20 + k % 60, 1000 + k) for k in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = [Counter(t.split()) for t in texts]
    df, mean = Counter(w for c in counts for w in c), sum(len(t.split()) for t in texts) / len(texts)
    got = defaultdict(dict)
    for r in search.search(table, table.filter("doc_id % 50 = 0"), 7).collect():
        got[r["query_id"]][r["rank"]] = r["score"]
    for q in (0, 50, 100):
        scores = sorted((sum(
            n * np.log(1 + (150 - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
            for w, n in counts[q].items() if w in c) for k, c in enumerate(counts) if k != q), reverse=True)
        assert [got[q][k + 1] for k in range(7)] == pytest.approx(scores[:7], rel=1e-4)


def test_search_sends_no_copy_of_the_queries_to_every_shard(spark, monkeypatch):
    texts = [prose(20 + k % 60, 1000 + k % 90) for k in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = search.search(table, table.filter("doc_id % 10 = 0"), 7).collect()
    monkeypatch.setattr(search, "SHARD", 5)
    monkeypatch.setattr(search, "TASKS", 1)
    found = search.search(table, table.filter("doc_id % 10 = 0"), 7)
    assert "explode" not in found._jdf.queryExecution().toString()
    assert sorted(found.collect()) == sorted(whole) and len(whole) == 105


def test_search_takes_little_memory_for_an_index():
    own, n, docs = np.random.default_rng(3), 400_000, 2000
    parts = [(np.sort(own.integers(0, docs // 4, n // 4)).astype(np.int32) + k * docs // 4, own.integers(0, n // 3, n // 4),
              own.random(n // 4, np.float32)) for k in range(4)]
    tracemalloc.start()
    index = search.BlockIndex(list(range(docs)), parts)
    held, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(index.owner) == n and held < 32 * n and most < 52 * n


def test_search_reads_stored_queries_a_little_at_a_time(tmp_path):
    own, size = np.random.default_rng(4), 300
    for k in range(8):
        ends = pa.array(np.arange(0, 2001 * size, size, np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(own.random(2000 * size).view(t))) for t in (np.int64, np.float64)]
        parquet.write_table(pa.table([pa.array(range(k * 2000, k * 2000 + 2000)), *lists], ["query_id", "terms", "weights"]),
                            tmp_path / f"{k}.parquet")
    before, most, found = pa.total_allocated_bytes(), 0, []
    for query, terms, weights in search._stored_queries(str(tmp_path)):
        assert len(terms) == len(weights) == size
        found.append(query)
        most = max(most, pa.total_allocated_bytes() - before)
    assert found == list(range(16_000)) and most < 24 << 20


def test_search_cuts_shards_by_words_too(spark, monkeypatch):
    texts = [prose(20 + k % 60, 1000 + k % 90) for k in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    queries = table.filter("doc_id % 10 = 0")
    whole = search.search(table, queries, 7)
    monkeypatch.setattr(search, "SHARD_WORDS", 500)
    found = search.search(table, queries, 7)
    shards = [int(re.search(r"pmod\(xxhash64\(doc_id#\d+L?, 42\), (\d+)\)", x._jdf.queryExecution().toString())[1]) for x in (whole, found)]
    assert shards == [1, -(-sum(len(t.split()) for t in texts) // 500)]
    assert sorted(found.collect()) == sorted(whole.collect())


def test_classifier_tells_held_out_junk(spark, empty):
    good = [(k, prose(80, k), 1) for k in range(120)]
    bad = [(k + 200, " ".join(w + "%%%" for w in prose(80, k + 500).split()), 0) for k in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, good int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "x")], "doc_id long, text string")
    scored = quality_classifier.score(table.select("doc_id", "text").union(odd), table.filter("doc_id % 3 != 1"))
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    held = [(k, y) for k, _, y in good + bad if k % 3 == 1]
    assert np.mean([(scores[k] >= 0.5) == (y == 1) for k, y in held]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 183
    assert quality_classifier.score(empty, table).count() == 0
    assert {r["score"] for r in quality_classifier.score(odd, table.limit(0)).collect()} == {0.5}


def test_mixture_meets_its_targets(spark, empty):
    kinds = {"a": WORDS[:300], "b": WORDS[300:600]}
    rows = [(k, " ".join(random.Random(k).choices(kinds["a" if k % 4 else "b"], k=60)), "a" if k % 4 else "b") for k in range(200)]
    table = spark.createDataFrame([*rows, (500, None, None), (501, "", "a")], "doc_id long, text string, domain string")
    mixture, rates = mixing.fit_mixture(table, table, {"a": 1.0, "b": 1.0})
    totals = Counter()
    for r in rates.collect():
        assert r["rate"] >= 0 and sum(r["domains"].values()) == pytest.approx(1)
        for domain, chance in r["domains"].items():
            totals[domain] += chance * r["tokens"] * r["rate"]
    assert totals["a"] == pytest.approx(totals["b"], rel=0.01)
    repeated = Counter(r["doc_id"] for r in mixing.repeat_documents(table, mixture).collect())
    assert sum(repeated[k] for k in range(0, 200, 4)) > 75
    assert mixing.fit_mixture(empty, table, {"a": 1.0, "b": 1.0})[1].count() == 0


def test_scarce_domains_meet_their_targets(spark):
    members = spark.createDataFrame([(997, [1.0, 0.0]), (3, [0.0, 1.0])], "tokens long, domains array<double>").coalesce(1)
    wanted = np.array([997.0, 997.0])
    steps, gap = mixing.fit(members, wanted, 1.0, 0.0)
    rates, _ = mixing._rates(np.eye(2), steps, 0.0)
    assert rates * [997, 3] == pytest.approx(wanted, rel=mixing.TOLERANCE) and gap <= mixing.TOLERANCE


def test_ip_hosts_have_no_parent_domains(spark):
    urls = {"http://10.1.2.3:80/a/b": ["10.1.2.3", "10.1.2.3/a"], "http://[2001:DB8::1]:8080/": ["[2001:db8::1]"],
            "http://u:p@[::ffff:1.2.3.4]/x": ["[::ffff:1.2.3.4]", "[::ffff:1.2.3.4]/x"],
            "http://1.2.3.example.org": ["example.org", "3.example.org", "2.3.example.org", "1.2.3.example.org"]}
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_lists.addresses(F.col("url"), 1).alias("a"))
    assert {r.url: r.a for r in found.collect()} == urls


def test_url_lists_apply_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    entries = spark.createDataFrame([
        ("bad.example", day(10), "block"), ("bad.example", day(20), "none"), ("bad.example", day(30), "block"),
        ("ok.bad.example", day(5), "allow"), ("site.example/a/b", day(0), "block"), (None, day(0), "block"),
        ("tie.example", day(1), "allow"), ("tie.example", day(1), "block"), ("late.example", None, "block"),
    ], "address string, listed_at timestamp, action string")
    captures = spark.createDataFrame([
        (1, "http://www.bad.example/x", day(9), "u"), (2, "http://www.bad.example/x", day(10), "u"),
        (3, "https://BAD.example:80/", day(20), "u"), (4, "http://bad.example", day(40), "u"),
        (5, "http://ok.bad.example/", day(12), "u"), (6, "http://site.example/a/b/c?d", day(1), "u"),
        (7, "http://site.example/a/bb", day(1), "u"), (8, None, day(1), "u"), (9, "http://bad.example", None, "u"),
        (10, "http://tie.example", day(1), "u"), (4, "http://bad.example", day(40), "u"), (11, "no url", day(1), "u"),
    ], "id long, url string, fetched_at timestamp, address string")
    found = [(r["id"], r["listed"] and r["listed"]["action"]) for r in url_lists.judge(captures, entries).collect()]
    assert sorted(found, key=str) == sorted([
        (1, None), (2, "block"), (3, None), (4, "block"), (4, "block"), (5, "allow"), (6, "block"), (7, None), (8, None),
        (9, None), (10, "block"), (11, None)], key=str)
    assert url_lists.judge(captures, entries.limit(0)).filter("listed is not null").count() == 0


def test_listed_paths_keep_their_case_and_can_be_deep(spark):
    day, deep = dt.datetime(2025, 1, 1), "/".join("abcdefghijkl")
    entries = spark.createDataFrame([(f"Deep.example/{deep}", day, "block"), ("Case.example/Docs/", day, "block")],
                                    "address string, listed_at timestamp, action string")
    urls = [f"http://deep.example/{deep}/m", f"http://deep.example/{deep[:-2]}", "http://case.example/Docs/x",
            "http://case.example/docs/x"]
    captures = spark.createDataFrame([(u, day) for u in urls], "url string, fetched_at timestamp")
    found = {r["url"] for r in url_lists.judge(captures, entries).filter("listed is not null").collect()}
    assert found == {urls[0], urls[2]}


def test_audit_names_exactly_the_damaged_records(spark):
    rows = [(a, k * 70_000, f"record {a} {k}") for a in ("w1", "w2", "w3") for k in range(900)]
    other = [r for r in rows if r != rows[7]]
    other[50] = (*other[50][:2], None)
    other.append(("w2", 123, "more"))
    schema = "archive string, offset long, content string"
    one, two = spark.createDataFrame([*rows, rows[3]], schema), spark.createDataFrame(other, schema)
    found = {tuple(r) for r in fixity.audit(one, two).collect()}
    assert found == {("w1", rows[7][1], "missing"), ("w1", other[50][1], "changed"), ("w2", 123, "extra")}
    assert fixity.audit(one, one).count() == 0 and fixity.audit(one.limit(0), one.limit(0)).count() == 0


def test_audit_tells_records_at_one_offset_apart(spark):
    schema = "archive string, offset long, content string"
    one = spark.createDataFrame([("w", 5, "a"), ("w", 5, "b"), ("w", 6, "c"), ("w", 6, "d"), ("w", 9, "e"), ("w", 9, "f")], schema)
    two = spark.createDataFrame([("w", 5, "b"), ("w", 5, "a"), ("w", 6, "c"), ("w", 6, "x"), ("w", 9, "e")], schema)
    assert {tuple(r) for r in fixity.audit(one, two).collect()} == {("w", 6, "changed"), ("w", 9, "missing")}
    assert {tuple(r) for r in fixity.audit(two, one).collect()} == {("w", 6, "changed"), ("w", 9, "extra")}


def test_other_columns_of_kept_documents_can_have_any_name(spark):
    names = ["_content", "content", "label", "class_id", "row", "a.b"]
    rows = [(k, text, *[f"{n} {k}" for n in names]) for k, text in ((1, prose(90, 1)), (1, prose(90, 2)), (2, prose(90, 1)), (3, prose(90, 3)))]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = near_duplicates.one_of_each(table)
    assert kept.columns == table.columns and sorted(map(tuple, kept.collect())) == sorted([rows[0], rows[1], rows[3]])


def test_different_texts_under_one_id_are_all_kept(spark):
    one, two, three = prose(200, 80), prose(200, 81), prose(200, 82)
    rows = [(1, one), (1, two), (1, one), (1, changed(one, [20])), (2, three), (3, changed(three, [20])), (3, prose(200, 83)),
            (None, three), (None, prose(200, 84)), (None, prose(200, 84)), (4, ""), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r["doc_id"], r["text"]) for r in near_duplicates.one_of_each(table).collect())
    near = [kept.pop((1, text), 0) for text in (one, changed(one, [20]))]
    assert sum(near) == 1 and sum(kept.pop((4, text), 0) for text in ("", None)) == 1
    assert kept == {(1, two): 1, (2, three): 1, (3, prose(200, 83)): 1, (None, prose(200, 84)): 2}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_pipeline_stages_keep_clean_documents(spark, data_dir, data):
    root = f"{data_dir}/{data}"
    table = spark.read.parquet(f"{root}/documents.parquet")
    good = quality_rules.judge(table).select("doc_id", "rules.kept").collect()
    packed = corpus_pipeline.run(spark, root)
    classes = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert classes <= {r["doc_id"] for r in good if r["kept"]} and len(classes) > 0.8 * sum(r["kept"] for r in good)
