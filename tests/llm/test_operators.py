"""Each text operator on small rows: odd input, and brute force or a round trip."""

import re
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, exact, lines, passages, private, quality, simhash, toxicity, urls

SCHEMA = "doc_id long, text string, lang string, size string, word string, marked string"
WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ochre pearl quartz river".split()


def prose(seed: int, n: int = 40) -> str:
    """Made-up sentences of ten words."""
    picked = np.random.default_rng(seed).choice([f"{a}{b}" for a in WORDS for b in WORDS], n)
    return " ".join(w + "." * (i % 10 == 9) for i, w in enumerate(picked))


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, None, "x", "y", "z") for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
    return spark.createDataFrame(rows, SCHEMA)


ODD = {1: None, 2: "", 3: " \n ", 4: prose(1), 5: prose(1), 6: prose(1).upper(), 7: "é 🙂\n" * 3, 8: prose(2, 30_000)}


def test_exact_groups_follow_normalised_text(spark):
    both = prose(3, 2000)
    texts = ODD | {20: both + "a", 21: both + "b", 22: both + "A"}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(docs(spark, texts)).collect()}
    low = {i: (t or "").lower() for i, t in texts.items()}
    for i, text in low.items():
        same = [j for j in low if low[j] == text]
        assert found[i] == (max(same), len(same), i == max(same))
    assert exact.exact_duplicates(docs(spark, [])).count() == 0


def test_simhash_groups_match_brute_force(spark):
    texts = ODD | {30 + i: prose(5, 300).replace(" ", f" edit{i} ", i) for i in range(12)} | {60 + i: prose(60 + i) for i in range(20)}
    rows = simhash.near_duplicates(docs(spark, texts)).collect()
    codes = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            group[i] = min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert codes[1] == codes[2] == codes[3] == 0
    kept = simhash.one_of_each_group(docs(spark, texts))
    assert kept.columns == docs(spark, {}).columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_byte_sets_cover_every_choice():
    from itertools import combinations
    assert all(any(set(s) <= set(c) for s in simhash.byte_sets(3)) for c in combinations(range(8), 5))


def test_similar_lines_match_brute_force(spark):
    base = prose(7, 20).split()
    variants = ["\n".join(" ".join([*base[:i], "new", *base[i + k :]]) for k in (1, 2, 3)) for i in range(0, 15, 3)]
    texts = ODD | {i + 40: t for i, t in enumerate(variants)} | {50: " ".join(base), 51: "one two\n\none two"}
    found = {r.doc_id: r for r in lines.without_similar_lines(docs(spark, texts)).collect()}
    seen = []
    for i in sorted(texts):
        gone = []
        for n, line in enumerate((texts[i] or "").split("\n")):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in line)))
            if words and any(len(words & w) >= 0.8 * len(words | w) - 1e-9 for w in seen):
                gone.append(n)
            if words:
                seen.append(words)
        assert found[i].removed_lines == gone
        kept = None if texts[i] is None else "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)
        assert found[i].text == kept


def test_rows_that_come_twice_keep_their_lines(spark):
    texts = {1: prose(21, 30), 2: prose(22, 30), 3: prose(21, 30) + " more"}
    twice = docs(spark, texts).union(docs(spark, texts))
    found = lines.without_similar_lines(twice).select("doc_id", "removed_lines").collect()
    assert sorted(map(tuple, found)) == [(1, []), (1, []), (2, []), (2, []), (3, [0]), (3, [0])]


def test_words_that_agree_in_part_of_their_hash_are_told_apart(spark):
    names = [f"id{i:07d}" for i in range(1 << 20)]
    hashes = lines.word_hashes(np.frombuffer(" ".join(names).encode(), np.uint8), np.arange(len(names)) * 10)
    low = hashes & np.uint64((1 << 34) - 1)
    order = np.argsort(low)
    pairs = [(names[order[i]], names[order[i + 1]]) for i in np.flatnonzero(np.diff(low[order]) == 0)]
    assert pairs
    a, b = pairs[0]
    texts = {2 * i + k: pair[k] for i, pair in enumerate(pairs) for k in (0, 1)} | {9000: f"{a} {b} {a}", 9001: f"{b} {a} {b}", 9002: f"{a} x y"}
    found = {r.doc_id: r.removed_lines for r in lines.without_similar_lines(docs(spark, texts)).collect()}
    assert [i for i, gone in found.items() if gone] == [9001]


def test_repeated_passages_go_from_later_documents(spark):
    shared = prose(11, 60)
    texts = {1: f"{prose(12)} {shared} {prose(13)}", 2: f"{prose(14)} {shared} {prose(15)}", 3: prose(16), 4: None, 5: ""}
    found = {r.doc_id: r for r in passages.without_repeated_passages(docs(spark, texts)).collect()}
    assert {i: found[i].text for i in (1, 3, 4, 5)} == {i: texts[i] for i in (1, 3, 4, 5)}
    assert found[2].text == f"{prose(14)} {prose(15)}" and found[2].removed_sentences == 6


def test_repeated_passages_go_to_their_last_short_sentence(spark):
    words = prose(17, 18).replace(".", "").split()
    shared = " ".join(" ".join(words[a:b]) + "." for a, b in ((0, 10), (10, 15), (15, 18)))
    texts = {1: f"{prose(12)} {shared} {prose(13)}", 2: f"{prose(14)} {shared} {prose(15)}", 3: shared}
    found = {r.doc_id: r for r in passages.without_repeated_passages(docs(spark, texts)).collect()}
    assert found[1].text == texts[1] and found[2].text == f"{prose(14)} {prose(15)}" and found[3].text == ""
    assert found[2].removed_sentences == found[3].removed_sentences == 3


def test_repeated_text_without_stops_goes(spark):
    plain = lambda seed, n: prose(seed, n).replace(".", "")
    shared, same = plain(18, 400), "again " * 120
    texts = {1: shared, 2: shared, 3: f"{plain(19, 70)} {shared} {plain(20, 70)}", 4: plain(27, 50), 5: plain(27, 50), 6: same, 7: same,
             8: plain(28, 49), 9: plain(28, 49)}
    found = {r.doc_id: r.text for r in passages.without_repeated_passages(docs(spark, texts)).collect()}
    assert found[1] == texts[1] and found[4] == texts[4] and found[2] == found[5] == found[7] == ""
    left = found[3].split()
    assert left[:60] == texts[3].split()[:60] and left[-60:] == texts[3].split()[-60:] and len(left) < 240
    assert found[8] == found[9] == texts[8]  # a single sentence of usual length is no passage


def test_benchmark_items_are_found_with_small_edits(spark):
    item = prose(21, 40)
    edited = " ".join(["other", *item.split()[1:]])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(22, 25))], "item_id long, text string")
    texts = {1: f"{prose(23)} {item} {prose(24)}", 2: f"{prose(25)} {edited}", 3: prose(26, 400), 4: None, 5: item.upper()}
    rows = decontamination.benchmark_matches(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in rows if r.doc_id != 2} == {(1, 1, 40), (5, 1, 0)}
    assert any(r.doc_id == 2 and r.similarity < 1 for r in rows)
    left = decontamination.without_benchmark(docs(spark, texts), benchmark)
    assert {r.doc_id for r in left.collect()} == {3, 4}
    assert decontamination.benchmark_matches(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_in_short_documents_only(spark):
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "in the end")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs(spark, {1: "The weather in Paris is fine in the end", 2: "paris!", 3: "Rome"}), benchmark)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(2, 1)]


def test_columns_named_like_results_and_long_text_types_do_no_harm(spark):
    texts = {1: "one two three four five\nsix", 2: "one two three four five"}
    documents = docs(spark, texts).withColumnsRenamed({"lang": "removed_lines", "size": "_runs", "word": "removed_sentences"})
    assert {r.doc_id: r.removed_lines for r in lines.without_similar_lines(documents).collect()} == {1: [], 2: [0]}
    assert passages.without_repeated_passages(documents).where("removed_sentences = 0").count() == 2
    expected = sorted(tuple(r) for r in simhash.near_duplicates(documents).collect())
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    try:
        assert sorted(tuple(r) for r in simhash.near_duplicates(documents).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.useLargeVarTypes")


def test_long_runs_of_zeros_are_no_number_too_long():
    assert private.pattern_spans(f"from {'0' * 5000}1.2.3.4") == [(1, 5, 5012)]


def test_benchmark_item_without_its_last_word_is_found(spark):
    item = prose(30, 40)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = {1: item.rsplit(" ", 1)[0], 2: " ".join(item.split()[:30])}
    rows = decontamination.benchmark_matches(docs(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.first_word, round(r.similarity, 6)) for r in rows] == [(1, 0, round(35 / 36, 6))]


def test_similarity_does_not_depend_on_blocks_of_items(spark, monkeypatch):
    words = prose(31, 54).split()
    item = " ".join(words)
    others = [(i, " ".join([*words[:44], *prose(32 + i, 10).split()])) for i in (2, 3, 4)]
    # What the document has instead of the item's last words is shared by other items.
    ending = prose(40, 9)
    others += [(i, f"{ending} {prose(32 + i, 20)}") for i in (5, 6, 7)]
    benchmark = spark.createDataFrame([(1, item), *others], "item_id long, text string")
    texts = {1: " ".join([*words[:49], ending]), 2: item}
    find = lambda: sorted(tuple(r) for r in decontamination.benchmark_matches(docs(spark, texts), benchmark, similarity=0.5).collect())
    whole = find()
    assert {(1, 1), (2, 1)} <= {r[:2] for r in whole}
    monkeypatch.setattr(decontamination, "BLOCK", 1)
    assert find() == whole


def test_similar_windows_lie_within_the_radius():
    rng = np.random.default_rng(8)
    bits = lambda s: decontamination._fingerprint(np.unpackbits(s.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64), len(s))
    far = 0
    for _ in range(2000):
        a, b = (rng.integers(0, 1 << 64, n, np.uint64) for n in (50, 5))
        far += np.bitwise_count(bits(a) ^ bits(np.append(a[5:], b))).sum() > decontamination.RADIUS  # similarity 45 / 55
    assert far == 0


def test_toxic_words_are_learnt_from_positive_and_unlabelled_text(spark):
    # Made-up insults stand for toxic text.
    toxic = {i: prose(i) + " " + ["grumblewort", "snidefoot"][i % 2] for i in range(0, 600, 5)}
    documents = docs(spark, {i: toxic.get(i, prose(i)) for i in range(600)} | {900: None, 901: ""})
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(600)] + [(901, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels, F.col("doc_id") < 400)
    found = {r.doc_id: r.predicted for r in toxicity.score(documents, model).collect()}
    assert len(found) == 602 and found[900] == found[901] == 0
    assert np.mean([found[i] == (i in toxic) for i in range(400, 600)]) > 0.97
    assert toxicity.without_toxic(documents, model).columns == documents.columns
    assert toxicity.train(documents, labels.limit(0)).bias < 0


def test_network_tells_junk_from_prose(monkeypatch):
    junk = [("ab%% " * 60).encode(), b"again " * 50, b"LOUD!! " * 40]
    texts = [np.frombuffer(prose(i).encode() if i % 2 else junk[i % 3] + prose(i, 5).encode(), np.uint8) for i in range(240)]
    good = np.arange(240) % 2.0
    net = quality.fit(texts[:160], good[:160])
    best = np.array([quality.strongest(net, t)[0] for t in texts[160:]])
    assert np.mean((quality.probability(net, best) >= 0.5) == good[160:]) > 0.95
    long = np.frombuffer(prose(1, 30_000).encode(), np.uint8)
    usual = quality.strongest(net, long)[0]
    monkeypatch.setattr(quality, "CHUNK", 1000)  # the result doesn't depend on where chunks end
    assert np.array_equal(quality.strongest(net, long)[0], usual)
    assert 0 <= quality.probability(net, quality.strongest(net, long[:0])[0]) <= 1


def test_private_spans_keep_patterns_and_add_repeats(spark):
    # Made-up contact data.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881"]
    texts = {i: f"{prose(i, 5)} {cards[i % 3]} x me{i}@mail.example.com or +1 (555) 555-01{i:02d} from 10.0.0.{i}" for i in range(60)}
    # The field learns what isn't personal from tokens that only look like it.
    texts |= {100 + i: f"{999 - i}.1.1.{i} v{i}.0 41111111111111{i:02d}3 x @x{i}.y then a{i}@b" for i in range(0, 60) if not private.luhn(f"41111111111111{i:02d}3")}
    texts |= {70: f"a {cards[0]} {cards[1]} b", 71: None, 72: "", 73: "999.1.1.1 x 41111111111111112 x @x.y then a@b"}
    found = {r.doc_id: r for r in private.personal_data(docs(spark, texts)).collect()}
    for i in range(60):
        assert [s.kind for s in found[i].matches] == ["email", "ip", "card", "phone"]
        assert set(found[i].matches) <= set(found[i].spans)
    assert not found[70].matches and {texts[70][s.start : s.until] for s in found[70].spans} == set(cards[:2])
    assert not any(found[i].spans for i in (71, 72, 73))


@pytest.mark.parametrize("text", ["a@b.c_x@d.ef@g.hi", "x@y x@y.z..@q.r", "@" * 9, "a.b-c@d-e.f.g. h@i"])
def test_addresses_match_the_plain_pattern(text):
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    assert private.pattern_spans(text) == [(0, *m.span()) for m in plain]


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda d: datetime(2024, 1, d)
    changes = spark.createDataFrame([
        ("ads", "Example.com", day(5), True), ("ads", "example.com", day(10), False), ("ads", "example.com", day(20), True),
        ("spam", "a.example.com/shop/", day(1), True), ("spam", None, day(1), True)],
        "list_name string, pattern string, changed_at timestamp, listed boolean")
    url = "https://a.example.com/shop/x?y"
    rows = [(1, url, day(4)), (2, url, day(5)), (3, url, day(10)), (4, url, day(25)), (5, "http://notexample.com/", day(25)),
            (6, None, day(25)), (7, url, None), (1, url, day(4))]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    found = sorted((r.page_id, r.blocked, r.lists) for r in urls.filter_captures(captures, changes).collect())
    assert found == [(1, True, ["spam"]), (1, True, ["spam"]), (2, True, ["ads", "spam"]), (3, True, ["spam"]),
                     (4, True, ["ads", "spam"]), (5, False, []), (6, False, []), (7, False, [])]


@pytest.mark.parametrize("nearest", [3, 128])
def test_partners_do_not_depend_on_where_batches_end(nearest, monkeypatch):
    monkeypatch.setattr(lines, "NEAREST", nearest)
    rng = np.random.default_rng(5)
    n = 500
    word, size = np.sort(rng.integers(0, 12, n)), rng.integers(3, 30, n)
    order = np.lexsort((size, word))
    rows = pa.RecordBatch.from_pydict({
        "word": word[order].astype(np.int32), "size": size[order].astype(np.int32), "place": rng.integers(0, 2, n).astype(np.int32),
        "counts": rng.integers(0, 2, n), "sketch": rng.integers(0, 3, n), "doc_id": np.arange(n), "line": np.zeros(n, np.int32)})
    found = lambda step: [r for b in lines._with_partners((rows.slice(i, step) for i in range(0, n, step)), 0.8) for r in b.to_pylist()]
    assert 0 < len(found(n)) < n and any(r["b"] for r in found(n))
    assert found(1) == found(7) == found(64) == found(n)
    # Every posting with a possible partner before it has one, or is looked at again.
    every = rows.to_pylist()
    suits = lambda a, b: lines._may_match({k: np.array(v) for k, v in a.items()}, {k: np.array(v) for k, v in b.items()}, 0.8, lines._Arrays)
    kept = {r["doc_id"]: r for r in found(n)}
    for a in every:
        before = [((a["sketch"] ^ b["sketch"]).bit_count(), b["doc_id"]) for b in every if b["word"] == a["word"] and b["doc_id"] < a["doc_id"] and suits(a, b)]
        if before:
            assert kept[a["doc_id"]]["more"] or kept[a["doc_id"]]["b"]["doc_id"] == min(before)[1]


@pytest.mark.parametrize("similarity", [0.4, 0.55, 0.8, 0.9])
def test_similar_sets_are_posted_under_a_common_key(similarity):
    rng = np.random.default_rng(8)
    batch = lambda sets: pa.RecordBatch.from_pydict({"words": pa.array([sorted(s) for s in sets], pa.list_(pa.int32()))})
    similar = 0
    for _ in range(3000):
        a = set(rng.choice(60, rng.integers(1, 30), replace=False).tolist())
        b = a ^ set(rng.choice(60, rng.integers(0, 1 + len(a) // 2), replace=False).tolist())
        if b and len(a & b) >= similarity * len(a | b) - 1e-9:
            similar += 1
            row, _, key = lines._keys(batch([a, b]), similarity)
            assert set(key[row == 0]) & set(key[row == 1])
    assert similar > 500


def test_lines_that_share_single_words_are_not_compared(spark, monkeypatch):
    """Lines of a small vocabulary share their rare words with many others of their size."""
    compared = []
    partners = lines._with_similar
    monkeypatch.setattr(lines, "_with_similar", lambda left, *rest: compared.append(left.count()) or partners(left, *rest))
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{i}" for i in rng.choice(400, 30, replace=False)) for _ in range(6000)]
    assert lines.similar_lines(docs(spark, texts)).count() == 0
    assert compared[0] < len(texts) / 10


def test_sizes_of_parts_differ_no_more_than_the_sets(spark):
    rng = np.random.default_rng(6)
    a, b = rng.integers(0, 1 << 62, 50), rng.integers(0, 1 << 62, 50)
    numbers = lambda x: np.array([[v >> 4 * i & 15 for i in range(16)] for v in x.tolist()])
    apart = np.abs(numbers(a) - numbers(b))
    expected = np.minimum(apart, 16 - apart).sum(1)
    assert np.array_equal(lines._Arrays.apart(a, b), expected)
    rows = spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b)], "a long, b long")
    assert sorted(r[0] for r in rows.select(lines._Columns.apart(F.col("a"), F.col("b"))).collect()) == sorted(expected)


def test_parities_tell_sets_apart_before_their_words_are_compared():
    rng = np.random.default_rng(10)
    sets = [rng.integers(0, 1 << 32, n, np.uint32) for n in (1, 30, 40, 50)]
    sets += [np.append(sets[3][:45], rng.integers(0, 1 << 32, 5, np.uint32))]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(5), "words": [s.tobytes() for s in sets]})
    (found,) = lines._with_parities([batch.slice(1)])
    assert [np.array(r["words"], np.int32).view(np.uint32).tolist() for r in found.to_pylist()] == [s.tolist() for s in sets[1:]]
    wide = [sum((r[f"wide{i}"] % 2**64) << 64 * i for i in range(lines.WIDE)) for r in found.to_pylist()]
    apart = lambda i, j: (wide[i - 1] ^ wide[j - 1]).bit_count()
    assert 0 < apart(3, 4) <= 10 and all(40 < apart(i, j) <= len(sets[i]) + len(sets[j]) for i, j in ((1, 2), (1, 3), (2, 3)))
    assert [b.num_rows for b in lines._with_parities([batch.slice(0, 0)])] == [0]


def test_line_filters_agree_on_arrays_and_columns(spark):
    rng = np.random.default_rng(7)
    a, b = rng.integers(-(2**63), 2**63 - 1, (2, 500))
    rows = spark.createDataFrame([(i, int(x), int(y)) for i, (x, y) in enumerate(zip(a, b))], "i int, a long, b long")
    found = rows.select("i", lines._Columns.differing(F.col("a"), F.col("b")), lines._Columns.apart(F.col("a"), F.col("b"))).orderBy("i").collect()
    assert [tuple(row)[1:] for row in found] == list(zip(lines._Arrays.differing(a, b).tolist(), lines._Arrays.apart(a, b).tolist()))
    assert [row[1] for row in found] == [((int(x) ^ int(y)) % 2**64).bit_count() for x, y in zip(a, b)]
