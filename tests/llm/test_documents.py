"""Operators on single documents and on groups of them, against plain Python statements of their results."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gurney.llm import decontaminate, jaccard, maxent, pii, quality, repeats

from tests.llm.conftest import sentence

SPACE = r"[^\x20\x09-\x0D]+"


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def same(frame, expected):
    assert Counter(map(tuple, frame.collect())) == Counter(expected)


def test_quality_counts(docs, rows, nothing):
    expected = []
    for i, text, *_ in rows:
        words = re.findall(SPACE, text or "")
        grams = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if grams[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed))
    judged = quality.judge(docs)
    same(judged.select("document.doc_id", *quality.COUNTS, "base_failed"), expected)
    assert judged.where("base_failed AND kept").count() == 0
    assert quality.judge(nothing).count() == 0


def test_model_probabilities_sum_to_one():
    keys = np.frombuffer(b"abracadabra abba cab " * 3, np.uint8).astype(np.uint64)
    grams = keys[2:] | keys[1:-1] << np.uint64(8) | keys[:-2] << np.uint64(16)
    model = quality.estimate(*np.unique(grams, return_counts=True), 3)
    for context in (b"ab", b"ra", b"zz", b"ca"):
        every = np.arange(256, dtype=np.uint64) | np.uint64(context[1] << 8 | context[0] << 16)
        assert np.sum(10 ** quality.log_probabilities(model, every)) == pytest.approx(1, abs=1e-4)


def test_rare_grams_count_like_frequent_ones(docs):
    def logs(most):
        scored = quality.score(docs, quality.train(docs, max_grams=most)).toPandas()
        return sorted(scored["log10"])

    whole = logs(quality.MAX_GRAMS)
    assert min(whole) < 0
    for most in (0, 200):
        assert logs(most) == pytest.approx(whole, rel=1e-4)


def test_unlike_texts_leave_the_band(spark, docs, rows):
    # Made-up junk between ordinary texts of one language.
    plain = [(i, t * 3, "en") for i, t, *_ in rows[:60]]
    junk = [(1000, "QX#9 ZZ%% J&&& WQ*** " + " ".join(f"K{i}$$Q{i * 7}|" for i in range(100)), "en")]
    kept = {r["doc_id"] for r in quality.judge(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string"), width=4).where(
        F.col("mean_log10").isNotNull()).orderBy("mean_log10").limit(1).select("document.doc_id").collect()}
    assert kept == {1000}


@pytest.mark.parametrize("tile_sets", [2048, 2])
def test_near_duplicates(docs, rows, nothing, tile_sets):
    sets = []
    for _, text, *_ in rows:
        w = re.findall(SPACE, low(text))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = defaultdict(list)
    for g, (i, *_) in zip(group, rows):
        lowest[g].append(i)
    expected = [(r[0], len(s), min((x for x in lowest[g] if x is not None), default=None)) for r, s, g in zip(rows, sets, group)]
    found = jaccard.near_duplicates(docs, size=4, percent=85, tile_sets=tile_sets)
    same(found.select("id", "n_shingles", "component_id"), expected)
    assert jaccard.near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays(docs):
    left = jaccard.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    found = jaccard.near_duplicates(left)
    assert found.where("n_shingles > 0").groupBy("component_id").count().where("count > 1 AND component_id != 7").count() == 0
    assert left.select("doc_id").where("doc_id IN (0, 60, 61)").count() == 1


def test_benchmark_passages(spark, docs, rows, nothing):
    items = [(1, " ".join(rows[70][1].split()[2:16])), (2, "ONE"), (3, None), (4, "--"), (5, "words that no document has at all, really"), (1, rows[20][1]), (None, rows[21][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    expected = []
    for i, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for name, item in items:
            v = words(item)
            n = min(10, len(v))
            for a in range(len(v) - n + 1) if n else ():
                for b in range(len(w) - n + 1):
                    if v[a:a + n] == w[b:b + n]:
                        hit.update(range(b, b + n))
                        found.add("" if name is None else str(name))
        expected.append((i, len(w), ",".join(map(str, sorted(hit))), ",".join(sorted(found))))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 400):
        found = decontaminate.find_items(docs, table, block_bytes=block)
        same(found.select("document.doc_id", "n_words", F.array_join(F.col("hits").cast("array<string>"), ","), F.array_join("items", ",")), expected)
    assert decontaminate.find_items(docs, table.limit(0)).where("size(hits) > 0").count() == 0
    assert decontaminate.find_items(nothing, table).count() == 0


def test_strict_personal_data():
    # Made-up addresses and numbers.
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    texts = ["a@b.c@d.e@ f@g@h.i-j.k.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1..2.3.4", "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (234) 555-0100 +12 +1234567890123456 ++49 30 123456-", "é@x.y ü.z@w.v", "9" * 5000]
    for text in texts:
        expected = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = [True, kind == 1 and all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split(".")), 12 <= len(digits) <= 19 and pii.luhn(digits), 9 <= len(digits) <= 15][kind]
                if good:
                    expected.append((m.start(), kind, m.end()))
        assert pii.strict_spans(text) == sorted(expected)


def test_announced_numbers_are_added(spark, nothing):
    # Made-up contact lines; the national numbers lack the country code of the strict pattern.
    texts = [f"phone +1 (202) 555-01{i:02d} or email a{i}@mail.com" for i in range(60)] + [f"phone (202) 555-01{i:02d} today" for i in range(40)] + [f"order no 20{i:02d}5501234567 shipped" for i in range(40)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: len(r["spans"]) for r in pii.find_personal_data(table).select("document.doc_id", "spans").collect()}
    assert [found[i] for i in (0, 60, 100, 140, 141)] == [2, 1, 0, 0, 0]
    clean = {r["doc_id"]: r["text"] for r in pii.redacted(table).collect()}
    assert clean[0] == "phone [phone] or email [email]" and clean[60] == "phone [phone] today" and clean[140] is None
    assert pii.find_personal_data(nothing).count() == 0


@pytest.mark.parametrize("frequent", [200_000, 3])
def test_repeated_strings(docs, rows, nothing, frequent):
    texts, seen, length = [(t or "").encode() for _, t, *_ in rows], Counter(), 100
    for t in texts:
        seen.update(t[i:i + length] for i in range(len(t) - length + 1))
    expected = []
    for (i, *_), t in zip(rows, texts):
        gone = {k for j in range(len(t) - length + 1) if seen[t[j:j + length]] > 1 for k in range(j, j + length)}
        expected.append((i, len(t), sum(k - 1 not in gone for k in gone), hashlib.sha256(bytes(c for k, c in enumerate(t) if k not in gone)).hexdigest()))
    found = repeats.without_repeats(docs, length=length, anchor=30, frequent=frequent)
    same(found.select("document.doc_id", "n_bytes", F.size("removed"), F.sha2("kept", 256)), expected)
    assert repeats.without_repeats(nothing).count() == 0


def test_spans_stay_few_around_a_common_passage(spark):
    """A passage and a repeated word that all texts share give a few rows per text, however low the bound on a task."""
    rng = random.Random(7)
    passage = sentence(rng, 60)
    texts = [f"{sentence(rng, 60)} {passage} {sentence(rng, 60)} {'lorem ' * 90} {sentence(rng, 30)}" for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    usual = repeats.repeated_spans(table)
    assert repeats.repeated_spans(table, frequent=20).count() <= 2 * usual.count()
    left = [{(r[0], r["kept"]) for r in repeats.without_repeats(table, frequent=n).select("document.doc_id", "kept").collect()} for n in (20, 100_000)]
    assert left[0] == left[1]


def edited(rng, words, n):
    """``words`` with ``n`` of them replaced by made-up ones that occur nowhere else."""
    out = list(words)
    for i in rng.sample(range(len(out)), n):
        out[i] = f"edit{rng.getrandbits(60):x}"
    return out


def surrounded(rng, *passages):
    """A made-up text of unique words around and between the passages."""
    filler = lambda: [f"w{rng.getrandbits(60):x}" for _ in range(40)]
    return " ".join(sum(([*p, *filler()] for p in passages), filler()))


def test_language_model(docs, rows, nothing):
    scored = maxent.score_texts(docs, docs.where("doc_id % 10 != 0")).toPandas()
    texts = [(i, re.findall(SPACE, low(t)) + [None]) for i, t, *_ in rows]
    seen = Counter(w for i, t in texts if i is not None and i % 10 for w in t)
    total, distinct = sum(seen.values()), len(seen)
    expected = sorted((len(t), sum(w in seen for w in t), round(sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t), 4)) for _, t in texts)
    assert np.allclose(sorted(zip(scored["n_tokens"], scored["n_known"], scored["unigram"].round(4))), expected, atol=1e-3)
    assert set(scored["train_tokens"]) == {total}
    assert maxent.score_texts(nothing, nothing).count() == 0
    assert maxent.score_texts(docs, nothing).where("n_known > 0").count() == 0


def test_language_model_tells_all_pairs_of_words_apart(spark, monkeypatch):
    rng = random.Random(3)
    names = list(range(6000))
    rng.shuffle(names)
    learnt = spark.createDataFrame([(f"a{i % 80} b{i // 80} c{name}",) for i, name in enumerate(names) for _ in range(3)], "text string")
    asked = [(2 * i + k, f"a{i % 80} b{i // 80} c{names[(i + k) % 6000]}") for i in range(6000) for k in (0, 1)]
    asked = spark.createDataFrame(asked, "doc_id long, text string")
    scores = maxent.score_texts(asked, learnt).toPandas().sort_values("id")["score"].to_numpy()
    assert (scores[::2] > scores[1::2] + 2).all()
    monkeypatch.setattr(maxent, "COMMON_PAIRS", 100)
    monkeypatch.setattr(maxent, "COMMON_WORDS", 200)
    monkeypatch.setattr(maxent, "PAIR_BLOCK", 5000)
    joined = maxent.score_texts(asked, learnt).toPandas().sort_values("id")["score"].to_numpy()
    assert np.allclose(scores, joined, atol=1e-3)


def test_language_model_sends_a_part_of_the_tokens_at_a_time(docs, monkeypatch):
    monkeypatch.setattr(maxent, "COMMON_PAIRS", 0)
    sent, look_up = [], maxent.look_up

    def watched(asked, counted):
        sent.append(asked.agg(F.coalesce(F.sum(F.length("pair")), F.lit(0))).first()[0])
        return look_up(asked, counted)

    monkeypatch.setattr(maxent, "look_up", watched)
    scores = maxent.score_texts(docs, docs).toPandas().sort_values(["id", "score"])["score"]
    assert 0 < max(sent) < 0.6 * sum(sent)
    monkeypatch.setattr(maxent, "TURNS", 1)
    assert np.allclose(scores, maxent.score_texts(docs, docs).toPandas().sort_values(["id", "score"])["score"], atol=1e-3)


def test_evidence_of_pairs_leaves_the_first_occurrences_to_the_softmax(docs, rows):
    found = maxent.count_pairs(docs, 3).toPandas()
    sizes, shares = np.frombuffer(b"".join(found["sizes"]), np.int16), np.frombuffer(b"".join(found["shares"]), np.float32)
    after = Counter()
    for _, text, *_ in rows:
        words = [1, 2, *re.findall(SPACE, low(text)), None]
        after.update(zip(words, words[1:], words[2:]))
    pairs = {}
    for (one, two, _), n in after.items():
        pairs.setdefault((one, two), []).append(n)
    size = lambda ns: int(8 * np.log2(sum(ns)))
    expected = [(size(ns), np.log10(len(ns) / sum(ns))) for ns in pairs.values() if max(ns) > 1]
    expected += [(size(ns), (n - 1) / len(ns)) for ns in pairs.values() for n in ns if n > 1]
    assert np.allclose(sorted(zip(sizes, shares)), sorted(expected), atol=1e-5)
