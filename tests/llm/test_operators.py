"""Corpus operators against brute-force versions, on small rows built here.

All texts, labels and credentials are made up for these tests.
"""

import hashlib
import os
import random
import re
import tempfile

import numpy as np
import pytest

from markbook.llm import (decontamination, exact_dedup, language_id, language_model, line_dedup, near_dedup, secret_scan,
                          source_mixing, token_codes, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, node string, size string, fingerprint string"
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("ra", "tu", "vo", "shi") for c in ("n", "p", "s", "ta")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.12 else "") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [None, "", "x", base, base, near, near.upper(), prose(2, 3000), "  \n\t ", "ß é 漢字 \U0001f600", prose(3, 120), "x"]
    return [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}") for i, t in enumerate(texts)] + [(3, base, "en", "s0")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with odd texts, one repeated row, and further columns whose names operators use inside."""
    return spark.createDataFrame([(*r, "n", "z", "f") for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, nothing):
    got = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    assert sorted(map(tuple, got)) == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    marks = rng.integers(0, 2**63, 500, dtype=np.uint64)
    a, b = np.concatenate([marks[:300], marks[:50]]), marks[200:]
    build = exact_dedup.CountingQuotientFilter.build
    merged, whole = build(a).merge(build(b)), build(np.concatenate([a, b]))
    assert (merged.fingerprints() == np.sort(marks)).all() and (merged.counts == whole.counts).all()


def test_secrets_and_ledger(spark, nothing):
    texts = ['é password = "abcdefgh12" x', "token: short", "AKIA" + "B" * 12 + " " + "0f" * 16, None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:1])], "doc_id long, text string")
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/rows"
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["findings"] or []]
             for r in secret_scan.scan_secrets(table, ledger).collect()}
    assert found == {0: [("assign", 2, 24)], 4: [("assign", 2, 24)], 1: [], 3: [],
                     2: [("access", 0, 16), ("hex", 17, 49)]}
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 4 * len(secret_scan.RULES)
    secret_scan.scan_secrets(table, ledger).count()
    assert spark.read.parquet(ledger).count() == scanned
    assert secret_scan.scan_secrets(nothing, ledger).count() == 0


def test_only_unseen_texts_and_rules_are_scanned(spark):
    # Made-up keys.
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/rows"
    old, new = "AKIA" + "C" * 12, "AKIA" + "D" * 12 + " " + "0f" * 16
    access, hexes = secret_scan.ACCESS, secret_scan.HEX
    secret_scan.scan_secrets(spark.createDataFrame([(1, old), (2, old)], "doc_id long, text string"), ledger, (access,))
    table = spark.createDataFrame([(1, old), (2, new), (3, new)], "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["findings"] or []]
             for r in secret_scan.scan_secrets(table, ledger, (access, hexes)).collect()}
    assert found == {1: ["access"], 2: ["access", "hex"], 3: ["access", "hex"]}
    rows = sorted((r["blob"], r["rule"]) for r in spark.read.parquet(ledger).collect())
    assert len(rows) == len(set(rows)) == 4


def test_toxicity_uses_marked_words(spark, docs, nothing):
    rows = [(i, prose(i, 60) + (" grumbo" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    test = spark.createDataFrame([(1, prose(900, 80) + " Grumbo!"), (2, prose(901, 80)), (3, None)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(test, examples).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] < 0.5
    assert toxicity.score_toxicity(docs, examples.limit(0)).count() == docs.count()
    assert toxicity.score_toxicity(nothing, examples).count() == 0


def test_nearest_examples_are_exact():
    rng = random.Random(4)
    rows = [(i, " ".join(f"mark{(i * 7 + k) % 9}" for k in range(i % 5 + 1)) + " " + prose(i % 50, rng.randint(0, 40)),
             int(i % 2 == 0)) for i in range(600)]
    rows += [(1000 + i, f"plain{i}", 0) for i in range(900)]
    index = toxicity.build_index(rows)
    texts = {i: text for i, text, _ in rows}

    def weights(text):
        return dict(zip(*(x.tolist() for x in index.vector(toxicity.word_counts(text), {}))))

    every = [weights(texts[i]) for i in index.ids.tolist()]
    for asked in ("mark1 mark2 mark3", "plain5", "mark4 " + prose(900, 60), prose(901, 200), "plain7 " + prose(902, 5)):
        query = weights(asked)
        cosines = [sum(w * example.get(t, 0.0) for t, w in query.items()) for example in every]
        want = sorted((-round(x, 9), i) for i, x in enumerate(cosines) if x > 0)[:15]
        got = index.nearest(*index.vector(toxicity.word_counts(asked), {}))
        assert len(got) == len(want) and got[0][0] > 0
        assert [s for s, _ in got] == pytest.approx([-s for s, _ in want], abs=3e-9)
        assert all(abs(cosines[i] - s) < 3e-9 for s, i in got)
    assert index.nearest(*index.vector(toxicity.word_counts("unheard"), {})) == []


def test_every_text_that_shares_a_word_has_evidence(spark):
    # Made-up texts and labels.
    rows = [(i, prose(i, 30) + (" grumbo" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    rows += [(300, "twice", 0), (301, "twice", 1), (None, "lost", 1)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    test = spark.createDataFrame([(1, prose(900, 8)), (2, "unheard words"), (3, ""), (4, "twice")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(test, examples).collect()}
    assert len(found[1]["evidence"]) == toxicity.NEIGHBOURS and found[1]["score"] < 0.5
    assert found[2]["evidence"] == found[3]["evidence"] == [] and found[2]["score"] == found[3]["score"] < 0.5
    assert found[4]["evidence"] == [300]


def test_line_dedup_keeps_one_copy(spark, docs, rows, nothing):
    shared = ". ".join(prose(50 + i, 8).replace(".", "") for i in range(12)) + ". "
    table = spark.createDataFrame([(1, "First one. " + shared + "End."), (2, "Another. Start here. " + shared + "Other end."),
                                   (3, None), (None, shared)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table).collect()}
    assert got == {1: "First one. " + shared + "End.", 2: "Another. Start here. Other end.", 3: "", None: shared}
    assert line_dedup.remove_repeated_lines(docs).count() == len(rows)
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def lines_of(seed, *sizes):
    """Made-up sentences of so many words."""
    return [prose(1000 * seed + i, n).replace(".", "") + ". " for i, n in enumerate(sizes)]


def without_repeats(spark, texts):
    table = spark.createDataFrame(list(enumerate("".join(t) for t in texts)), "doc_id long, text string")
    return [r["text"] for r in sorted(line_dedup.remove_repeated_lines(table).collect())]


def test_line_dedup_finds_passages_of_few_long_lines(spark):
    shared = [lines_of(i, *[60] * (1 + i % 3)) for i in range(12)]
    around = [[lines_of(100 + 50 * k + i, *[6] * 9) for i in range(12)] for k in range(2)]
    texts = [own[:4] + s + own[4:] for side in around for own, s in zip(side, shared)]
    assert without_repeats(spark, texts) == ["".join(t) for t in texts[:12] + around[1]]


def test_line_dedup_sees_past_documents_with_short_phrases(spark):
    shared, own = lines_of(1, *[8] * 6), lines_of(2, *[8] * 8)
    phrases = [x for i in range(5) for x in (*shared[i:i + 2], own[i])]
    texts = [phrases, [own[5], *shared, own[6]], [own[7], *shared]]
    assert without_repeats(spark, texts) == ["".join(phrases), "".join(texts[1]), own[7]]


def test_line_dedup_keeps_no_copy_around_short_lines(spark):
    shared = [lines_of(i, 16, 2, 2, 16) for i in range(12)]
    around = [[lines_of(100 + 50 * k + i, 7, 7) for i in range(12)] for k in range(2)]
    texts = [own[:1] + s + own[1:] for side in around for own, s in zip(side, shared)]
    assert without_repeats(spark, texts) == ["".join(t) for t in texts[:12] + around[1]]


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(6)
    known = lines_of(3, *[rng.choice((1, 3, 9, 20, 40)) for _ in range(12)])
    texts = [[rng.choice(known) for _ in range(rng.randint(1, 12))] for _ in range(60)]
    expected = []
    for d, text in enumerate(texts):
        gone = set()
        for e in range(d + 1):
            for i in range(len(text)):
                for j in range(i if e == d else len(texts[e])):
                    n = 0
                    while i + n < len(text) and j + n < len(texts[e]) and text[i + n] == texts[e][j + n]:
                        n += 1
                    if sum(map(len, text[i:i + n])) >= line_dedup.MIN_CHARS:
                        gone.update(range(i, i + n))
        expected.append("".join(x for i, x in enumerate(text) if i not in gone))
    assert without_repeats(spark, texts) == expected


def test_languages(spark, docs, nothing):
    rows = [(i, prose(i, 80), "aa") for i in range(30)] + [(i, prose(i, 80)[::-1].replace("a", "ø"), "bb") for i in range(30, 60)]
    examples = spark.createDataFrame(rows + [(99, "x y z", None)], "doc_id long, text string, lang string")
    test = spark.createDataFrame([(1, prose(500, 50)), (2, prose(501, 50)[::-1].replace("a", "ø")), (3, "12 !"), (4, None)],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(test, examples).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    assert language_id.identify_languages(nothing, examples).count() == 0
    assert {r["lang_pred"] for r in language_id.identify_languages(test, examples.limit(0)).collect()} == {"und"}


def test_rare_labels_are_learned_from_large_tables(spark):
    # Made-up texts and labels.
    rows = [(i, prose(i, 20) + (" grumbo" if i % 250 == 0 else ""), int(i % 250 == 0)) for i in range(3000)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    test = spark.createDataFrame([(1, prose(5000, 20) + " grumbo"), (2, prose(5001, 20))], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(test, examples, at_most=200).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[2] < 0.05
    rows = [(i, "øyø ñuñ øñø" if i % 300 == 0 else prose(i, 20), "bb" if i % 300 == 0 else "aa") for i in range(3000)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    test = spark.createDataFrame([(1, "ñuñ øyø"), (2, prose(5001, 20))], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(test, examples, at_most=60).collect()}
    assert found == {1: "bb", 2: "aa"}


def test_direct_codes_give_single_ids():
    ids = np.random.default_rng(2).choice([0, 1, 255, 256, 49407, 2**20, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_codes.DirectCodes.encode(ids)
    assert (codes.decode() == ids).all() and len(codes) == len(ids)
    assert all(codes[i] == ids[i] for i in range(0, 3000, 7))
    assert len(token_codes.DirectCodes.encode(ids[:0]).decode()) == 0


def test_token_files(spark, docs, rows):
    from tokenizers import Tokenizer
    file = token_codes.word_tokenizer()
    out = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_codes.write_token_files(docs, out, file)
    got = sorted((r["start"], r["doc_id"], r["n_tokens"]) for r in token_codes.read_token_files(spark, out).collect())
    whole, at = Tokenizer.from_file(file), 0
    for (start, doc_id, size), (i, text, *_) in zip(got, sorted(rows, key=lambda r: r[0])):
        assert (start, doc_id, size) == (at, i, len(whole.encode(text or "", add_special_tokens=False).ids) + 1)
        at += size


def test_language_model_counts(docs, rows, nothing):
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, docs).collect()}
    split = [(i, (text or "").encode().lower().split() + [b""]) for i, text, *_ in rows]
    counts = {}
    for _, words in split:
        for w in words:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in split:
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i]["n_tokens"] == got[i]["n_known"] == len(words) and got[i]["train_tokens"] == total
        assert got[i]["base_score"] == pytest.approx(base) and np.isfinite(got[i]["score"])
    assert language_model.score_documents(nothing, docs).count() == 0
    assert {r["n_known"] for r in language_model.score_documents(docs, nothing).collect()} == {0}


def test_every_document_trains_the_network(spark):
    nothing = np.zeros(0, dtype=np.uint64)
    known = language_model.Vocabulary(np.array([language_model.END]), np.array([0]), np.ones(65536, dtype=np.int64),
                                      np.array([2.0, 50.0]), nothing, nothing)
    start, shared = language_model.RecurrentModel(known.mass).flat(), spark.sparkContext.broadcast(known)
    for i in range(5):
        alone = spark.createDataFrame([(i, prose(i, 40))], "doc_id long, text string")
        assert not np.array_equal(language_model.train_model(alone, shared, known.mass).flat(), start)


def test_near_duplicates(docs, rows, nothing):
    def grams(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    sets = {i: grams(t) for i, t, *_ in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = near_dedup.near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), label[i]) for i, s in sets.items()}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_leaks_with_edits(spark, nothing):
    item = prose(70, 40)
    edited = item.replace(item.split()[20], "zz", 1).upper().replace(" ", "\n")
    table = spark.createDataFrame([(1, "before " + item + " after"), (2, prose(8, 20) + " " + edited), (3, prose(71, 400)), (4, None)],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "!!")], "item_id long, text string")
    got = {r["doc_id"]: r["distance"] for r in decontamination.benchmark_leaks(table, items).collect()}
    assert got[1] == 0 and 0 < got[2] <= 12 and set(got) == {1, 2}
    assert decontamination.benchmark_leaks(nothing, items).count() == 0


def test_leaks_equal_a_plain_search_of_whole_texts(spark):
    # Made-up items that repeat a phrase, and documents that hold edited copies and false starts.
    rng = random.Random(9)
    items, texts = [], []
    for i in range(80):
        phrase, rest = prose(300 + i, 5), prose(500 + i, rng.randint(4, 14))
        item = decontamination.normalised(f"{phrase} {rest} {phrase} {prose(700 + i, 3)} {phrase}")
        copy = list(item)
        for _ in range(rng.randint(0, len(item) // 20 + 1)):
            copy[rng.randrange(len(copy))] = rng.choice(("", "q", "qq"))
        items.append((i, item))
        texts.append((i, f"{phrase} {phrase} {prose(900 + i, 4)} {''.join(copy)} {phrase} {rest}"))
    want = set()
    for doc_id, text in texts:
        for item_id, item in items:
            distance, end = decontamination.best_match(item, decontamination.normalised(text))
            if distance <= int(len(item) * decontamination.ERROR_RATE):
                want.add((doc_id, item_id, distance, end))
    found = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert len(want) > 40 and {tuple(r) for r in found.collect()} == want


def test_best_match_equals_dynamic_programming():
    rng = random.Random(4)
    for _ in range(60):
        item, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 9), rng.randint(0, 25)))
        line = list(range(len(item) + 1))
        best = line[-1]
        for c in text:
            new = [0]
            for j, x in enumerate(item):
                new.append(min(line[j] + (x != c), line[j + 1] + 1, new[j] + 1))
            line, best = new, min(best, new[-1])
        assert decontamination.best_match(item, text)[0] == best


def test_mixing_meets_targets(spark, docs, nothing):
    rows = [(i, prose(i, 5 + i % 40), "abc"[i % 3] if i % 10 else None) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(table)
    got = [(r["row"]["source"], r["mix"]) for r in mixed.collect()]
    total = sum(m["size"] for _, m in got)
    targets = {s: (m["target"], m["source_size"]) for s, m in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        taken = sum(m["copies"] * m["size"] + m["extra_words"] for s, m in got if s == source)
        assert abs(taken - target) <= 1 and target <= 2 * size + 1e-6
    words = sum(len(re.findall(r"\S+", r["text"])) for r in source_mixing.repeated_documents(mixed).collect())
    assert abs(words - 1.5 * total) <= len(targets)
    odd = docs.selectExpr("*", "1 as mix", "'t' as turn", "2 as row", "3 as bucket", "4 as target")
    again = source_mixing.repeated_documents(source_mixing.mix_sources(odd))
    assert again.columns == odd.columns and {(r["mix"], r["turn"], r["row"]) for r in again.collect()} == {(1, "t", 2)}
    assert source_mixing.mix_sources(nothing).count() == 0


def test_pipeline_on_landed_documents(spark):
    import corpus_pipeline
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, path).columns == docs.columns
    assert corpus_pipeline.run(spark, path).count() > 0
