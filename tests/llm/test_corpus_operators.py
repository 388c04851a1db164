"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import (
    bpe, compression_quality, fingerprints, language_model, line_dedup, near_dedup, repetition, source_mix, substring_dedup, toxicity,
)
from orderlake.llm.components import connected
from orderlake.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, source string, size long, score double, id long, document string"
OPERATORS = {
    "substring_dedup": substring_dedup.dedup_substrings,
    "mix_documents": source_mix.mix_documents,
    "dedup_lines": line_dedup.dedup_lines,
    "fingerprints": fingerprints.fingerprints,
    "score_texts": language_model.score_texts,
    "repetition_rules": repetition.repetition_rules,
    "near_duplicates": near_dedup.near_duplicates,
}


def _frame(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, sources[i % len(sources)], 7, 0.5, 1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, edited copies, shared passages, and odd texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Considerable", "improbable"]
    make = lambda count: [pick.choice(words) for _ in range(count)]
    passage, base = make(30), make(120)
    out = [" ".join(make(pick.randint(1, 90))) for _ in range(30)]
    out += [" ".join(make(20) + passage + make(20)) for _ in range(10)]
    for _ in range(25):
        edited = list(base)
        for _ in range(pick.randint(0, 8)):
            edited[pick.randrange(len(edited))] = pick.choice(words)
        out.append(" ".join(edited))
    return [*out, out[0], out[0].upper(), None, "", " \n\t ", "one", "one", "two words", "é ü " * 30]


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables_do_not_crash(spark, name, texts):
    empty = OPERATORS[name](_frame(spark, []))
    assert empty.collect() == []
    # Repeated rows, null columns, and columns named like those that operators make.
    few = _frame(spark, [None, "", "a b c", "a b c"])
    rows = OPERATORS[name](few.unionByName(few)).collect()
    assert {x.doc_id for x in rows} <= {0, 1, 2, 3} and (len(rows) == 8 or name == "mix_documents")


def test_substring_dedup_matches_brute_force(spark, texts):
    first = {}
    words = [(x or "").encode().split() for x in texts]
    for number, found in enumerate(words):
        for i in range(len(found) - 12):
            first.setdefault(tuple(found[i : i + 13]), number)
    for row in substring_dedup.dedup_substrings(_frame(spark, texts)).collect():
        found, gone = words[row.doc_id], set()
        for i in range(len(found) - 12):
            if first[tuple(found[i : i + 13])] < row.doc_id:
                gone.update(range(i, i + 13))
        assert row.text.encode() == b" ".join(x for i, x in enumerate(found) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(found), len(gone))


def test_near_duplicates_match_brute_force(spark, texts):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + 3]) for i in range(len(found) - 2)} or ({tuple(found)} if found else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    rows = near_dedup.near_duplicates(_frame(spark, texts), shingle_words=3, percent=85).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(sets))
    }


def test_shared_values_counts_common_and_rare_values():
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 60, 40)).astype(np.uint64) for _ in range(50)]
    shared = near_dedup.shared_values(sets)
    assert all(shared[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(50) for j in range(50) if i != j)


def test_comparing_a_large_group_of_near_copies_takes_little_memory():
    pick, count = np.random.default_rng(1), 2 * near_dedup.LIST_ROWS
    passage = pick.integers(0, 2**64, 200, np.uint64)
    sets = [np.unique(np.append(passage[pick.random(200) < 0.93], pick.integers(0, 2**64, 5, np.uint64))) for _ in range(count)]
    tracemalloc.start()
    similar = near_dedup.similar_sets(sets, 85, sketched=False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    for i, j in pick.integers(0, count, (2000, 2)).tolist():
        both = len(np.intersect1d(sets[i], sets[j]))
        assert i == j or similar[i, j] == (100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {x.member: x.component for x in connected(links).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i < 900 else "small" if i < 910 else None, 0, 0.0, 0, "") for i in range(1000)]
    planned = source_mix.plan_mix(spark.createDataFrame(rows, SCHEMA)).select("document.source", "*").collect()
    taken, sizes, targets = Counter(), Counter(), {}
    for row in planned:
        part = row["copies"] * row["size"] + row["part"]
        assert part <= 3 * row["size"]
        taken[row[0]] += part
        sizes[row[0]] += row["size"]
        targets[row[0]] = row["target"]
    total = sum(sizes.values())
    # The two small sources stop at three times their size; the large one takes the rest.
    assert targets["small"] == min(3 * sizes["small"], targets["small"]) and abs(sum(targets.values()) - total) < 1e-6
    assert all(abs(taken[x] - targets[x]) <= 1 for x in targets)


def test_repeated_passages_of_lines_go_once(spark):
    passage = "\n".join(f"shared line number {i} of the passage" for i in range(40))
    rows = _frame(spark, [f"own first\n{passage}\nown last", f"other first\n{passage}\nother last", passage, "alone\nalone"])
    left = {x.doc_id: x.text for x in line_dedup.dedup_lines(rows).collect()}
    assert left[0] == f"own first\n{passage}\nown last" and left[3] == "alone\nalone"
    assert left[1].startswith("other first") and left[1].endswith("other last") and left[1].count("\n") < 20
    assert left[2].count("\n") < 20


@pytest.mark.parametrize("size", range(2, 7))
def test_short_repeated_passages_go_whole(spark, size):
    passages = ["\n".join(f"passage {k} line {i}" for i in range(size)) for k in range(20)]
    texts = [f"first {k}\n{x}\nend {k}" for k, x in enumerate(passages)] + [f"own {k}\n\n{x}\n\nlast {k}" for k, x in enumerate(passages)]
    left = {x.document.doc_id: x for x in line_dedup.drop_repeated_lines(_frame(spark, texts), least_characters=1).collect()}
    for k in range(20):
        assert (left[k].text, left[k].n_removed) == (texts[k], 0)
        assert (left[20 + k].text, left[20 + k].n_removed) == (f"own {k}\n\nlast {k}", size + 1)


def test_texts_with_one_id_lose_only_their_own_repeated_lines(spark):
    texts = [(1, "a\nb\nc"), (2, "a\nb\nrest"), (2, "only\nhere\nonce"), (2, "tail\na\nb")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(x.text for x in line_dedup.dedup_lines(rows, least_characters=1).collect()) == ["a\nb\nc", "only\nhere\nonce", "rest", "tail"]


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(7)
    texts = ["\n".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 9))) for _ in range(40)] + ["x\nx\nx", "y\ny\ny\ny", "\n\n", "\n\n\n"]
    first, expected = {}, []
    for number, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if any(pair) and first.setdefault(pair, (number, i)) not in ((number, i), (number, i - 1)):
                gone |= {i, i + 1}
        expected.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
    rows = {x.document.doc_id: x for x in line_dedup.drop_repeated_lines(_frame(spark, texts), least_characters=1).collect()}
    assert [(rows[i].text, rows[i].n_lines, rows[i].n_removed) for i in range(len(texts))] == expected


@pytest.mark.parametrize("least", [4, 9])
def test_repeated_passages_of_a_least_size_match_brute_force(spark, least):
    pick = random.Random(least)
    texts = ["\n".join(pick.choice(["a", "  bb", "ccc", "dddddd"]) for _ in range(pick.randint(1, 12))) for _ in range(30)]
    seen, expected = [], []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for j in range(i + 2, len(lines) + 1):
                passage = lines[i:j]
                if sum(len(x.strip()) for x in passage) >= least:
                    earlier = [*seen, lines[:i]]
                    if any(passage == x[k : k + j - i] for x in earlier for k in range(len(x))):
                        gone |= set(range(i, j))
        seen.append(lines)
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    left = {x.doc_id: x.text for x in line_dedup.dedup_lines(_frame(spark, texts), least_characters=least).collect()}
    assert [left[i] for i in range(len(texts))] == expected


def test_code_and_verse_keep_their_short_common_lines(spark):
    loops = ["int sum(int n) {\n  for (;;) {\n    n += 1;\n  }\n  return n;\n}", "int top(int m) {\n  while (m) {\n    m -= 1;\n  }\n  return n;\n}"]
    verse = [f"Verse {k} is new\nRow, row, row your boat\nGently down the stream" for k in range(3)]
    long = "\n".join(f"This long line number {i} of a notice stands in two documents and says the same in both of them, word by word." for i in range(2))
    texts = [*loops, *verse, f"one\n{long}\nthe end", f"two\n{long}\nanother end"]
    left = {x.doc_id: x.text for x in line_dedup.dedup_lines(_frame(spark, texts)).collect()}
    assert [left[i] for i in range(7)] == [*texts[:6], "two\nanother end"]


def test_repeat_lengths_match_brute_force():
    pick = random.Random(2)
    for _ in range(50):
        found = [pick.randrange(3) for _ in range(pick.randint(0, 30))]
        expected = []
        for i in range(len(found)):
            best = 0
            for j in range(len(found)):
                length = 0
                while i != j and max(i, j) + length < len(found) and found[i + length] == found[j + length]:
                    length += 1
                best = max(best, length)
            expected.append(best if best > 1 else 0)
        got = repetition.repeat_lengths(np.array(found, np.uint64) + np.uint64(9), np.zeros(len(found), int))
        assert got.tolist() == expected


def test_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, ours = Tokenizer.from_file(path), bpe.WordTokenizer(open(path, encoding="utf-8").read())
    letters = [*"abcdehilnorstu' ABC.,!12\n", "É", "é", "ß", "Σ", "İ", "漢", "😀", "́", "\x1c", "<|endoftext|>"]
    pick = random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choice(letters) for _ in range(pick.randint(0, 30)))
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids and ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_remembered_words_take_little_memory():
    tokenizer = bpe.WordTokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    tracemalloc.start()
    for i in range(1_000_000, 1_250_000, 1000):
        tokenizer.encode_packed(" ".join(map(str, range(i, i + 1000))))
        tokenizer.forget()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def test_tokens_of_a_table(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, definition = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    texts = ["Two words, 12", None, "", " \n", "É <|endoftext|>x", "\x1c"]
    rows = _frame(spark, texts)
    digests = {x.doc_id: x for x in bpe.encode_documents(rows, definition, digest=True).collect()}
    found = bpe.encode_documents(rows.unionByName(rows), definition).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        ids = theirs.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = theirs.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.token_ids, row.decoded) == (len(ids), ids, decoded)
        expected = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert [digests[row.doc_id].ids_sha256, digests[row.doc_id].decoded_sha256] == expected


def test_language_model_counts_and_sums(spark, texts):
    rows = {x.doc_id: x for x in language_model.score_texts(_frame(spark, texts), held_out=-1).collect()}
    found = [[*(x or "").encode().lower().split(), None] for x in texts]
    counts = Counter(x for words in found for x in words)
    total = sum(counts.values())
    for number, words in enumerate(found):
        row = rows[number]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), len(words), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in words))
        assert row.score < 0


def test_misspelled_terms_are_found():
    clean = [f"a kind word number {i} for every reader" for i in range(200)]
    toxic = [f"you {x} blockhead {y} go away" for x in "abcdefg" for y in "hijklmn"]
    labels = np.array([0] * len(clean) + [1] * len(toxic))
    model = toxicity.fit_toxicity(clean + toxic, labels)
    text, _, factor = toxicity.find_terms(model, pa.array(["blockhead", "blokhead here", "she said \"blockhead\" once", "clockwork", None]))
    assert text.tolist() == [0, 1, 2] and factor[2] < factor[0]


def test_union_shares_match_whole_sets():
    pick, size = np.random.default_rng(1), near_dedup.SKETCH
    sets = [np.unique(pick.integers(0, 90, n).astype(np.uint64)) for n in (1, 5, 20, 60, 200, 200, 400)]
    for one in sets:
        expected = [np.isin(np.union1d(one, x)[:size], np.intersect1d(one, x)).mean() for x in sets]
        assert np.allclose(near_dedup.union_shares(one[:size], [x[:size] for x in sets]), expected)


def test_pairs_just_similar_enough_are_linked(spark):
    """One text is the start of the other, with exactly 85 % of its shingles."""
    long = [" ".join(f"{i}w{j}" for j in range(102)) for i in range(1500)]
    short = [" ".join(x.split()[:87]) for x in long] + [" ".join(x.split()[:86]) for x in long[:20]]
    rows = near_dedup.near_duplicates(_frame(spark, long + short), shingle_words=3, percent=85).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert all(group[1500 + i] == i for i in range(1500)) and all(group[3000 + i] in (i, 3000 + i) for i in range(20))


def test_short_words_and_all_telling_words_become_terms():
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnprstvz"] + [f"{a}{b}zzq{a}{b}" for a in "bcdfghklmnprstvw" for b in "abcdefghiklmnop"]
    toxic = [f"{i} x{chr(97 + i)} {' '.join(words[j] + ' ' + chr(97 + i) for j in range(len(words)))}" for i in range(20)]
    terms = toxicity._terms(toxic + ["a clean text"] * 60, np.array([1] * 20 + [0] * 60))
    assert len(terms) > 400 and "bal$" in terms


def test_toxic_texts_go_and_all_stay_without_labels(spark):
    # Texts and labels are made up for the test.
    clean = [f"a kind word number {i} for every reader" for i in range(60)]
    toxic = [f"you {x} blockhead {y} go away" for x in "abcdefg" for y in "hijklmn"]
    rows = _frame(spark, clean + toxic)
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(clean + toxic))], "doc_id long, toxic int")
    left = lambda known: {x.doc_id for x in toxicity.drop_toxic(rows, rows, known).collect()}
    assert left(labels) == set(range(len(clean)))
    for known in (labels.where("false"), labels.selectExpr("doc_id + 1000 AS doc_id", "toxic"), labels.where("toxic = 1")):
        assert left(known) == set(range(len(clean + toxic)))


def test_long_texts_leave_room_for_others_in_the_sample(spark):
    texts = ["x" * (101 if i % 3 == 0 else 60 if i % 3 == 1 else 2) for i in range(30)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    found, known = labelled_sample(_frame(spark, texts), labels, "toxic", max_rows=20, max_chars=100)
    assert sorted(map(len, found)) == [2] * 10 + [60] and len(known) == 11


def test_quality_of_held_out_texts():
    pick = random.Random(4)
    good = [" ".join(pick.choice(["the", "river", "bends", "under", "old", "stone", "bridges"]) for _ in range(60)) for _ in range(80)]
    bad = [" ".join(pick.choice(["BUY!!", "$$$", "CLICK", "###", "NOW!!", "FREE"]) for _ in range(60)) for _ in range(80)]
    model = compression_quality.fit_quality(good[:60] + bad[:60], np.array([1] * 60 + [0] * 60))
    features = compression_quality.compression_features(model, [x.encode() for x in good[60:] + bad[60:]])
    assert (features[:20, 0] > features[20:, 0].max()).all()


def test_fingerprints_follow_shared_text():
    pick = random.Random(6)
    make = lambda: " ".join("".join(pick.choice("abcdefghijklmnopqrst") for _ in range(pick.randint(2, 9))) for _ in range(400))
    one, two = make(), make()
    half = one[: len(one) // 2] + two[: len(one) // 2]
    a, b, c, d = fingerprints.make_fingerprints(pa.array([one, two, half, one]), np.arange(fingerprints.LEVELS))
    assert a == d and fingerprints.likeness(a, d) == 1 and fingerprints.likeness(a, "") == 0
    assert fingerprints.likeness(a, b) < 0.2 < 0.35 < fingerprints.likeness(a, c) < 0.7
