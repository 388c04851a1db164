"""Phrase mining against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderlake.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase string, score double"


def _expected(rows, least, top, absorbed):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    kept = {x: a for x, a in counts.items() if a >= least and len(x) > 2}
    out = {}
    for (lang, *phrase), a in kept.items():
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        text = f" {' '.join(phrase)} "
        if not any(x[0] == lang and len(x) > len(phrase) + 1 and text in f" {' '.join(x[1:])} " and 100 * b >= absorbed * a for x, b in kept.items()):
            out.setdefault(lang, []).append((-score, -a, text.strip().encode(), l, r))
    return [(lang, rank, text.decode(), -a, l, r, words[lang], -score)
            for lang, found in sorted(out.items()) for rank, (score, a, text, l, r) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("parts, held", [(1, phrases.HELD), (11, 50)])
def test_matches_plain_counting(spark, monkeypatch, parts, held):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "HELD_TEXTS", held)
    pick = random.Random(7)
    words = ["New", "york", "city", "é", "über", "a", "b", "c", "machine", "learning", " ", "of"]
    gaps = [" ", " ", " ", " ", "\t ", ", ", "\n", ". ", "\x0b"]
    text = lambda: "".join(pick.choice(words[: pick.randint(3, 12)]) + pick.choice(gaps) for _ in range(pick.randint(0, 60)))
    rows = [(text(), pick.choice(["en", "de", None, ""])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("...", "xx"), (rows[0][0], rows[0][1]), ("new york city hall " * 40, "en")]
    frame = spark.createDataFrame([(i, *x, "n", "p", 0.0) for i, x in enumerate(rows)], SCHEMA).repartition(parts)
    found = [tuple(x) for x in phrases.collocations(frame, least=12, top=40).collect()]
    assert sorted(found) == _expected(rows, 12, 40, 80)
    assert len(found) > 60


def test_words_spelt_like_languages(spark):
    pick = random.Random(3)
    names = ["de", "es", "en", "und"]
    rows = [(" ".join(pick.choices(names + ["a", "b"], [5, 3, 2, 1, 1, 1], k=40)), pick.choice([*names, "", None])) for _ in range(60)]
    frame = spark.createDataFrame([(i, *x, "n", "p", 0.0) for i, x in enumerate(rows)], SCHEMA).coalesce(1)
    assert sorted(tuple(x) for x in phrases.collocations(frame, least=5).collect()) == _expected(rows, 5, 2000, 80)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
