"""Toxicity from abusive terms, misspelled ones included, weighed by their context.

Terms and stems are learned from labelled texts. Levenshtein automata of all terms,
intersected with the terms' trie, form one deterministic automaton; it runs over
all words of a slice at once, one table lookup per character. Each hit counts less
where it stands in quotation marks and more where other hits are near. A logistic
curve turns a text's sum into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.labelled import fit_logistic, labelled_sample, predict_logistic
from orderlake.llm.words import map_slices, slices

THRESHOLD = 0.5
END = "$"  # closes a term that is a whole word; a stem goes on with any letters
SHORTEST_STEM, LONGEST_STEM = 4, 8
LEAST_EVIDENCE = 12.0
FUZZY_LETTERS = 5
NEAR_WORDS = 10
QUOTED_WEIGHT = 0.25
NEAR_WEIGHT = 1.25
NEVER = np.array([0.0, -30.0])  # a curve that gives every text a probability of next to nothing
_QUOTES = np.array([ord(x) for x in "\"“”„«»"], np.uint32)
_LETTER = np.array([chr(x).isalpha() for x in range(0x3000)] + [True])


@dataclass
class ToxicityModel:
    letters: np.ndarray  # class of each code point; 0 for letters of no term
    steps: np.ndarray  # next state by state and class
    found: np.ndarray  # by state at a word's end: 1 + 2 * term, plus 1 if misspelled; 0 for none
    weights: np.ndarray  # by the same number
    curve: np.ndarray


def _characters(texts: pa.Array) -> np.ndarray:
    """Lower-case code points of all texts, each text closed by a line feed."""
    joined = "\n".join([*(x or "" for x in texts.to_pylist()), ""])
    lowered = joined.lower()
    if len(lowered) != len(joined):
        lowered = "".join(x.lower() if len(x.lower()) == 1 else x for x in joined)
    return np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)


def _stems(word: str) -> list[str]:
    """The word as a term, and every stem it may go back to; a short word has none."""
    return [f"{word}{END}", *(word[:size] for size in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1)))]


def _words(text: str) -> list[str]:
    return ["", *"".join(x if x.isalpha() else " " for x in text.lower()).split(), ""]


def _terms(texts: list[str], labels: np.ndarray) -> list[str]:
    """Words and stems that mark toxic texts far more often than chance, the most telling first.

    A term counts once for each text and each pair of words around it, whichever
    is less, so copies of one text make no terms of its other words.
    """
    in_texts: Counter[str] = Counter()
    around: dict[str, set[int]] = {}
    for text in (texts[i] for i in np.flatnonzero(labels == 1)):
        words = _words(text)
        in_texts.update({stem for word in set(words) if word for stem in _stems(word)})
        for before, word, after in zip(words, words[1:], words[2:]):
            if word:
                around.setdefault(word, set()).add(hash((before, after)))
    contexts: dict[str, set[int]] = {}
    for word, found in around.items():
        for stem in _stems(word):
            if in_texts[stem] > 2:
                contexts.setdefault(stem, set()).update(found)
    toxic = {stem: min(in_texts[stem], len(found)) for stem, found in contexts.items()}
    del in_texts, around, contexts
    starts = {stem.rstrip(END)[:SHORTEST_STEM] for stem in toxic}
    clean_words = Counter(
        word for i in np.flatnonzero(labels == 0) for word in set(_words(texts[i])) if word[:SHORTEST_STEM] in starts
    )
    clean: Counter[str] = Counter()
    for word, count in clean_words.items():
        for stem in _stems(word) if word else ():
            if stem in toxic:
                clean[stem] += count
    share = max(labels.mean(), 1e-9) if len(labels) else 1.0

    def evidence(yes: int, no: int) -> float:
        """Log-likelihood ratio of the term's own share of toxic texts against the share of all."""
        if yes / (yes + no) < max(0.5, share):
            return 0.0
        rest = no * np.log(no / ((yes + no) * max(1 - share, 1e-9))) if no else 0.0
        return yes * np.log(yes / ((yes + no) * share)) + rest

    found = {stem: evidence(count, clean[stem]) for stem, count in toxic.items() if count > 2}
    found = {stem: value for stem, value in found.items() if value >= LEAST_EVIDENCE}
    kept: dict[str, None] = {}
    longer: set[str] = set()  # whatever a kept term starts with
    # Of a term and its stems the one with the most evidence stays, the longer at a tie.
    for stem in sorted(found, key=lambda x: (-found[x], -len(x), x)):
        starts_with = {stem[:size] for size in range(1, len(stem) + 1)}
        if stem not in longer and starts_with.isdisjoint(kept):
            kept[stem] = None
            longer |= starts_with
    return list(kept)


def compile_terms(terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One deterministic automaton for all words at most one edit away from a term.

    Terms with fewer than FUZZY_LETTERS letters, and the first letter of each, must match exactly.
    """
    classes = {letter: number for number, letter in enumerate(sorted({x for term in terms for x in term.rstrip(END)}), 1)}
    letters = np.zeros(0x110000, np.uint8 if len(classes) < 255 else np.uint16)
    for letter, number in classes.items():
        letters[ord(letter)] = number
    trie: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    stems: dict[int, int] = {}
    fuzzy: set[int] = {0}
    for number, term in enumerate(terms):
        node, path = 0, [0]
        for letter in term.rstrip(END):
            if classes[letter] not in trie[node]:
                trie[node][classes[letter]] = len(trie)
                trie.append({})
            node = trie[node][classes[letter]]
            path.append(node)
        (ends if term.endswith(END) else stems)[node] = number
        if len(path) > FUZZY_LETTERS:
            fuzzy.update(path)

    def closed(pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With a letter of the term left out; an exact path hides the misspelled one to the same node."""
        pairs |= {(child, 1) for node, edits in pairs if node and not edits for child in trie[node].values() if child in fuzzy}
        return frozenset(x for x in pairs if not x[1] or (x[0], 0) not in pairs)

    def outcome(state: frozenset[tuple[int, int]], table: dict[int, int]) -> int:
        hits = [(edits, table[node]) for node, edits in state if node in table]
        return 1 + 2 * min(hits)[1] + min(hits)[0] if hits else 0

    # A stem's hit holds whatever follows: it is a state of its own that ends only with the word.
    states: dict[object, int] = {frozenset(): 0, closed({(0, 0)}): 1}
    queue, steps, found = list(states), [], []
    for state in queue:
        if isinstance(state, int):
            steps.append([states[state]] * (len(classes) + 1))
            found.append(state)
            continue
        row = []
        for letter in range(len(classes) + 1):
            after = set()
            for node, edits in state:
                if letter in trie[node]:
                    after.add((trie[node][letter], edits))
                if node and not edits:
                    after.update((child, 1) for child in trie[node].values() if child in fuzzy)
                    if node in fuzzy:
                        after.add((node, 1))
            after = closed(after)
            stem = outcome(after, stems)
            target = stem if stem % 2 else after
            if target not in states:
                states[target] = len(states)
                queue.append(target)
            row.append(states[target])
        steps.append(row)
        found.append(outcome(state, ends) or outcome(state, stems))
    return letters, np.array(steps, np.int32), np.array(found, np.int32)


def find_terms(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each hit: the number of its text, its outcome, and the factor its context gives."""
    data = _characters(texts)
    line_ends = np.flatnonzero(data == 10)
    breaks = np.cumsum([(x or "").count("\n") + 1 for x in texts.to_pylist()]) - 1
    text_ends = line_ends[breaks] if len(breaks) else breaks
    letter = _LETTER[np.minimum(data, len(_LETTER) - 1)]
    padded = np.concatenate([[False], letter, [False]])
    start = np.flatnonzero(padded[1:-1] & ~padded[:-2])
    end = np.flatnonzero(padded[1:-1] & ~padded[2:]) + 1
    kind = model.letters[data]
    state = np.ones(len(start), np.int32)
    rows, at = np.arange(len(start)), start.copy()
    while len(rows):
        state[rows] = model.steps[state[rows], kind[at[rows]]]
        at[rows] += 1
        rows = rows[(at[rows] < end[rows]) & (state[rows] > 0)]
    outcome = model.found[state]
    hits = np.flatnonzero(outcome)
    text = np.searchsorted(text_ends, start[hits])
    quotes = np.flatnonzero(np.isin(data, _QUOTES))
    first = start[np.maximum(hits - NEAR_WORDS, 0)]
    last = end[np.minimum(hits + NEAR_WORDS, max(len(end) - 1, 0))]
    before, after = np.searchsorted(quotes, start[hits]), np.searchsorted(quotes, end[hits])
    opened = (before > np.searchsorted(quotes, np.maximum(first, np.append(-1, text_ends)[text] + 1)))
    closed = (after < np.searchsorted(quotes, np.minimum(last, text_ends[text]))) if len(hits) else opened
    near = np.zeros(len(hits), bool)
    if len(hits) > 1:
        close = (np.diff(hits) <= NEAR_WORDS) & (np.diff(text) == 0)
        near[1:] |= close
        near[:-1] |= close
    factor = np.where(opened & closed, QUOTED_WEIGHT, np.where(near, NEAR_WEIGHT, 1.0))
    return text, outcome[hits], factor


def _sums(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    text, outcome, factor = find_terms(model, texts)
    return np.log1p(np.bincount(text, model.weights[outcome] * factor, len(texts)))[:, None]


def fit_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Terms, the weight of each spelled right and wrong, and the curve, from labelled texts.

    Nothing can be learned unless there are both toxic and clean texts; then no text counts as toxic.
    """
    if len(np.unique(labels)) < 2:
        return ToxicityModel(*compile_terms([]), np.zeros(1), NEVER)
    terms = _terms(texts, labels)
    letters, steps, found = compile_terms(terms)
    model = ToxicityModel(letters, steps, found, np.zeros(2 * len(terms) + 1), np.zeros(2))
    # Slices keep the arrays of characters small.
    parts = [x.column("text") for x in slices(pa.record_batch({"text": pa.array(texts, pa.string())}), max_bytes=1 << 20)]
    first, pairs = 0, [np.empty((0, 2), int)]
    for part in parts:
        text, outcome, _ = find_terms(model, part)
        pairs.append(np.column_stack([outcome, text + first]))
        first += len(part)
    seen = np.unique(np.concatenate(pairs), axis=0).astype(int)
    toxic = np.bincount(seen[:, 0], labels[seen[:, 1]], len(model.weights))
    clean = np.bincount(seen[:, 0], 1 - labels[seen[:, 1]], len(model.weights))
    odds = max(labels.mean(), 1e-3) / max(1 - labels.mean(), 1e-3)
    model.weights = np.maximum(np.log((toxic + odds) / (clean + 1) / odds), 0)
    # A misspelling seen in no clean text weighs half its term at least; one that clean texts hold is another word.
    exact, wrong = model.weights[1:-1:2], model.weights[2::2]
    model.weights[2::2] = np.where(clean[2::2] == 0, np.maximum(wrong, exact / 2), wrong)
    model.weights[0] = 0
    model.curve = fit_logistic(np.concatenate([_sums(model, x) for x in parts]), labels)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that a text is toxic; a null text scores as an empty one."""
    return map_slices(
        documents.select("doc_id", "text"),
        lambda part: {"score": predict_logistic(model.curve, _sums(model, part.column("text")))},
        "score double",
    )


def toxicity_scores(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """Fit on a bounded sample of the labelled rows and score every text."""
    return score_toxicity(documents, fit_toxicity(*labelled_sample(documents, labels, label)))


def drop_toxic(documents: DataFrame, labelled: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """The documents that score below THRESHOLD, with all their columns; labelled holds the texts to learn from."""
    model = fit_toxicity(*labelled_sample(labelled, labels, label))
    rows = documents.select(F.struct("*").alias("document"), "text")
    scored = map_slices(
        rows, lambda part: {"score": predict_logistic(model.curve, _sums(model, part.column("text")))}, "score double", ("document",)
    )
    return scored.where(F.col("score") < THRESHOLD).select("document.*")
