"""BPE encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens. It starts as one state that accepts every base symbol,
and each merge adds a gadget: behind the merge's left part the right part is cut
off, and the merged token gets an arc wherever the left part had one, leading where
the right part led. A word's correct tokens are then the only path that spells it.
Gadgets are kept as cuts and copies, so the automaton has one state a token; arcs
that a word asks for are worked out once and stay in a table.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderlake.llm.words import map_slices

# Words, and the pieces that the pattern cuts them into, are remembered in two generations of so many characters
# each; an entry adds a fixed part. A piece takes longer to work out than a word whose pieces are known.
WORD_CHARS, PIECE_CHARS, ENTRY_CHARS = 5 << 20, 8 << 20, 40
MAX_ARCS = 1 << 19
SLICE_BYTES = 1 << 20
_START = -1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


class MergeAutomaton:
    """Tokens of words under a list of merges, in the order in which they apply."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = "") -> None:
        self.ids = vocabulary
        self.suffix = suffix
        # By its first five characters, how much of a word a token can spell; for all others it is four.
        self.reach: dict[str, int] = {}
        for token in (x.removesuffix(suffix) for x in vocabulary):
            self.reach[token[:5]] = max(self.reach.get(token[:5], 4), len(token))
        self.cut: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for number, (left, right) in enumerate(merges):
            token = vocabulary[left + right]
            if token in self.made:
                raise ValueError(f"two merges make {left + right!r}")
            self.cut[vocabulary[left], vocabulary[right]] = number
            self.made[token] = (number, vocabulary[left], vocabulary[right])

    def has_arc(self, state: int, token: int) -> bool:
        """Whether the state behind one token has an arc for the next.

        A state holds the cuts made behind its token, and those behind the right part
        that it was copied from, up to the copy. An arc is missing if it was cut, or if
        the arc of its left part was cut before the merge could take it over.
        """
        known = self.arcs.get((state, token))
        if known is None:
            known = self.arcs[state, token] = state == _START or not self._is_cut(state, token)
        return known

    def _is_cut(self, state: int, token: int) -> bool:
        copied = len(self.cut)
        while True:
            arc, taken = token, len(self.cut)
            while True:
                number = self.cut.get((state, arc))
                if number is not None and number < copied and number <= taken:
                    return True
                if arc not in self.made:
                    break
                taken, arc, _ = self.made[arc]
            if state not in self.made:
                return False
            copied, _, state = self.made[state]

    def path(self, word: str) -> list[int]:
        """The tokens of one word, whose last character carries the suffix that ends words."""
        suffix = self.suffix
        ids, arcs, reach, size = self.ids, self.arcs, self.reach, len(word)
        tokens: list[int] = []
        ends: list[int] = []
        begin, state = 0, _START
        stop = min(size, reach.get(word[:5], 4))
        while begin < size:
            while stop > begin:
                token = ids.get(word[begin:stop] if stop < size else word[begin:] + suffix)
                if token is not None:
                    known = arcs.get((state, token))
                    if known or known is None and self.has_arc(state, token):
                        break
                stop -= 1
            if stop > begin:
                tokens.append(token)
                ends.append(begin)
                begin, state = stop, token
                stop = min(size, begin + reach.get(word[begin : begin + 5], 4))
            elif tokens:
                # No arc leads on from here: the last token must be a shorter one.
                tokens.pop()
                stop, begin = begin - 1, ends.pop()
                state = tokens[-1] if tokens else _START
            else:
                raise ValueError(f"no tokens spell {word!r}")
        return tokens


class WordTokenizer:
    """The tokenizer that a tokenizers JSON file of a lower-casing BPE with word ends describes."""

    def __init__(self, definition: str) -> None:
        described = json.loads(definition)
        model = described["model"]
        steps = described["pre_tokenizer"]["pretokenizers"]
        kinds = [x["type"] for x in [*described["normalizer"]["normalizers"], *steps]]
        if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or described["decoder"] or model["type"] != "BPE":
            raise ValueError("only lower-casing byte-level BPE with word ends is supported")
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        merges = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        labels = {number: label for label, number in [*model["vocab"].items(), *self.special.items()]}
        self.labels = pa.array([labels.get(x) for x in range(max(labels) + 1)], pa.string())
        self.symbols = byte_symbols()
        self.words = _Recent(self._encode_word)
        self.pieces = _Recent(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        return _packed(self.automaton.path(piece if plain else "".join(self.symbols[x] for x in piece.encode())))

    def _encode_word(self, word: str) -> bytes:
        """Token ids of a run of characters without white space."""
        if any(x in word for x in self.special):
            parts = self.special_pattern.split(word)
            return b"".join(_packed([self.special[x]]) if x in self.special else self._encode_word(x) for x in parts)
        # Each letter is lowered alone, so a sigma that ends a word stays an ordinary one.
        lowered = (word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")).lower()
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(lowered)))

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text's tokens, four bytes each."""
        return b"".join(map(self.words.__getitem__, split_space(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def forget(self) -> None:
        """Drop what was not seen for a while when it takes much room, so a worker's memory stays bounded."""
        if self.words.size > WORD_CHARS:
            self.words = _Recent(self._encode_word, self.words)
        if self.pieces.size > PIECE_CHARS:
            self.pieces = _Recent(self._encode_piece, self.pieces)
        if len(self.automaton.arcs) > MAX_ARCS:
            self.automaton.arcs = {}

    def decode(self, ids: list[int]) -> str:
        """The arc labels on the path, joined by spaces as this tokenizer's decoder does."""
        return " ".join(self.labels.take(pa.array(ids, pa.int32())).to_pylist())


class _Recent(dict):
    """The token ids of each string seen lately, worked out when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes], older: _Recent | None = None) -> None:
        super().__init__()
        self.encode, self.older, self.size = encode, older, 0
        if older is not None:
            older.older = None

    def __missing__(self, text: str) -> bytes:
        self.size += len(text) + ENTRY_CHARS
        found = self.older.get(text) if self.older is not None else None
        if found is None:
            found = self.encode(text)
        self[text] = found
        return found


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


_CONTROLS = regex.compile("[\x1c-\x1f]")


def split_space(text: str) -> list[str]:
    """Runs of characters that are not white space; the four separator controls are not."""
    return text.split() if not _CONTROLS.search(text) else regex.findall(r"\P{White_Space}+", text)


def encode_documents(documents: DataFrame, definition: str, digest: bool = False) -> DataFrame:
    """Every whole text's token ids and what they decode to.

    documents has doc_id and text; a null text has no tokens. definition is the
    content of a tokenizers JSON file. Returns doc_id, n_tokens, token_ids (array)
    and decoded; with digest, SHA-256 digests of the ids, joined by spaces, and of
    the decoded text instead.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def transform(part: pa.RecordBatch) -> dict[str, object]:
        tokenizer = _tokenizer(shared.value)
        packed = [tokenizer.encode_packed(text or "") for text in part.column("text").to_pylist()]
        tokenizer.forget()
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
        by_text = lambda tokens: pa.ListArray.from_arrays(ends, tokens)
        decoded = pc.binary_join(by_text(tokenizer.labels.take(ids)), " ")
        out = {"n_tokens": np.diff(ends)}
        if digest:
            joined = pc.binary_join(by_text(ids.cast(pa.string())), " ")
            return out | {"ids": [*map(_sha256, joined.to_pylist())], "decoded": [*map(_sha256, decoded.to_pylist())]}
        return out | {"ids": by_text(ids), "decoded": decoded}

    columns = "ids_sha256 string, decoded_sha256 string" if digest else "token_ids array<int>, decoded string"
    return map_slices(documents.select("doc_id", "text"), transform, f"n_tokens long, {columns}", max_bytes=SLICE_BYTES)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One compiled automaton for each Python worker; its tables serve all tasks that the worker runs."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]
