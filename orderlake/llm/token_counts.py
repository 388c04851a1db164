"""Token counts under a sentencepiece model.

Short texts are encoded as they are. A long one is encoded in overlapping chunks,
so memory follows the chunk, not the text. Two neighbouring chunks are joined after
a token that both have at the same bytes: whether byte pair encoding puts a border
between two tokens depends on these two alone, so the tokens of the left chunk up to
the shared one, then those of the right chunk, are the tokens of the whole text.
Where an overlap has no shared token, it is doubled, up to the text's end if need be.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from orderlake.llm.words import map_slices, text_bytes

CHUNK_BYTES = 32 << 10
OVERLAP_BYTES = 1 << 10


def _char_start(text: bytes, at: int) -> int:
    """The position itself, or the start of the character that it lies in."""
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return min(at, len(text))


def _tokens(model: SentencePieceProcessor, text: bytes, begin: int, end: int) -> list[tuple[int, int, int]]:
    """Where each token of text[begin:end] begins and ends in the text, and its id."""
    made = model.encode_as_offset_mapping(text[begin:end])
    return [(begin + left, begin + right, number) for (left, right), number in zip(made["offsets"], made["ids"])]


def _shared(left: list[tuple[int, int, int]], right: list[tuple[int, int, int]]) -> tuple[int, int] | None:
    """The places of the last token that both lists have, or None.

    The right chunk's first character carries a word start that the text may not have.
    Tokens without bytes of their own are parts of a character and no place to join.
    """
    if not right:
        return None
    start = right[0][0]
    places = {token: i for i, token in enumerate(right) if start < token[0] < token[1]}
    for i in range(len(left) - 1, -1, -1):
        if left[i][0] <= start:
            return None
        if left[i] in places:
            return i, places[left[i]]
    return None


def count_long(model: SentencePieceProcessor, text: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """The number of tokens of a text, encoded chunk by chunk."""
    total, counted, joint = 0, 0, None
    begin, end = 0, _char_start(text, chunk + overlap)
    tokens = _tokens(model, text, 0, end)
    while end < len(text):
        following = _char_start(text, begin + max(chunk, 4))
        right_end = _char_start(text, following + chunk + overlap)
        right, width = _tokens(model, text, following, right_end), overlap
        while (shared := _shared(tokens[counted:], right)) is None and end < len(text):
            width *= 2
            end = _char_start(text, following + width)
            if end > right_end:
                right_end = _char_start(text, end + chunk)
                right = _tokens(model, text, following, right_end)
            tokens = _tokens(model, text, begin, end)
            if joint is not None:
                if joint not in tokens:  # more context moved the last border: only the whole text can tell
                    return len(model.encode(text))
                counted = tokens.index(joint) + 1
        if shared is None:
            break
        total, joint = total + shared[0] + 1, right[shared[1]]
        begin, end, tokens, counted = following, right_end, right, shared[1] + 1
    return total + len(tokens) - counted


def count_tokens(documents: DataFrame, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> DataFrame:
    """Each document's doc_id, n_bytes (UTF-8) and n_tokens; model is the content of a .model file.

    A null text is empty and has no tokens. Repeated rows count each by itself, and
    an empty table gives an empty one. Other columns are left out. Strings that look
    like special tokens are ordinary text.
    """
    loaded = []

    def count(part: pa.RecordBatch) -> dict[str, object]:
        if not loaded:
            loaded.append(SentencePieceProcessor(model_proto=model))
        data, offsets = text_bytes(part.column("text"))
        texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        short = iter(loaded[0].encode([x for x in texts if len(x) <= chunk + overlap], num_threads=1))
        counts = [len(next(short)) if len(x) <= chunk + overlap else count_long(loaded[0], x, chunk, overlap) for x in texts]
        return {"n_bytes": [len(x) for x in texts], "n_tokens": counts}

    return map_slices(documents, count, "n_bytes long, n_tokens long")
