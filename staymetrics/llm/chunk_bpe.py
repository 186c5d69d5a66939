"""Byte-pair encoding and decoding that encodes text shared by documents once.

A rolling hash over the last bytes cuts each text into chunks, so equal passages give equal chunks
wherever they stand. A task encodes each distinct chunk once. A cut may fall inside a token, so the
joins are repaired: the text around a cut is encoded anew from the last place before it to the first
place after it where both sides must agree, namely a single space between a visible character and
an ASCII letter. The split pattern of byte-level BPE always begins a new piece there, whatever
surrounds it. Where a chunk has no such place, the repaired stretch grows into the next chunk.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from staymetrics.llm.words import rolling_hashes, text_blocks, text_bytes

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CHUNK_BYTES = 1024
_HASHED_BYTES = 16
_AGREED = re.compile(r"(?<=\S) (?=\S)")


class ChunkEncoder:
    """Encoder and decoder for a byte-level vocabulary given as ranks (base64 token and id a line).

    ``max_chunks`` bounds the memory for chunks already encoded; beyond it they are forgotten.
    """

    def __init__(self, ranks: bytes, max_chunks: int = 20_000):
        import tiktoken

        vocabulary = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        special = {END_OF_TEXT: len(vocabulary)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=vocabulary, special_tokens=special)
        self._bytes = dict(zip(vocabulary.values(), vocabulary, strict=True)) | {len(vocabulary): END_OF_TEXT.encode()}
        self._chunks: dict[str, tuple[str, np.ndarray | None, str]] = {}
        self._max_chunks = max_chunks

    def _ids(self, text: str) -> np.ndarray:
        if END_OF_TEXT in text:
            return np.array(self._encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

    def _chunk(self, text: str) -> tuple[str, np.ndarray | None, str]:
        """Text before the first agreed place, ids up to the last one, and the text after it."""
        known = self._chunks.get(text)
        if known is None:
            first, last = _AGREED.search(text), text.rfind(" ")
            while first and not _AGREED.match(text, last):
                last = text.rfind(" ", 0, last)
            known = (text[: first.start()], self._ids(text[first.start() : last]), text[last:]) if first else (text, None, "")
            if len(self._chunks) >= self._max_chunks:
                self._chunks.clear()
            self._chunks[text] = known
        return known

    def encode(self, chunks: list[str]) -> np.ndarray:
        """Ids of one text given as its chunks."""
        ids, open_text = [np.zeros(0, np.uint32)], ""
        for chunk in chunks:
            head, core, tail = self._chunk(chunk)
            open_text += head
            if core is not None:
                ids += [self._ids(open_text), core]
                open_text = tail
        return np.concatenate([*ids, self._ids(open_text)])

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text in order; null counts as empty."""
        for chunks in cut_chunks(texts):
            yield self.encode(chunks)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode(errors="replace")


def cut_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Each text as content-defined chunks of about ``CHUNK_BYTES``, cut between characters."""
    for block in text_blocks([pa.record_batch([texts], ["text"])]):
        data, at = text_bytes(block["text"])
        cuts = np.flatnonzero(rolling_hashes(data, _HASHED_BYTES) % np.uint64(CHUNK_BYTES) == 0) + _HASHED_BYTES
        cuts = cuts[cuts < len(data)]
        cuts = cuts[data[cuts] & 0xC0 != 0x80]
        places, raw = np.searchsorted(cuts, at, side="right"), data.tobytes()
        for row in range(len(block)):
            edges = [int(at[row]), *cuts[places[row] : places[row + 1]].tolist(), int(at[row + 1])]
            yield [raw[a:b].decode() for a, b in zip(edges, edges[1:], strict=False)]


def encode_column(text: Column | str, ranks_file: str) -> Column:
    """Token ids (array of int) of a text column; null counts as empty."""
    ranks = _read(ranks_file)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(ranks)
        for texts in batches:
            ids = list(encoder.encode_all(texts))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32))

    return encode(text)


def decode_column(ids: Column | str, ranks_file: str) -> Column:
    """The text of a column of token ids; null stays null."""
    ranks = _read(ranks_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(ranks)
        for rows in batches:
            yield pa.array([None if r is None else encoder.decode(r) for r in rows.to_pylist()], pa.string())

    return decode(ids)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
