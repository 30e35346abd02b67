"""Byte-pair encoding and decoding of whole texts, split at forced boundaries.

A merge can only join bytes that stand side by side inside some vocabulary
token. Where two neighbouring bytes of a text occur in no token, every
encoding has a cut, so the fragments between such cuts are encoded on their own
and their ids concatenated. Text repeats its fragments (words, mostly), so a
worker encodes each distinct fragment once and looks the rest up.

Ids travel as packed little-endian unsigned 32-bit integers in a binary column:
four bytes a token, ready to be written as training shards.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm.wordscan import freed
from tripleaudit.sources.tables import read_table

#: Memory for fragments, in bytes, beyond which a worker starts afresh.
REMEMBERED_BYTES = 16 << 20
#: Longer fragments, such as whole texts without spaces, hardly recur and are not remembered.
LONGEST_REMEMBERED = 256

#: What Python needs for an entry besides its bytes, about.
_ENTRY_BYTES = 150

_SPACE = (9, 10, 11, 12, 13, 32)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that print as themselves keep their character; the others take the
    characters from code point 256 on, in byte order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ForcedBoundaryCodec:
    """Encodes and decodes texts with one byte-level BPE tokenizer definition (its JSON text)."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level BPE without normalizer and prefix space can be split at byte pairs")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        symbols = byte_symbols()
        self.pieces = [b""] * (1 + max([*spec["model"]["vocab"].values(), *self.added.values()]))
        for token, i in spec["model"]["vocab"].items():
            self.pieces[i] = bytes(symbols[c] for c in token)
        self.cuts = forced_boundaries(self.pieces)
        for token, i in self.added.items():
            self.pieces[i] = token.encode()
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def fragments(self, text: bytes) -> list[bytes]:
        """The text cut at every forced boundary that is also safe for the tokenizer's word pattern."""
        if len(text) < 2:
            return [text] if text else []
        data = np.frombuffer(text, dtype=np.uint8)
        at = (np.flatnonzero(self.cuts[data[:-1], data[1:]]) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *at], [*at, len(text)])]

    def _plain(self, text: bytes) -> bytes:
        cut = self.fragments(text)
        known = self.known
        new = [f for f in dict.fromkeys(cut) if f not in known]
        found = self.tokenizer.encode_batch_fast([f.decode() for f in new], add_special_tokens=False) if new else []
        for fragment, encoding in zip(new, found):
            known[fragment] = np.array(encoding.ids, dtype="<u4").tobytes()
        ids = b"".join([known[f] for f in cut])
        for fragment in new:
            if len(fragment) > LONGEST_REMEMBERED:
                del known[fragment]
            else:
                self.known_bytes += len(fragment) + len(known[fragment]) + _ENTRY_BYTES
        if self.known_bytes > REMEMBERED_BYTES:
            known.clear()
            self.known_bytes = 0
        return ids

    def encode(self, text: str) -> bytes:
        """The packed ids of a text; the strings of added tokens get those tokens' ids."""
        if not self.added_pattern or not self.added_pattern.search(text):
            return self._plain(text.encode())
        return b"".join(
            np.array([self.added[part]], dtype="<u4").tobytes() if part in self.added else self._plain(part.encode())
            for part in self.added_pattern.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become the replacement character."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


def forced_boundaries(pieces: list[bytes]) -> np.ndarray:
    """A 256 x 256 table: whether a text is cut between a byte and the next.

    A pair is a forced boundary if no token holds it. Of those, the ones kept
    start a new character and leave the word pattern's matches alone: it looks
    ahead from white space to what follows, and an apostrophe may start a
    contraction, so there is no cut behind white space (but for more white
    space) or before an apostrophe.
    """
    held = np.zeros((256, 256), dtype=bool)
    for piece in pieces:
        data = np.frombuffer(piece, dtype=np.uint8)
        held[data[:-1], data[1:]] = True
    safe = np.zeros((256, 256), dtype=bool)
    safe[33:127, :] = True
    safe[:, 0x80:0xC0] = False
    safe[:, ord("'")] = False
    safe[:, _SPACE] = True
    return safe & ~held


@lru_cache(maxsize=2)
def _codec(definition: str) -> ForcedBoundaryCodec:
    return ForcedBoundaryCodec(definition)


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default that of ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, definition: str) -> Column:
    """Packed token ids of each text. A null or empty text has no tokens (an empty value)."""

    @F.arrow_udf("binary")
    def packed_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for batch in freed(texts):
            yield pa.array((codec.encode(t.as_py() or "") for t in batch), pa.binary(), size=len(batch))

    return packed_ids(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of packed token ids, special tokens included. Null or empty ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for batch in freed(packed):
            yield pa.array((codec.decode(p.as_py() or b"") for p in batch), pa.string(), size=len(batch))

    return text_of(ids)


def round_trip(text: Column, definition: str) -> Column:
    """A struct of each text's packed ``token_ids`` and the ``decoded`` text that they stand for.

    Both directions run in one worker, which holds the vocabulary once.
    """

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def there_and_back(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for batch in freed(texts):
            ids = pa.array((codec.encode(t.as_py() or "") for t in batch), pa.binary(), size=len(batch))
            decoded = pa.array((codec.decode(i.as_py()) for i in ids), pa.string(), size=len(batch))
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return there_and_back(text)


def n_tokens(ids: Column) -> Column:
    """How many tokens packed ids hold."""
    return F.octet_length(ids).cast("long") / F.lit(4)


def encoded_documents(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """The documents with ``token_ids`` (packed), ``n_tokens`` and the ``decoded`` text.

    Columns of those names are replaced.
    """
    both = round_trip(F.col("text"), definition or read_definition())
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("token_ids", "n_tokens", "decoded")]
    return docs.select(F.struct("*").alias("doc"), both.alias("both")).select(
        *kept, "both.token_ids", n_tokens(F.col("both.token_ids")).cast("long").alias("n_tokens"), "both.decoded"
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; one row per document with digests of ids and text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encoded_documents(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
