"""Byte-level BPE encoding and decoding with a local rank file.

``tiktoken`` encodes each text in one call. A long text is first cut where the
split pattern must start a new piece anyway: before a single space between two
letters. No piece can reach across such a place, so the parts' ids put together
are the ids of the whole text, and no call sees more than ``PART_CHARS``
characters unless the text offers no such place.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 100_000

_SAFE_CUT = re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])")


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a text between two letters with a space between them, at the first such place after ``part_chars``."""
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("local-ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> array:
    ids = array("I")
    for part in safe_parts(text, part_chars):
        ids.extend(encoding.encode_ordinary(part))
    return ids


def read_ranks(path: str) -> bytes:
    """The rank file's content; it is read once, where the job starts, and travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, text_column: str = "text", ids_column: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    All other columns and rows stay as they are; a null or empty text gets no
    ids. Strings that look like special tokens are ordinary text. An existing
    column named ``ids_column`` is replaced.
    """
    kept = docs.drop(ids_column)
    schema = StructType([*kept.schema.fields, StructField(ids_column, BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file, pattern)
        for batch in batches:
            texts = batch.column(text_column)
            ids = [encode(encoding, text.as_py() or "").tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                             names=[*batch.schema.names, ids_column])

    return kept.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, rank_file: bytes, ids_column: str = "token_ids", bytes_column: str = "decoded",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the raw bytes that packed token ids stand for; null ids give no bytes.

    Bytes, not text: ids cut anywhere may end inside a character.
    """
    kept = docs.drop(bytes_column)
    schema = StructType([*kept.schema.fields, StructField(bytes_column, BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file, pattern)
        for batch in batches:
            texts = [encoding.decode_bytes(array("I", ids.as_py() or b"")) for ids in batch.column(ids_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, bytes_column])

    return kept.mapInArrow(run, schema)
