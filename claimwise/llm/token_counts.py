"""Token counts of whole texts, as a byte-level BPE tokenizer file gives them.

Huge texts are encoded in overlapping chunks. Two neighbouring chunks are
spliced where both have a token boundary before a single space between two
letters: the split pattern always starts a piece there, so neither the tokens
before it nor those after it depend on what lies beyond. If the overlap holds
no such place, it is widened until it does or the text ends.

Other texts are cut wherever the split pattern must begin a new piece, and each
distinct piece is encoded once per worker. Natural text repeats most of its words, which makes this
several times faster than encoding every text anew, with the same counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

#: Texts beyond this length are encoded in overlapping chunks.
HUGE_CHARS = 65_536
CHUNK_CHARS = 8_192
OVERLAP_CHARS = 128
#: Pieces whose counts a worker remembers; it starts afresh beyond that.
REMEMBERED_PIECES = 1_000_000

#: Pieces that the split pattern never joins: mostly a run of Latin letters with the space before it. What stands
#: between two runs is a piece too, and takes the next word in where a contraction, another script's letters or
#: white space could belong together with it.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PIECE = re.compile(rf" ?[{_LATIN}]++(?!\w)|(?:[^{_LATIN} ]| (?![{_LATIN}]))+(?:(?:(?<=[\w'])|(?<=\s\s))\S*)?| ?\S+")


def _boundaries(text: str, start: int, offsets: list[tuple[int, int]]) -> dict[int, int]:
    """Tokens before each proven boundary, by its position in the whole text."""
    found = {}
    for before, (first, _) in enumerate(offsets):
        at = start + first
        if text[at] != " ":  # offsets may leave a token's leading space out
            at -= 1
        if at > start and text[at] == " " and text[at - 1].isalpha() and text[at + 1:at + 2].isalpha():
            found.setdefault(at, before)
    return found


def count_by_chunks(tokenizer: Tokenizer, text: str, chunk_chars: int = CHUNK_CHARS,
                    overlap_chars: int = OVERLAP_CHARS) -> int:
    """Tokens of a long text from overlapping chunks spliced at common proven boundaries."""

    def encoded(start: int, end: int):
        result = tokenizer.encode(text[start:end], add_special_tokens=False)
        return len(result.ids), _boundaries(text, start, result.offsets)

    total, start, end = 0, 0, min(chunk_chars, len(text))
    count, bounds = encoded(start, end)
    skipped = 0  # tokens of the current chunk that the chunk before it has counted
    while end < len(text):
        overlap = overlap_chars
        while True:
            next_start = max(start, end - overlap)
            next_end = min(next_start + max(chunk_chars, 2 * overlap), len(text))
            next_count, next_bounds = encoded(next_start, next_end)
            common = [at for at in next_bounds if at in bounds and bounds[at] >= skipped]
            if common:
                cut = common[len(common) // 2]
                total += bounds[cut] - skipped
                start, end, count, skipped = next_start, next_end, next_count, next_bounds[cut]
                bounds = next_bounds
                break
            if next_start == start:  # the whole chunk has no boundary: encode it again with more text after it
                end = min(end + (end - start), len(text))
                count, bounds = encoded(start, end)
                break
            overlap *= 2
    return total + count - skipped


class _Counter:
    """Counts tokens of texts and remembers the counts of their pieces."""

    def __init__(self, tokenizer_file: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if any(token in text for token in self.added):  # the library takes these out before it splits the rest
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if len(text) > HUGE_CHARS:
            return count_by_chunks(self.tokenizer, text)
        return self._sum(_PIECE.findall(text))

    def _sum(self, pieces: list[str]) -> int:
        known = self.known
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            pass
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        new = list({piece for piece in pieces if piece not in known})
        known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        return sum(map(known.__getitem__, pieces))


@lru_cache(maxsize=1)
def _counter(tokenizer_file: bytes) -> _Counter:
    return _Counter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: bytes, text_column: str = "text",
                 count_column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text under a byte-level BPE tokenizer.

    ``tokenizer_file`` is the content of a ``tokenizers`` JSON file. No begin,
    end or other special tokens are added, nothing is cut or padded. A null
    or empty text has none. Other columns and rows stay as they are; an
    existing column named ``count_column`` is replaced.
    """
    kept = docs.drop(count_column)
    schema = StructType([*kept.schema.fields, StructField(count_column, LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(text_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             names=[*batch.schema.names, count_column])

    return kept.mapInArrow(run, schema)
