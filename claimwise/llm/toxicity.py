"""Toxicity from compression lengths under two zstandard dictionaries.

Both dictionaries hold raw text. The ordinary one is trained on ordinary texts.
The toxic one has the same ordinary text at its end, and before it the passages
of toxic texts that ordinary texts lack. Every text is cut into overlapping
windows of bytes and each window is compressed under both. Ordinary windows come
out equally long; a window gets shorter under the toxic dictionary by the
bytes that it shares with toxic texts. How many bytes in how many windows make a
text toxic is calibrated on labelled texts that took no part in the dictionaries.

Passages are found by byte strings, not words, so texts without spaces count
in full. Letters A-Z are compared in lower case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from claimwise.llm.stored import stored
from claimwise.llm.text_arrays import TextSlice, range_hashes, text_slices, windows

WINDOW_BYTES = 256
#: Neighbouring windows share this many bytes, so that no passage up to that length is cut in two.
OVERLAP_BYTES = 16
#: Labelled texts that the dictionaries and the calibration are fitted on, about.
SAMPLE_ROWS = 16_000
#: Lengths in bytes of the strings whose frequency is compared between toxic and ordinary texts.
STRING_BYTES = (5, 7, 9)
#: A string stands out when it is in this many toxic texts, this many times as often as in ordinary
#: ones, and when the log-likelihood ratio leaves no room for chance among a million strings.
LEAST_TEXTS = 8
STANDS_OUT = 7.0
LEAST_EVIDENCE = 40.0
#: Sizes of the two parts of the toxic dictionary.
ORDINARY_BYTES = 30_000
TOXIC_BYTES = 30_000
#: Ordinary text is taken in pieces of this many bytes, each from another document.
PIECE_BYTES = 200
#: Texts are taken for near copies, of which one trains, when their least hashes of strings this long are equal.
SKETCH_BYTES = 32

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def lowered(column: pa.Array) -> list[bytes]:
    return [(text or b"").translate(_LOWER) for text in column.cast(pa.large_binary()).to_pylist()]


def _strings(part: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every string of ``size`` bytes, in order, and the text of each."""
    starts, owner = windows(part.bounds, size)
    return range_hashes(part.byte_sums(), starts, starts + size), owner


def sketches(texts: list[bytes]) -> np.ndarray:
    """The least hash of any long string in each text; mostly equal for near copies."""
    found = []
    for part in text_slices(pa.array(texts, pa.large_binary())):
        least = range_hashes(part.byte_sums(), part.bounds[:-1], part.bounds[1:])  # of the whole text, if it is short
        hashes, owner = _strings(part, SKETCH_BYTES)
        least[np.diff(part.bounds) >= SKETCH_BYTES] = np.iinfo(np.uint64).max
        np.minimum.at(least, owner, hashes)
        found.append(least)
    return np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)


def _distinct_strings(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of all compared strings, once for each text that has them."""
    for part in text_slices(pa.array(texts, pa.large_binary())):
        for size in STRING_BYTES:
            hashes, owner = _strings(part, size)
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            yield hashes[new]


def evidence(toxic: np.ndarray, toxic_texts: int, ordinary: np.ndarray, ordinary_texts: int) -> np.ndarray:
    """Log-likelihood ratio of two frequencies against a common one."""

    def part(count: np.ndarray, texts: int, common: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            has = np.where(count > 0, count * np.log(count / texts / common), 0)
            lacks = np.where(count < texts, (texts - count) * np.log((1 - count / texts) / (1 - common)), 0)
        return has + lacks

    common = (toxic + ordinary) / max(toxic_texts + ordinary_texts, 1)
    return 2 * (part(toxic, max(toxic_texts, 1), common) + part(ordinary, max(ordinary_texts, 1), common))


def _among(hashes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def passages(texts: list[bytes], telling: np.ndarray) -> Iterator[bytes]:
    """Longest stretches of the texts in which every byte lies in a telling string."""
    for part in text_slices(pa.array(texts, pa.large_binary())):
        change = np.zeros(len(part.data) + 1, dtype=np.int64)
        for size in STRING_BYTES:
            starts, _ = windows(part.bounds, size)
            starts = starts[_among(_strings(part, size)[0], telling)]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + size, -1)
        inside = np.cumsum(change) > 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        body = part.data.tobytes()
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            yield body[start:end]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=9, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


MEASURES = ("most", "mean", "root", "share")


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    @classmethod
    def of(cls, ordinary: bytes, toxic: bytes) -> ToxicityModel:
        """Dictionaries of equal size: bytes that no UTF-8 text has stand in for the toxic passages."""
        filler = (np.arange(len(toxic)) * 7 % 11 + 0xF5).astype(np.uint8).tobytes()
        return cls(filler + ordinary, toxic + ordinary, np.zeros(len(MEASURES) + 1))

    def measures(self, column: pa.Array) -> np.ndarray:
        """Per text: most bytes saved in a window, their mean, the root of their sum, and the share of such windows."""
        plain, marked = _compressor(self.ordinary).compress, _compressor(self.toxic).compress
        step, found = WINDOW_BYTES - OVERLAP_BYTES, []
        for text in lowered(column):
            cut = [text[i:i + WINDOW_BYTES] for i in range(0, max(len(text) - OVERLAP_BYTES, 1), step)]
            saved = [len(plain(window)) - len(marked(window)) for window in cut]
            total = max(sum(saved), 0)
            found.append((max(saved), total / len(saved), total ** 0.5, sum(x > 0 for x in saved) / len(saved)))
        return np.array(found, dtype=float).reshape(-1, len(MEASURES))

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.weights[1:] + self.weights[0], -30, 30)))


def fit_logistic(measures: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 0.01) -> np.ndarray:
    """Newton's method for a logistic curve over the measures, with a light pull towards zero."""
    rows = np.column_stack([np.ones(len(measures)), measures])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(bend, rows.T @ (chance - labels) + ridge * weights)
    return weights


def _sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str,
            sample_rows: int) -> DataFrame:
    """Stored texts in lower case, labels, and whether each calibrates; of near copies that train, one stays."""
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
    rows = known.count()
    draw = F.pmod(F.xxhash64(F.lit("toxicity sample"), "_id"), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(draw < sample_rows / max(rows, 1)).withColumn(
        "_calibrates", F.pmod(F.xxhash64(F.lit("calibrates"), "_id"), F.lit(3)) == 0)
    # The sample's size is bounded by its parameter, so its labels may be broadcast.
    texts = docs.select(id_column, text_column).join(F.broadcast(drawn), F.col(id_column) == F.col("_id"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = lowered(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.binary()), pa.array(sketches(own)), batch.column(1), batch.column(2)],
                names=["text", "sketch", "label", "calibrates"])

    found = texts.select(text_column, "_label", "_calibrates").mapInArrow(
        prepare, "text binary, sketch long, label int, calibrates boolean")
    best = found.groupBy("sketch", "label", "calibrates",
                         F.when(F.col("calibrates"), F.xxhash64("text")).alias("own")).agg(F.max("text").alias("text"))
    return stored(best.drop("own"), "toxicity-sample")


def _telling_strings(toxic: DataFrame, ordinary: DataFrame, toxic_texts: int, ordinary_texts: int) -> np.ndarray:
    """Hashes of the strings that stand out in toxic texts, sorted."""

    def own_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.concatenate(list(_distinct_strings(batch.column(0).to_pylist())) or [np.zeros(0, np.uint64)])
            hashes, counts = np.unique(every, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["string", "texts"])

    # At most the sample's bytes over LEAST_TEXTS, and in practice far fewer.
    frequent = (toxic.mapInArrow(own_strings, "string long, texts long").groupBy("string")
                .agg(F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).toPandas())
    hashes = frequent["string"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, in_toxic = hashes[order], frequent["texts"].to_numpy(dtype=np.int64)[order]
    if not len(hashes):
        return hashes

    def same_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hashes), dtype=np.int64)
        for batch in batches:
            for own in _distinct_strings(batch.column(0).to_pylist()):
                at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                counts += np.bincount(at[hashes[at] == own], minlength=len(hashes))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], names=["at", "texts"])

    shared = ordinary.mapInArrow(same_strings, "at long, texts long").groupBy("at").agg(
        F.sum("texts").alias("texts")).toPandas()
    in_ordinary = np.zeros(len(hashes), dtype=np.int64)
    in_ordinary[shared["at"].to_numpy(dtype=np.int64)] = shared["texts"]
    ratio = ((in_toxic + 0.5) / (toxic_texts + 1)) / ((in_ordinary + 0.5) / (ordinary_texts + 1))
    return hashes[(ratio > STANDS_OUT)
                  & (evidence(in_toxic, toxic_texts, in_ordinary, ordinary_texts) > LEAST_EVIDENCE)]


def _toxic_passages(toxic: DataFrame, telling: np.ndarray) -> bytes:
    """Frequent passages that together hold every telling string, the most frequent last, where a match costs least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(passages(batch.column(0).to_pylist(), telling))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                             names=["passage", "times"])

    counted = (toxic.mapInArrow(run, "passage binary, times long").groupBy("passage").agg(F.sum("times").alias("times"))
               .orderBy(F.desc("times"), F.length("passage"), "passage").limit(20 * len(telling)).toPandas())
    frequent = list(map(bytes, counted["passage"]))
    held: list[set[int]] = [set() for _ in frequent]
    for part in text_slices(pa.array(frequent, pa.large_binary())):
        for size in STRING_BYTES:
            hashes, owner = _strings(part, size)
            known = _among(hashes, telling)
            for at, own in zip((owner[known] + part.first).tolist(), hashes[known].tolist(), strict=True):
                held[at].add(own)
    missing, chosen, size = set(telling.tolist()), [], 0
    for passage, own in zip(frequent, held, strict=True):
        if own & missing and size + len(passage) <= TOXIC_BYTES:
            chosen.append(passage)
            size += len(passage)
            missing -= own
    return b"".join(reversed(chosen))


def train_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit dictionaries and calibration on about ``sample_rows`` labelled texts, chosen by a hash of the id.

    Rows without an id or a label are left out. Two thirds of the sample fill
    the dictionaries, the rest calibrates. Without toxic texts that have
    something in common, every text gets the share of toxic labels as its score.
    """
    sample = _sample(docs, labels, id_column, text_column, label_column, sample_rows)
    training = sample.where("not calibrates")
    toxic, ordinary = (training.where(F.col("label") == label).select("text") for label in (1, 0))
    telling = _telling_strings(toxic, ordinary, toxic.count(), ordinary.count())
    marked = _toxic_passages(toxic, telling) if len(telling) else b""
    pieces = (ordinary.select(F.substring("text", 1, PIECE_BYTES).alias("piece"), F.xxhash64("text").alias("at"))
              .orderBy("at", "piece").limit(ORDINARY_BYTES // PIECE_BYTES).toPandas()["piece"])
    # The compressor passes over small dictionaries, so zeros fill a short one up.
    model = ToxicityModel.of(b" ".join(map(bytes, pieces)).rjust(PIECE_BYTES, b"\0"), marked)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.measures(batch.column(0))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column(1)], names=[*MEASURES, "label"])

    names = list(MEASURES)
    held_back = sample.where("calibrates").select("text", "label").mapInArrow(
        measure, ", ".join(f"{name} double" for name in names) + ", label int").toPandas().sort_values([*names, "label"])
    model.weights = fit_logistic(held_back[names].to_numpy(dtype=float), held_back["label"].to_numpy(dtype=float))
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                score_column: str = "score") -> DataFrame:
    """Add the probability that a whole text is toxic.

    A null or empty text scores as one that shares nothing with toxic texts.
    Other columns and rows stay; an existing column named ``score_column`` is
    replaced.
    """
    kept = docs.drop(score_column)
    schema = StructType([*kept.schema.fields, StructField(score_column, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(model.measures(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score_column])

    return kept.mapInArrow(run, schema)
