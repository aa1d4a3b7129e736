"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows, the
strongest answer of each filter in a window goes to a softmax over languages,
and a document's languages are averaged over all its windows. Training is plain
numpy on a bounded sample of labelled texts; scoring runs in Arrow batches.

The network can also learn what no language looks like, from scrambled copies
of the same texts, and then rejects a text that is mostly like those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimwise.llm.text_arrays import text_slices

WINDOW = 256
WIDEST = 4
#: Labelled texts per language that are used for training, about, and windows taken from each.
SAMPLE_PER_LANGUAGE = 1_500
WINDOWS_PER_TEXT = 2
#: A doubtful text is judged once more by pieces of so many bytes, so that a few odd words cannot decide alone ...
PIECE = 24
#: ... and rejected if this share of it looks scrambled. One piece more counts as readable, as short texts prove little.
LEAST_SCRAMBLED = 0.7
#: The code for texts without a single letter, and for those that look like no known language.
UNDETERMINED = "und"


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that cover every text, padded with zeros, with their owner and length in bytes."""
    step = WINDOW - WIDEST + 1
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(-(-(lengths - WIDEST + 1) // step), 1), 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[:-1][owner] + nth * step
    sizes = np.minimum(bounds[1:][owner] - starts, WINDOW)
    at = starts[:, None] + np.arange(WINDOW)
    cut = np.where(np.arange(WINDOW) < sizes[:, None], data[np.minimum(at, max(len(data) - 1, 0))], 0)
    return cut.astype(np.uint8), owner, sizes


def varied(cut: np.ndarray, seed: int = 7) -> np.ndarray:
    """Windows of which half are cut off early and an eighth is in capitals, as short and shouted texts are."""
    random = np.random.default_rng(seed)
    changed = cut.copy()
    ends = random.integers(20, WINDOW, len(cut))
    changed[(np.arange(WINDOW) >= ends[:, None]) & (np.arange(len(cut)) % 2 == 1)[:, None]] = 0
    changed[((changed >= 97) & (changed <= 122)) & (np.arange(len(cut)) % 8 < 1)[:, None]] -= 32
    return changed


def scrambled(cut: np.ndarray, seed: int = 7) -> np.ndarray:
    """Copies of windows whose letters no longer read as any language; all other bytes stay.

    By turns, a window's letters change places, or become random lower-case
    letters, random letters of both cases, or random bytes of letters beyond ASCII.
    """
    random = np.random.default_rng(seed)
    letters = np.array([chr(i).isalpha() or i > 127 for i in range(256)])
    kinds = [None, np.arange(97, 123), np.r_[65:91, 97:123], np.arange(128, 245)]
    changed = cut.copy()
    for i, row in enumerate(changed):
        at, kind = np.flatnonzero(letters[row]), kinds[random.integers(len(kinds))]
        row[at] = random.permutation(row[at]) if kind is None else random.choice(kind, len(at))
    return changed


@dataclass
class ByteNetwork:
    """Byte vectors, filters (``WIDEST`` bytes each, narrower ones end in zeros) and the softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], dimensions: int = 6, per_width: int = 8, seed: int = 7) -> ByteNetwork:
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        network = cls(languages, draw(256, dimensions), draw(WIDEST * dimensions, 3 * per_width),
                      np.zeros(3 * per_width, np.float32), draw(3 * per_width, len(languages)),
                      np.zeros(len(languages), np.float32))
        network.filters *= network.mask
        return network

    @property
    def mask(self) -> np.ndarray:
        width = np.repeat([2, 3, 4], self.filters.shape[1] // 3)
        row = np.arange(len(self.filters)) // self.vectors.shape[1]
        return (row[:, None] < width).astype(np.float32)

    def pooled(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of every filter in every window."""
        spread = self.vectors[cut]
        places = cut.shape[1] - WIDEST + 1
        patches = np.concatenate([spread[:, i:i + places] for i in range(WIDEST)], axis=2)
        answers = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(len(cut), places, -1)
        return answers.max(axis=1) + self.offsets, answers

    def probabilities(self, cut: np.ndarray, batch: int = 64) -> np.ndarray:
        found = [np.zeros((0, len(self.languages)), np.float32)]
        for i in range(0, len(cut), batch):
            found.append(_softmax(np.maximum(self.pooled(cut[i:i + batch])[0], 0) @ self.weights + self.biases))
        return np.concatenate(found)

    def rejects(self, text: np.ndarray) -> bool:
        """Whether most pieces of a text look like scrambled ones."""
        cut = np.pad(np.pad(text, (0, -len(text) % PIECE)).reshape(-1, PIECE), ((0, 0), (0, WIDEST)))
        sizes = np.minimum(len(text) - np.arange(len(cut)) * PIECE, PIECE)
        found = self.probabilities(cut)[:, self.languages.index(UNDETERMINED)] @ sizes
        return bool(found >= LEAST_SCRAMBLED * (len(text) + PIECE))

    def train(self, cut: np.ndarray, labels: np.ndarray, passes: int = 6, batch: int = 64, rate: float = 0.01,
              seed: int = 7) -> None:
        """Adam on cross-entropy; only the place where a filter answered most strongly gets a gradient."""
        random = np.random.default_rng(seed)
        names = ("vectors", "filters", "offsets", "weights", "biases")
        first, second = ({name: np.zeros_like(getattr(self, name)) for name in names} for _ in range(2))
        mask, dimensions, step = self.mask, self.vectors.shape[1], 0
        for _ in range(passes):
            order = random.permutation(len(cut))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                part = cut[rows]
                top, answers = self.pooled(part)
                active = np.maximum(top, 0)
                error = _softmax(active @ self.weights + self.biases)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights.T) * (top > 0)
                at = answers.argmax(axis=1)
                seen = part[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(WIDEST)]
                patches = self.vectors[seen].reshape(len(rows), at.shape[1], -1)
                vectors = np.zeros_like(self.vectors)
                np.add.at(vectors, seen.reshape(-1),
                          (back[:, :, None] * self.filters.T[None]).reshape(-1, dimensions))
                slopes = {"vectors": vectors, "filters": np.einsum("nf,nfp->pf", back, patches) * mask,
                          "offsets": back.sum(axis=0), "weights": active.T @ error, "biases": error.sum(axis=0)}
                step += 1
                for name, slope in slopes.items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.001 * (slope * slope - second[name])
                    moved = first[name] / (1 - 0.9 ** step)
                    getattr(self, name)[...] -= rate * moved / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)


def _softmax(values: np.ndarray) -> np.ndarray:
    grown = np.exp(values - values.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE,
                  rejecting: bool = False) -> ByteNetwork:
    """Train on about ``per_language`` texts of each language, chosen by a hash of the id.

    Rows without text or label are left out. At most ``WINDOWS_PER_TEXT``
    windows of a text come to the driver. With ``rejecting``, ``und`` is one
    more language, learned from scrambled windows. Without any labelled text,
    the network knows ``und`` only.
    """
    rows = labelled.where(F.col(label_column).isNotNull() & (F.length(text_column) > 0))
    counts = {r[0]: r[1] for r in rows.groupBy(label_column).count().collect()}  # one row per language
    if not counts:
        return ByteNetwork.fresh([UNDETERMINED])
    draw = F.pmod(F.xxhash64(F.lit("language sample"), id_column), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, per_language / n)])
    chosen = rows.where(draw < share[F.col(label_column)]).select(text_column, label_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                cut, owner, _ = cut_windows(part.data, part.bounds)
                nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
                total = np.bincount(owner, minlength=part.count)[owner]
                taken = nth % np.maximum(total // WINDOWS_PER_TEXT, 1) == 0
                taken &= nth // np.maximum(total // WINDOWS_PER_TEXT, 1) < WINDOWS_PER_TEXT
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w.tobytes() for w in cut[taken]], pa.binary()),
                     batch.column(1).take(pa.array(part.first + owner[taken]))], names=["cut", "label"])

    sample = chosen.mapInArrow(run, "cut binary, label string").orderBy("label", "cut").toPandas()
    cut, labels = np.frombuffer(b"".join(sample["cut"]), dtype=np.uint8).reshape(-1, WINDOW), sample["label"].to_numpy()
    if rejecting:
        cut = varied(cut)
        copies = scrambled(cut)
        cut, labels = np.concatenate([cut, copies]), np.concatenate([labels, np.full(len(copies), UNDETERMINED)])
    languages = sorted({*counts, UNDETERMINED} if rejecting else counts)
    network = ByteNetwork.fresh(languages)
    network.train(cut, np.searchsorted(languages, labels.astype(str)))
    return network


def has_letter(text_column: str) -> Column:
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, network: ByteNetwork, text_column: str = "text", language_column: str = "lang_pred",
             score_column: str = "score") -> DataFrame:
    """Add the likeliest language of every whole text and its probability, averaged over the text's bytes.

    A text that is null, empty or without a letter gets ``und`` and score 0. So
    does one that a rejecting network finds more like scrambled text than like
    all languages together, so mixtures of languages are safe.
    Other columns and rows stay; existing columns of the two names are replaced.
    """
    kept = docs.drop(language_column, score_column)
    known = np.array([name != UNDETERMINED for name in network.languages])
    schema = StructType([*kept.schema.fields, StructField(language_column, StringType()),
                         StructField(score_column, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = [], []
            for part in text_slices(batch.column(text_column)):
                cut, owner, sizes = cut_windows(part.data, part.bounds)
                weighed = network.probabilities(cut) * sizes[:, None]
                sums = np.zeros((part.count, len(network.languages)))
                np.add.at(sums, owner, weighed)
                sums /= np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
                rejected = np.zeros(part.count, dtype=bool)
                if known.any() and not known.all():
                    for i in np.flatnonzero(sums @ ~known > 0.5):
                        rejected[i] = network.rejects(part.data[part.bounds[i]:part.bounds[i + 1]])
                    sums[:, ~known] = 0
                names += [UNDETERMINED if no else network.languages[i]
                          for no, i in zip(rejected, sums.argmax(axis=1), strict=True)]
                shares += np.where(rejected, 0, np.maximum(sums.max(axis=1), 1e-9)).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()),
                                              pa.array(shares, pa.float64())],
                                             names=[*batch.schema.names, language_column, score_column])

    scored = kept.mapInArrow(run, schema)
    return scored.select(*kept.columns,
                         F.when(has_letter(text_column), F.col(language_column)).otherwise(UNDETERMINED)
                         .alias(language_column),
                         F.when(has_letter(text_column), F.least(score_column, F.lit(1.0))).otherwise(0.0)
                         .alias(score_column))
