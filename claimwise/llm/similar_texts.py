"""Groups of near-duplicate texts: an exact size-aware join on the Jaccard similarity of five-word shingles.

Two sets can only be similar enough if they agree on some of their rarest
shingles. Large sets look for partners in inverted lists of single rare
shingles. Small sets have so few rare shingles that all their pairs can be
enumerated, and only sets with a whole pair in common are compared. The size
where the first way becomes cheaper than the second is computed from the sizes
at hand; sets near it take part in both.

Equal sets count as one. In a long list every set is compared with a few hubs
first, and later only with sets that these comparisons left unconnected, so a
large family of near copies costs little more than one comparison per copy.
Long lists that stay unconnected, such as texts made from one template, are cut
into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.components import components
from claimwise.llm.stored import stored
from claimwise.llm.text_arrays import BASE, mix, prefix_sums, range_hashes, text_slices, windows

SHINGLE_WORDS = 5
#: Similarity in percent from which on two texts are linked.
LEAST_PERCENT = 80
#: How often shingles occur is estimated in this many cells, whatever the size of the corpus.
CELL_BITS = 20
SLICES = 32
#: Cost of an entry in an inverted list, which brings sets to compare, against that of an enumerated pair.
LIST_COST = 3
LARGEST_BOUNDARY = 60
#: Lists up to this length are compared completely at once, longer ones with this many hubs first.
SHORT_LIST, HUBS = 8, 4
PAIRS_TOGETHER = 2_000
#: Lists up to this length name their unconnected pairs one by one, longer ones are compared in blocks ...
LISTED_PAIRS = 500
#: ... of about so many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 1_000, 1_000_000
#: Shingles that are counted in one matrix product.
COLUMNS = 2_048
#: Text whose signatures meet in one range, on average.
TEXT_PER_RANGE = 64 << 20


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: the first text, all distinct shingle hashes by text, and where each text's begin.

    Words are compared in lower case. A text with one to four words has its
    whole sequence as its only shingle.
    """
    for part in text_slices(column):
        part = part.lowered()
        starts, ends, first = part.words()
        sums = prefix_sums(range_hashes(part.byte_sums(), starts, ends))
        place, owner = windows(first, SHINGLE_WORDS)
        few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
        hashes = np.concatenate([range_hashes(sums, place, place + SHINGLE_WORDS),
                                 range_hashes(sums, first[few], first[few + 1])])
        owner = np.concatenate([owner, few])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield part.first, hashes[new], np.searchsorted(owner[new], np.arange(part.count + 1))


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(BASE)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def prefix_length(size: np.ndarray, shared: int) -> np.ndarray:
    """How many of its rarest shingles a set must look at so that a similar one has ``shared`` of them in common."""
    return np.minimum(size, size - -(-LEAST_PERCENT * size // 100) + shared)


def leading_length(size: np.ndarray, shared: int) -> np.ndarray:
    """Like ``prefix_length``, but for a partner that is at least as large.

    Two similar sets share so much of the smaller one that their first common
    shingles stand this early in it.
    """
    return np.minimum(size, size - -(-2 * LEAST_PERCENT * size // (100 + LEAST_PERCENT)) + shared)


def boundary(sizes: dict[int, int]) -> int:
    """The largest set size for which pairs are enumerated, at the least total cost."""
    at = np.arange(LARGEST_BOUNDARY + 2)
    rows = np.array([sizes.get(int(size), 0) for size in at], dtype=float)
    pairs = rows * prefix_length(at, 2) * (prefix_length(at, 2) - 1) / 2
    lists = rows * prefix_length(at, 1) * LIST_COST
    # With boundary b, sizes up to b enumerate, and all that may meet a larger set are listed.
    costs = [pairs[:b + 1].sum() + lists[-(-LEAST_PERCENT * (b + 1) // 100):].sum() for b in at[:-1]]
    return int(np.argmin(costs))


def _rarity(docs: DataFrame) -> np.ndarray:
    """How often shingles of each cell occur, over all texts, on a logarithmic scale."""
    width = (1 << CELL_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for _, hashes, _ in shingle_sets(batch.column(0)):
                total += np.bincount((hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(
            [part.astype(np.int32).tobytes() for part in total.reshape(SLICES, width)], pa.binary())],
            names=["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=np.int32).astype(np.int64) for x in table["counts"])
        scaled = (np.log2(1 + total) * 1000).astype(np.uint16)
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([scaled.tobytes()], pa.binary())})

    added = docs.mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(
        add, "slice int, counts binary").orderBy("slice").collect()  # two bytes per cell
    return np.frombuffer(b"".join(row["counts"] for row in added), dtype=np.uint16)


def _signatures(hashes: np.ndarray, first: np.ndarray, rarity: np.ndarray, small: int):
    """Signature hashes, the set each comes from, and whether it can meet a larger set there.

    Signatures are pairs of rare shingles for small sets and single ones for large sets.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    cell = (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    rank = (rarity[cell].astype(np.uint64) << np.uint64(48)) | (mix(hashes) >> np.uint64(16))
    ordered = hashes[np.lexsort((rank, owner))]
    nth = np.arange(len(ordered)) - first[owner]
    listed = -(-LEAST_PERCENT * (small + 1) // 100)
    single = (nth < prefix_length(sizes, 1)[owner]) & (sizes[owner] >= listed)
    found, sets, leads = [ordered[single]], [owner[single]], [(nth < leading_length(sizes, 1)[owner])[single]]
    few = np.flatnonzero((sizes <= small) & (sizes > 1))
    reach = prefix_length(sizes[few], 2)
    for j in range(1, int(reach.max()) if len(few) else 0):
        own = few[reach > j]
        for i in range(j):
            found.append(mix(ordered[first[own] + i] * np.uint64(BASE) + ordered[first[own] + j]))
            sets.append(own)
            leads.append(j < leading_length(sizes[own], 2))
    return np.concatenate(found), np.concatenate(sets), np.concatenate(leads)


def _similar_size(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * np.minimum(a, b) >= LEAST_PERCENT * np.maximum(a, b)


def _distinct_pairs(pairs: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)


def _candidates(table: pa.Table) -> pa.Table:
    """Sets to compare from all lists of one range; long lists are kept for a second look.

    The smaller of two similar sets leads in some list that both are in, so
    pairs and lists without a leading set need no comparison.
    """
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
    hashes, sets, sizes = read("hashes", np.uint64), read("sets", np.int64), read("sizes", np.int32)
    leads = read("leads", np.bool_)
    order = np.lexsort((sets, hashes))
    hashes, sets, sizes, leads = hashes[order], sets[order], sizes[order], leads[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])
    hashes, sets, sizes, leads = hashes[new], sets[new], sizes[new], leads[new]
    begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    lengths = np.diff(np.append(begins, len(hashes)))
    pairs = []
    for i in range(SHORT_LIST - 1):  # the i-th set of every short list with all that follow
        for j in range(i + 1, SHORT_LIST):
            at = begins[(lengths > j) & (lengths <= SHORT_LIST)]
            fits = _similar_size(sizes[at + i], sizes[at + j]) & (leads[at + i] | leads[at + j])
            pairs.append(np.stack([sets[at + i][fits], sets[at + j][fits]], axis=1))
    families: dict[int, list[np.ndarray]] = {}
    long = (lengths > SHORT_LIST) & np.logical_or.reduceat(leads, begins)
    for begin, length in zip(begins[long], lengths[long], strict=True):
        both = np.stack([sets[begin:begin + length], sizes[begin:begin + length]], axis=1)
        families.setdefault(int(sets[begin]), []).append(both)
    kept = []
    for lists in families.values():  # a family of near copies has many lists, mostly with the same first set
        members, own = np.unique(np.concatenate(lists), axis=0).T
        kept.append((members, own))
        for i in range(HUBS):
            fits = _similar_size(own[i], own[i + 1:])
            pairs.append(np.stack([np.full(fits.sum(), members[i]), members[i + 1:][fits]], axis=1))
    pairs = _distinct_pairs(pairs)
    count, empty = len(pairs) + len(kept), [None] * len(pairs)
    return pa.table({
        "a": pa.array(pairs[:, 0].tolist() + [None] * len(kept), pa.int64()),
        "b": pa.array(pairs[:, 1].tolist() + [None] * (count - len(pairs)), pa.int64()),
        "members": pa.array(empty + [members.tolist() for members, _ in kept], pa.list_(pa.int64())),
        "member_sizes": pa.array(empty + [own.tolist() for _, own in kept], pa.list_(pa.int32()))})


def _unconnected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each list whose sets are not connected yet."""
    for batch in batches:
        for row in batch.column(0):
            pairs = []
            sets, sizes, labels = (np.array(x) for x in zip(*[
                (m["set"], m["size"], m["label"]) for m in row.as_py()], strict=True))
            kinds, which, counts = np.unique(labels, return_inverse=True, return_counts=True)
            for i in np.flatnonzero(which != counts.argmax()) if len(kinds) > 1 else []:
                others = (which != which[i]) & _similar_size(sizes[i], sizes)
                pairs.append(np.stack([np.minimum(sets[i], sets[others]), np.maximum(sets[i], sets[others])], axis=1))
            a, b = _distinct_pairs(pairs).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _joined(table: pa.Table) -> pa.Table:
    """Links that connect all similar sets of one task, from a matrix of how many shingles every two share."""
    keys, parts = table["key"].to_numpy(), list(shingle_sets(table["text"].combine_chunks()))
    sizes = np.concatenate([np.diff(first) for _, _, first in parts])
    _, column, counts = np.unique(np.concatenate([hashes for _, hashes, _ in parts]),
                                  return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sizes)), sizes), counts[column] > 1
    column, owner = (np.cumsum(counts > 1) - 1)[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    for start in range(0, int((counts > 1).sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        cells = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        cells[owner[low:high], column[low:high] - start] = 1
        both += (cells @ cells.T).astype(np.int64)
    similar = 100 * both >= LEAST_PERCENT * (sizes[:, None] + sizes - both)
    group, links = np.arange(len(sizes)), []
    for i, row in enumerate(similar):
        near = np.flatnonzero(row)
        others, at = np.unique(group[near], return_index=True)
        new = others != group[i]
        links += [(keys[i], keys[j]) for j in near[at[new]]]  # one link for every group that joins
        group[np.isin(group, others[new])] = group[i]
    a, b = np.sort(np.array(links, dtype=np.int64).reshape(-1, 2), axis=1).T
    return pa.table({"a": a, "b": b})


def _block_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between unconnected sets of long lists (``list``, ``set``, ``size``, ``loose``), block by block.

    Sets that are not ``loose`` are connected with each other already. Sizes are
    cut into classes so wide that similar sets are in the same or in adjacent ones.
    """
    kind = ["list", "class", "loose"]
    width = math.log(101 / LEAST_PERCENT)
    members = members.withColumn("class", F.floor(F.log("size") / width))
    blocks = members.groupBy(kind).agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = members.join(blocks, kind).select("list", "set", F.struct(
        "class", "loose", F.pmod(F.xxhash64("set"), "blocks").alias("nth")).alias("block"))
    every = blocks.select(*kind, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("nth"))
    one, two = (every.select("list", F.struct("class", "loose", "nth").alias(name)) for name in "xy")
    tasks = one.join(two, "list").where("x <= y and y.class - x.class <= 1 and (x.loose or y.loose)")
    needed = tasks.select("list", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block")).join(
        dealt, ["list", "block"]).select("list", "x", "y", F.col("set").alias("key"))
    rows = needed.join(texts.hint("merge"), "key").select("list", "x", "y", "key", "text")  # both sides may spill
    return stored(rows.groupBy("list", "x", "y").applyInArrow(_joined, "a long, b long"), "links")


def _verified(table: pa.Table) -> pa.Table:
    """Pairs of sets that are similar enough, from rows with a text (``b`` null) and rows that name a pair."""
    own: dict[int, np.ndarray] = {}
    texts = table.filter(pa.compute.is_valid(table["text"])).combine_chunks()
    keys = texts["b"].to_pylist()
    column = texts["text"].combine_chunks() if texts.num_rows else pa.array([], pa.string())
    for start, hashes, first in shingle_sets(column):
        for i in range(len(first) - 1):
            own[keys[start + i]] = hashes[first[i]:first[i + 1]]
    linked = []
    for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True):
        if a is not None:
            both = len(np.intersect1d(own[a], own[b], assume_unique=True))
            if 100 * both >= LEAST_PERCENT * (len(own[a]) + len(own[b]) - both):
                linked.append((a, b))
    a, b = np.array(linked, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare pairs by their texts.

    The second of a pair decides where it is compared, so a member of a large
    family travels once, and only the family's hubs go to several buckets.
    """
    buckets = pairs.count() // PAIRS_TOGETHER + 1
    dealt = pairs.withColumn("bucket", F.pmod(F.xxhash64("b"), F.lit(buckets)))
    needed = dealt.select("bucket", F.col("a").alias("key")).union(dealt.select("bucket", "b")).distinct()
    bodies = texts.join(needed.hint("shuffle_hash"), "key").select(  # a table of keys fits in memory, one of texts may not
        "bucket", F.lit(None).cast("long").alias("a"), F.col("key").alias("b"), "text")
    rows = dealt.select("bucket", "a", "b", F.lit(None).cast("string").alias("text")).union(bodies)
    return stored(rows.groupBy("bucket").applyInArrow(_verified, "a long, b long"), "links")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put documents into one group when links connect them: shingle sets with a similarity of 0.8 or more.

    Returns a row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id of its group. Texts that are null or have no words are
    linked with nothing and get their own id. Rows may repeat; a null id only
    names a group if no other id does. Other columns are ignored.
    """
    texts = docs.select(text_column)
    id_type = docs.schema[id_column].dataType.simpleString()

    def describe(with_text: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, hashes, first in shingle_sets(batch.column(batch.num_columns - 1)):
                    rows = batch.slice(start, len(first) - 1)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.array(np.diff(first)), pa.array(set_keys(hashes, first))],
                        names=["id", "n_shingles", "key"]) if not with_text else pa.RecordBatch.from_arrays(
                        [pa.array(set_keys(hashes, first)), rows.column(0)], names=["key", "text"])
        return run

    sets = stored(docs.select(id_column, text_column).mapInArrow(
        describe(False), f"id {id_type}, n_shingles long, key long"), "shingle-sets")
    sizes = {r["n_shingles"]: r["count"] for r in sets.where(
        F.col("n_shingles") <= LARGEST_BOUNDARY + 1).groupBy("n_shingles").count().collect()}
    small, rarity = boundary(sizes), _rarity(texts)
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    ranges = total // TEXT_PER_RANGE + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, first in shingle_sets(batch.column(0)):
                found, owner, leads = _signatures(hashes, first, rarity, small)
                part = ((mix(found) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(ranges + 1))
                keys, count = set_keys(hashes, first)[owner[order]], np.diff(first).astype(np.int32)[owner[order]]
                full = np.flatnonzero(np.diff(cuts))
                pack = lambda values, cuts=cuts, full=full: pa.array(
                    [values[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pack(found[order]), pack(keys), pack(count),
                                                  pack(leads[order])],
                                                 names=["part", "hashes", "sets", "sizes", "leads"])

    met = stored(texts.mapInArrow(sign, "part int, hashes binary, sets binary, sizes binary, leads binary").groupBy("part")
                 .applyInArrow(_candidates, "a long, b long, members array<long>, member_sizes array<int>"), "candidates")
    pairs = stored(met.where("b is not null").select("a", "b").distinct(), "pairs")
    # Members of long lists have all been paired with a hub, or fit none in size and may be paired later.
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(
        met.where("b is null").select(F.explode("members"))).distinct()
    bodies = texts.mapInArrow(describe(True), "key long, text string").groupBy("key").agg(F.first("text").alias("text"))
    bodies = stored(bodies.join(wanted.hint("shuffle_hash"), "key", "left_semi"), "texts-to-compare")
    links = _links(pairs, bodies)
    labels = components(links)

    # Long lists once more: whatever the hubs did not connect is compared now. Lists with the same first set are one.
    lists = met.where("b is null").select(
        F.element_at("members", 1).alias("list"), F.explode(F.arrays_zip("members", "member_sizes")).alias("m"))
    lists = lists.select("list", F.col("m.members").alias("set"), F.col("m.member_sizes").alias("size")).distinct()
    labelled = stored(lists.join(labels, lists["set"] == labels["node"], "left").select(
        "list", "set", "size", F.coalesce("label", "set").alias("label")), "long-lists")
    split = labelled.groupBy("list", "label").agg(F.count("*").alias("n")).groupBy("list").agg(
        F.sum("n").alias("length"), F.max(F.struct("n", "label")).alias("largest")).where("largest.n < length")
    members = labelled.join(split, "list")
    listed = members.where(F.col("length") <= LISTED_PAIRS).groupBy("list").agg(
        F.collect_list(F.struct("set", "size", "label")).alias("members"))
    rest = stored(listed.select("members").mapInArrow(_unconnected, "a long, b long").distinct()
                  .join(pairs, ["a", "b"], "left_anti"), "pairs")
    more = [] if rest.isEmpty() else [_links(rest, bodies)]
    if not split.where(F.col("length") > LISTED_PAIRS).isEmpty():
        more.append(_block_links(members.where(F.col("length") > LISTED_PAIRS).select(
            "list", "set", "size", (F.col("label") != F.col("largest.label")).alias("loose")), bodies))
    if more:
        labels = components(reduce(DataFrame.union, more, links))

    rooted = sets.where("n_shingles > 0").groupBy("key").agg(F.min("id").alias("least")).join(
        labels, F.col("key") == F.col("node"), "left").withColumn("root", F.coalesce("label", "key"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("key", "root").join(names, "root").select("key", "component_id")
    return sets.join(named, "key", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
