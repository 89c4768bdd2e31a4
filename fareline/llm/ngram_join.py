"""Near-duplicate documents: exact Jaccard join of word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The join is a grouped prefix join:

1. All documents order their shingles alike, common ones last.  Linked
   documents share a shingle among the first ``n - ceil(t * n) + 1`` of their
   ``n`` (their prefix), so only prefixes are compared.
2. Documents with the same prefix and size form one group, which is sent to
   its prefix shingles once.
3. Where few groups meet at a shingle, all pairs of them whose sizes allow a link
   are candidates.  Each set has parity bits: shingles are dealt to about as many
   places as there are, and a bit says whether a place got an odd number.  Two sets
   differ in as many shingles as bits at least, so most candidates that only share a
   passage are ruled out.  The others are expanded to their members' whole shingle
   sets and verified.
4. Where many meet (thousands of near copies, or a passage that many short
   documents share), a table of all pairs would grow with the square of their number.
   Groups that crowd at common shingles, and members of one group, form a town
   instead.  A town's sets are compared in memory, in parts of bounded size, and only
   links that join something new are verified and put out: fewer than there are sets.
5. Links are closed to components.

The order of shingles comes from counts over all documents.  Tasks know the counts by
the first bits of a shingle's hash, in a table of bounded size; a rare shingle that
shares them with a common one counts as common, which costs time, never a link.
Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import text_arrays
from fareline.llm.components import connected_components
from fareline.llm.tables import FILTER_WORDS, id_filter, stored, table

#: Shingles that a task gathers before it sends them on.
_STRETCH = 1 << 21
#: Bits of a shingle by which tasks know how common it is, at most (64 MB).
_KNOWN = 26
#: Shingles that one task counts or compares.
_BIN = 1 << 21
#: Groups at one shingle up to which all pairs are candidates.
_FEW = 8
#: Bytes of each shingle's hash that two sets are compared on.
_COMPARED = 6
#: Bytes of each shingle's hash by which groups meet in a bin; a chance meeting costs time, never a link.
_MET_BY = 5
#: Shingles of all sets in one part of a town.
_PART = 1 << 22
#: Places for parity bits, for each shingle of a town's sets.
_PLACES = 4


def _shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, at = text_arrays.words(texts)
    runs = text_arrays.runs_of(hashes, width)
    for first, last in zip(at[:-1], at[1:]):
        if last - first >= width:
            yield np.unique(runs[first : last - width + 1])
        elif last > first:
            yield text_arrays.runs_of(hashes[first:last], int(last - first))
        else:
            yield hashes[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(text_arrays.mix(np.add.reduce(text_arrays.mix(shingles + np.uint64(len(shingles))), keepdims=True)).view(np.int64)[0])


def _parity_words(n: int) -> int:
    """64-bit words of a set's parity bits: the power of two that gives each shingle a bit."""
    return 1 << max(0, (n - 1) // 64).bit_length()


def _parity(shingles: np.ndarray, words: int | None = None) -> np.ndarray:
    places = 64 * (words or _parity_words(len(shingles)))
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (places - 1), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefix_size(n: int, percent: float) -> int:
    """Shingles of which one is shared by any set that has ``percent`` of the ``n``."""
    return n - int(np.ceil(percent * n / 100 - 1e-9)) + 1


def _packed(hashes: np.ndarray, size: int) -> bytes:
    """The lower ``size`` bytes of each hash."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpacked(hashes: bytes, size: int = _COMPARED) -> np.ndarray:
    out = np.zeros((len(hashes) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(hashes, np.uint8).reshape(-1, size)
    return out.view(np.uint64).ravel()


def _short(numbers: np.ndarray) -> bytes:
    """Numbers in 2 bytes each if all fit, else in 4."""
    return numbers.astype(np.uint16 if numbers.max(initial=0) < 65536 else np.uint32).tobytes()


def _long(numbers: bytes, n: int) -> np.ndarray:
    return np.frombuffer(numbers, np.uint16 if len(numbers) == 2 * n else np.uint32).astype(np.uint32)


def _sizes(width: int):
    """Per document the size and id of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_arrays.pieces(batches):
            sets = [(len(x), _set_id(x) if len(x) else None) for x in _shingle_sets(texts, width)]
            yield pa.record_batch([batch.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([one for _, one in sets], pa.int64())], ["doc_id", "n_shingles", "set"])

    return run


def _tallies(width: int, bins: int):
    """Sends the shingles of a task's sets to ``2 ** bins`` bins by their first bits, as the 24 bits that follow.

    Sorted numbers lie close together, so their distances are sent, byte by byte: the
    upper bytes are zeros, which take no room in a compressed shuffle.
    """
    edges = np.arange(1, 1 << bins, dtype=np.uint64) << np.uint64(64 - bins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        seen: set[int] = set()

        def packed() -> pa.RecordBatch:
            shingles = np.sort(np.concatenate([*held, np.zeros(0, np.uint64)]))
            held.clear()
            parts = np.split((shingles >> np.uint64(40 - bins)).astype(np.uint32) & np.uint32(0xFFFFFF), np.searchsorted(shingles, edges))
            rows = [(b, np.diff(x, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()) for b, x in enumerate(parts) if len(x)]
            return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bin", "shingles"])

        for _, texts in text_arrays.pieces(batches):
            for shingles in _shingle_sets(texts, width):
                if len(shingles) and (one := _set_id(shingles)) not in seen:
                    seen.add(one)
                    held.append(shingles)
            if sum(map(len, held)) > _STRETCH:
                yield packed()
        yield packed()

    return run


def _levels(places: int):
    """How common the shingles of one bin are, by the first ``places`` of their bits: 0 if they can't crowd a place."""

    def run(key: tuple, packed: pa.Table) -> pa.Table:
        distances = (np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in packed["shingles"].to_pylist())
        shingles = np.sort(np.concatenate([np.cumsum(x, dtype=np.uint32) for x in distances]))
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        times = np.diff(np.append(starts, len(shingles)))
        many = times > _FEW
        levels = np.zeros(1 << places, np.uint8)
        at = shingles[starts[many]].astype(np.int64) >> (24 - places)
        np.maximum.at(levels, at, np.minimum(255, 8 * np.log2(times[many])).astype(np.uint8))
        return pa.table({"bin": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([levels.tobytes()], pa.binary())})

    return run


def _common_shingles(documents: DataFrame, width: int, total: int) -> np.ndarray:
    """How common shingles are, in eighths of a doubling, by their first bits."""
    bins = max(3, (total // _BIN).bit_length())
    places = max(bins + 1, min(_KNOWN, (total // 16).bit_length()))
    tallies = documents.select("text").mapInArrow(_tallies(width, bins), "bin int, shingles binary")
    found = tallies.groupBy("bin").applyInArrow(_levels(places - bins), "bin int, levels binary").toArrow()
    levels = np.zeros((1 << bins, 1 << places - bins), np.uint8)
    for b, own in zip(found["bin"].to_pylist(), found["levels"].to_pylist()):
        levels[b] = np.frombuffer(own, np.uint8)
    return levels.ravel()


def _prefixes(width: int, percent: int, common, bins: int):
    """Sends each group's prefix shingles to bins by shingle, and its members to the group's bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = common.value
        first_bits = np.uint64(65 - len(levels).bit_length())
        seen: set[int] = set()
        shingles: list[np.ndarray] = []
        groups: list[int] = []
        sizes: list[int] = []
        members: list[int] = []
        parities: list[np.ndarray] = []

        def packed() -> Iterator[pa.RecordBatch]:
            if not groups:
                return
            group, size, member = np.array(groups, np.int64), np.array(sizes, np.int64), np.array(members, np.int64)
            every = np.concatenate(shingles)
            owner = np.repeat(np.arange(len(groups), dtype=np.uint32), [len(x) for x in shingles])
            to = (every % np.uint64(bins)).astype(np.int64)
            home = group % bins
            order, cuts = np.argsort(to, kind="stable"), np.arange(bins + 1)
            at = np.searchsorted(to[order], cuts)
            rows = []
            for b in range(bins):
                part = order[at[b] : at[b + 1]]
                own, index = np.unique(owner[part], return_inverse=True)
                here = home == b
                if len(part) or here.any():
                    rows.append((b, _packed(every[part] >> np.uint64(64 - 8 * _MET_BY), _MET_BY), _short(index), group[own].tobytes(), _short(size[own]), np.stack([group[here], size[here], member[here]]).tobytes(), b"".join(parities[i].tobytes() for i in np.flatnonzero(here))))
            columns = [pa.array(x, pa.int32() if not i else pa.binary()) for i, x in enumerate(zip(*rows))]
            for kept in (shingles, groups, sizes, members, parities):
                kept.clear()
            yield pa.record_batch(columns, _PACKED_NAMES)

        for _, texts in text_arrays.pieces(batches):
            for every in _shingle_sets(texts, width):
                n = len(every)
                if not n or (one := _set_id(every)) in seen:
                    continue
                seen.add(one)
                # Sorted by level, then by hash.
                first = every[np.argsort(levels[every >> first_bits], kind="stable")[: _prefix_size(n, percent)]]
                group = _set_id(np.append(np.sort(first), np.uint64(n)))
                members.append(one)
                parities.append(_parity(every))
                groups.append(group)
                sizes.append(n)
                shingles.append(first if group not in seen else first[:0])
                seen.add(group)
            if sum(map(len, shingles)) > _STRETCH:
                yield from packed()
        yield from packed()

    return run


_PACKED_NAMES = ["bin", "shingles", "owners", "groups", "sizes", "members", "parities"]
_MET = "kind string, x long, nx long, y long, ny long, bits array<long>"


def _met(kind: str, x: np.ndarray, nx: np.ndarray, y: np.ndarray, ny: np.ndarray, bits: list[np.ndarray] | None = None) -> pa.Table:
    lists = pa.nulls(len(x), pa.list_(pa.int64())) if bits is None else pa.array(bits, pa.list_(pa.int64()))
    return pa.table([pa.array([kind] * len(x), pa.string()), *(pa.array(v.astype(np.int64, copy=False)) for v in (x, nx, y, ny)), lists], ["kind", "x", "nx", "y", "ny", "bits"])


def _meet(percent: int):
    """One bin: ``pair`` rows of groups where few meet, ``crowd`` rows (shingle, group) where many do, ``member`` rows (group, set)."""

    def run(packed: pa.Table) -> pa.Table:
        shingles, groups, sizes, members, bits = [], [], [], [], {}
        rows = packed.to_pylist()
        # Copies of a document may come from many tasks; their group counts once.
        every = np.frombuffer(b"".join(row["groups"] for row in rows), np.int64)
        fresh = np.zeros(len(every), bool)
        fresh[np.unique(every, return_index=True)[1]] = True
        at = 0
        for row in rows:
            values = _unpacked(row["shingles"], _MET_BY)
            own = _long(row["owners"], len(values))
            group = np.frombuffer(row["groups"], np.int64)
            kept = fresh[at : at + len(group)][own]
            at += len(group)
            own = own[kept]
            shingles.append(values[kept])
            groups.append(group[own])
            sizes.append(_long(row["sizes"], len(group))[own])
            members.append(np.frombuffer(row["members"], np.int64).reshape(3, -1))
            ends = np.cumsum([_parity_words(n) for n in members[-1][1].tolist()], dtype=np.int64)
            bits |= zip(members[-1][2].tolist(), np.split(np.frombuffer(row["parities"], np.int64), ends[:-1]))
        shingle, group, size = (np.concatenate(x) for x in (shingles, groups, sizes))
        member = np.unique(np.concatenate(members, 1), axis=1)
        order = np.argsort(shingle, kind="stable")
        shingle, group, size = shingle[order], group[order], size[order]
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])) if len(shingle) else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, len(shingle)))
        pairs = [np.zeros((4, 0), np.int64)]
        for c in range(2, _FEW + 1):
            at = starts[counts == c]
            for i, j in combinations(range(c), 2):
                a, b = at + i, at + j
                a, b = np.where(group[a] <= group[b], a, b), np.where(group[a] <= group[b], b, a)
                fits = (group[a] != group[b]) & (100 * np.minimum(size[a], size[b]).astype(np.int64) >= percent * np.maximum(size[a], size[b]).astype(np.int64))
                pairs.append(np.stack([group[a], size[a], group[b], size[b]])[:, fits].astype(np.int64))
        pair = np.unique(np.concatenate(pairs, 1), axis=1)
        many = np.repeat(counts > _FEW, counts)
        return pa.concat_tables([
            _met("pair", *pair),
            _met("crowd", shingle[many].view(np.int64) + (rows[0]["bin"] << 8 * _MET_BY), size[many], group[many], size[many]),
            _met("member", member[0], member[1], member[2], member[1], [bits[one] for one in member[2].tolist()])])

    return run


def _needed_sets(documents: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the ids in ``needed``, from a second look at the texts.

    A filter of fixed size keeps most other sets out.
    """
    words = id_filter(needed, "set").toArrow()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    wanted = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_, seen = wanted.value, set()
        for _, texts in text_arrays.pieces(batches):
            rows = []
            for every in _shingle_sets(texts, width):
                if len(every) and (one := _set_id(every)) not in seen and int(filter_[(one >> 6) % FILTER_WORDS]) >> (one & 63) & 1:
                    seen.add(one)
                    rows.append((one, _packed(every, _COMPARED)))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["set", "shingles"])

    return documents.select("text").mapInArrow(run, "set long, shingles binary").groupBy("set").agg(F.first("shingles").alias("shingles"))


def _possible(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Ids ``(a, b)`` of the pairs of sets whose sizes and parity bits allow a link, once."""
    fits = pairs.where(f"a.set <> b.set and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)")
    fits = fits.select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b"), (F.col("a.n") + F.col("b.n")).alias("n")).distinct()
    # Copies of a set have equal bits; the pairs come out once all the same.
    fits = fits.join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b")
    differing = lambda x, y: F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))
    # Sizes that allow a link differ by one doubling at most; the longer bits are then folded.
    folded = lambda x: differing(F.slice(x, 1, (F.size(x) / 2).cast("int")), F.slice(x, (F.size(x) / 2).cast("int") + 1, (F.size(x) / 2).cast("int")))
    odd = F.when(F.size("x") == F.size("y"), differing("x", "y")).when(F.size("x") > F.size("y"), differing(folded(F.col("x")), "y")).otherwise(differing("x", folded(F.col("y"))))
    odd = F.aggregate(F.transform(odd, lambda word: F.bit_count(word)), F.lit(0), lambda total, n: total + n)
    return fits.where(odd * (100 + percent) <= F.col("n") * (100 - percent)).select("a", "b").distinct()


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets' similarity reaches the threshold."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_linked(_unpacked(x.as_py()), _unpacked(y.as_py()), percent) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(run, "a long, b long"))


def _spanning_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever all links connect, as pairs of indexes.

    Sets on both sides of ``side`` are compared across only, others all with each other.
    """
    across, order = len(set(side.tolist())) > 1, np.argsort([len(x) for x in sets], kind="stable")
    sizes, heads, links = np.array([len(sets[i]) for i in order]), np.arange(len(sets)), []
    first = 0
    while first < len(order):
        # Sets of up to twice the size have parity bits over the same places.
        last = int(np.searchsorted(sizes, 2 * sizes[first]))
        reach = int(np.searchsorted(sizes, 100 * sizes[last - 1] / percent, "right"))
        words = _parity_words(_PLACES * int(sizes[last - 1]))
        bits = np.stack([_parity(sets[i], words).view(np.uint64) for i in order[first:reach]])
        for at in range(first, last):
            x, end = order[at], int(np.searchsorted(sizes, 100 * sizes[at] / percent, "right"))
            odd = np.bitwise_count(bits[at + 1 - first : end - first] ^ bits[at - first]).sum(1, dtype=np.int64)
            fits = odd * (100 + percent) <= (sizes[at] + sizes[at + 1 : end]) * (100 - percent)
            near = order[at + 1 : end][fits][np.argsort(odd[fits], kind="stable")]
            if across:
                near = near[side[near] != side[x]]
            # Only a link to another component adds anything.
            while len(near := near[heads[near] != heads[x]]):
                if _linked(sets[x], sets[near[0]], percent):
                    links.append((int(x), int(near[0])))
                    heads[heads == heads[near[0]]] = heads[x]
                near = near[1:]
        first = last
    return links


def _town_links(towns: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the linked sets of each town (``town, set, n``)."""

    def run(town: pa.Table) -> pa.Table:
        ids = town["set"].to_numpy()
        links = _spanning_links([_unpacked(x) for x in town["shingles"].to_pylist()], town["side"].to_numpy(), percent)
        pairs = ids[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    parts = towns.groupBy("town").agg(F.ceil(F.sum("n") / _PART).cast("int").alias("parts"))
    dealt = towns.join(parts, "town").withColumn("part", F.pmod(F.xxhash64("set"), "parts").cast("int"))
    # Every part meets every other, and itself.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = dealt.select("town", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), (F.col("part") > F.col("other")).cast("int").alias("side"), "set")
    return met.join(sets, "set").groupBy("town", "p", "q").applyInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included.  Words are runs of anything but ASCII white space, ASCII letters
    in lower case.  Rows without words (null or blank text) have no shingles
    and link with nothing; repeated rows are copies of each other; a null
    ``doc_id`` takes part but is never the smallest of a component with ids.
    Other columns are ignored.
    """
    spark, documents = documents.sparkSession, documents.select("doc_id", "text")
    sized = stored(documents.mapInArrow(_sizes(width), "doc_id long, n_shingles long, set long"), "shingle-sets")
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    common = spark.sparkContext.broadcast(_common_shingles(documents, width, total))
    bins = _prefix_size(total, percent) // _BIN + 8

    packed = documents.select("text").mapInArrow(_prefixes(width, percent, common, bins), "bin int, shingles binary, owners binary, groups binary, sizes binary, members binary, parities binary")
    met = stored(packed.groupBy("bin").applyInArrow(_meet(percent), _MET), "prefix-meetings")
    pairs = met.where("kind = 'pair'").select(F.col("x").alias("g"), F.col("y").alias("h")).distinct()
    crowd = met.where("kind = 'crowd'").select(F.col("x").alias("shingle"), F.col("y").alias("group"))
    members = met.where("kind = 'member'").select(F.col("x").alias("group"), F.col("y").alias("set"), F.col("nx").alias("n")).distinct()
    bits = met.where("kind = 'member'").select(F.col("y").alias("set"), "bits")

    groups = members.groupBy("group").agg(F.min(F.struct("set", "n")).alias("one"), F.count("*").alias("sets"))
    pairs = stored(pairs.join(groups.toDF("g", "a", "m"), "g").join(groups.toDF("h", "b", "n"), "h"), "group-pairs")
    possible = stored(_possible(pairs.where("m = 1 and n = 1"), bits, percent), "possible-pairs")

    # Groups hang together by the first group of each crowd, and by pairs that would have to be expanded.
    hubs = crowd.groupBy("shingle").agg(F.min("group").alias("hub"))
    meetings = crowd.join(hubs, "shingle").select(F.col("hub").alias("a"), F.col("group").alias("b")).union(pairs.where("m > 1 or n > 1").select("g", "h"))
    towns = connected_components(meetings).select(F.col("node").alias("group"), F.col("component").alias("town"))
    towns = members.join(groups, "group").join(towns, "group", "left").where("town is not null or sets > 1")
    towns = stored(towns.select(F.coalesce("town", "group").alias("town"), "set", "n"), "towns")

    needed = possible.select(F.explode(F.array("a", "b")).alias("set")).union(towns.select("set"))
    sets = stored(_needed_sets(documents, needed, width), "compared-sets")
    parts = connected_components(_verified(possible, sets, percent).union(_town_links(towns, sets, percent)))

    smallest = sized.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc"))
    smallest = smallest.join(parts.withColumnRenamed("node", "set"), "set", "left").select("set", "doc", F.coalesce("component", "set").alias("part"))
    heads = smallest.join(smallest.groupBy("part").agg(F.min("doc").alias("component_id")), "part").select("set", "component_id")
    return sized.join(heads, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(table(spark, tables_dir, "documents"))
