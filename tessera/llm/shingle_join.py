"""Near-duplicate documents: an exact Jaccard join of their word shingles.

Candidates.  Shingles are dealt to segments by hash.  Two sets that are similar enough differ in fewer shingles than
there are segments, so at least one segment is the same in both; the hash of a segment's
shingles is a key under which they meet.  Unrelated documents hardly ever share one, even if they have long
passages in common.

Verification.  Sets that meet form lists around the smallest of them, which are cut into blocks when
they are long.  A few sets of a long list meet all of its blocks, and near copies are mostly linked through them.  Then only
the sets that are still apart from the list's largest group meet the others, so a great group of near copies
isn't compared pair by pair.  Within a block every shingle has an index list of the sets that hold it, in the order of
their sizes, and a set reads only what lies behind its own position.  Its overlaps with all later sets are not
counted anew where a very similar set's are known: only the lists of the shingles in which the two differ
are read, to add or take away.  Sets that are already linked aren't compared again.

Sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read, stored
from tessera.llm.graph import components
from tessera.llm.textbytes import Texts, mix, owners, shingles, slices
from tessera.operators.sizing import broadcast_if_small
from tessera.session import ship_package

#: A block of a candidate list has at most about so many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000
#: About so many sets of a list meet all of its blocks.
GUIDES = 10


def sets(part: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, sorted, and where each document's begin.

    A text with fewer than ``n`` words has its whole sequence of words as its only shingle; one without words, none.
    """
    words, bounds = part.words(lower=True)
    found, own = shingles(words, bounds, n)
    of = owners(own)
    size = np.diff(bounds)
    for short in np.flatnonzero((size > 0) & (size < n)):
        h = np.uint64(size[short])
        for w in words[bounds[short] : bounds[short + 1]]:
            h = mix(np.array([h ^ w], np.uint64))[0]
        found, of = np.append(found, h), np.append(of, short)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    found, of = found[new], of[new]
    return found, np.searchsorted(of, np.arange(part.n + 1))


def _group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 between the bounds."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def set_keys(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return mix(_group_sums(mix(found ^ np.uint64(0xA5A5A5A5)), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


@lru_cache(maxsize=8)
def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least set size of each class, the most shingles in which two similar sets up to that class differ, and segments."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] + 1, least[-1] * 3 // 2))
    least = np.array(least)
    largest = np.append(least[1:], 1 << 41) - 1
    apart = (100 - percent) * 2 * largest // (100 + percent)
    # some segments stay empty and are no keys; with a third more segments than needed, enough are left
    return least, apart, np.where(apart, apart + 1 + (apart + 1) // 3 + 2, 1)


def segment_keys(found: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which similar sets meet, for each the number of its set, and its scheme.

    A scheme is a size class times 2**32 plus how many of a set's keys there any similar set shares at least.

    A set has keys for its own size class and for those above that hold sets similar to it.  If any of two
    similar sets has more segments in use than the two can differ in, they share one.  The few sets
    for which that isn't so meet by single shingles, among themselves.
    """
    least, apart, segments = size_classes(percent)
    size = np.diff(bounds)
    first = np.searchsorted(least, size, "right") - 1
    last = np.searchsorted(least, size * 100 // percent, "right") - 1
    keys, of, schemes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    own, spread = owners(bounds), mix(found ^ np.uint64(0x5BD1E995))
    for step in range(int((last - first).max(initial=-1)) + 1):
        kind = first + step
        use = (size > 0) & (kind <= last)
        at = use[own]
        who, value, c = own[at], spread[at], kind[own[at]]
        segment = ((value >> np.uint64(32)) * segments[c].astype(np.uint64)) >> np.uint64(32)
        order = np.lexsort((segment, who))
        who, value, c, segment = who[order], value[order], c[order], segment[order]
        start = np.flatnonzero(np.append(True, (who[1:] != who[:-1]) | (segment[1:] != segment[:-1]))) if len(who) else np.empty(0, np.int64)
        sums = _group_sums(mix(value), np.append(start, len(who)))
        keys.append(mix(sums ^ mix(segment[start] * np.uint64(1 << 20) + c[start].astype(np.uint64))))
        of.append(who[start])
        in_use = np.bincount(who[start], minlength=len(size))
        differ = apart[np.clip(kind, 0, len(apart) - 1)]
        few = use & (in_use <= differ)
        scheme = (kind << 32) + np.maximum(in_use - differ, 1)
        schemes.append(scheme[who[start]])
        at = few[who]
        keys.append(mix(value[at] ^ mix(c[at].astype(np.uint64) + np.uint64(1 << 50))))
        of.append(who[at])
        schemes.append(scheme[who[at]])
    return np.concatenate(keys), np.concatenate(of), np.concatenate(schemes)


def set_columns(n: int):
    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for part in slices(texts):
            found, bounds = sets(part, n)
            sizes.append(np.diff(bounds))
            keys.append(set_keys(found, bounds))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys))], names=["n_shingles", "set"])

    return F.arrow_udf(describe, "n_shingles long, set long")


def _links(sizes: np.ndarray, lists: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of at least ``percent`` similarity do.

    ``lists`` has the numbered shingles of each set; sets are ordered by size.
    """
    count = len(lists)
    shingle, holder = np.concatenate(lists), np.repeat(np.arange(count), sizes)
    alive = np.ones(count, bool)
    while True:  # a set needs so many shingles that others hold too; without it, others may have too few
        held = np.bincount(shingle[alive[holder]], minlength=shingle.max(initial=-1) + 1)
        still = alive & (100 * np.bincount(holder, held[shingle] > 1, count) >= percent * sizes)
        if (still == alive).all():
            break
        alive = still
    if not alive.all():
        left = np.flatnonzero(alive)
        return [(int(left[i]), int(left[j])) for i, j in _links(sizes[left], [lists[k] for k in left], percent)] if len(left) > 1 else []
    order = np.argsort(shingle, kind="stable")  # index lists, one behind the other, each in the order of sets
    holder = holder[order]
    starts = np.searchsorted(shingle[order], np.arange(shingle.max(initial=-1) + 2))

    def holders(of: np.ndarray, after: int) -> np.ndarray:
        """How many of these shingles each set behind position ``after`` holds."""
        found = [own[np.searchsorted(own, after, "right"):] for own in (holder[starts[t] : starts[t + 1]] for t in of)]
        return np.bincount(np.concatenate(found), minlength=count) if found else np.zeros(count, np.int64)

    overlaps = np.zeros((count, count), np.int32)
    nearest, shared = np.full(count, -1), np.zeros(count, np.int64)
    group, links = np.arange(count), []
    for i in range(count - 1):
        if (group[i + 1 :] == group[i]).all():
            continue
        like = nearest[i]
        if like >= 0 and sizes[i] + sizes[like] - 2 * shared[i] < sizes[i] // 2:
            more, less = np.setdiff1d(lists[i], lists[like], True), np.setdiff1d(lists[like], lists[i], True)
            own = overlaps[like] + holders(more, i) - holders(less, i)
        else:
            own = holders(lists[i], i)
        own[: i + 1] = 0
        overlaps[i] = own
        closer = own > shared
        nearest[closer], shared[closer] = i, own[closer]
        similar = np.flatnonzero((own > 0) & (100 * own >= percent * (sizes[i] + sizes - own)))
        for j in similar:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _blocked(members: DataFrame, name: str) -> DataFrame:
    """``members`` (list, set, size) with the block that each is in, and how many blocks and members its list has."""
    totals = members.groupBy(F.col("list").alias("of")).agg(F.count(F.lit(1)).alias("members"), F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    joined = members.join(broadcast_if_small(totals), F.col("list") == F.col("of")).drop("of")
    return stored(joined.withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")), name)


def _up_to(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def links(docs: DataFrame, described: DataFrame, n: int, percent: int) -> DataFrame:
    """Links a, b between sets of at least ``percent`` similarity, enough to connect all that are.

    ``docs`` has doc_id and text, ``described`` doc_id, n_shingles and set for each of them.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.empty(0, np.int64)
            for part in slices(batch["text"]):
                found, bounds = sets(part, n)
                own = set_keys(found, bounds)
                first = np.zeros(len(own), bool)
                first[np.unique(own, return_index=True)[1]] = True
                first &= ~np.isin(own, seen)  # of copies in a batch, one is enough
                seen = np.concatenate([seen, own[first]])
                keys, of, schemes = segment_keys(found, bounds, percent)
                use = first[of]
                yield pa.RecordBatch.from_arrays([pa.array(keys[use].view(np.int64)), pa.array(own[of[use]]), pa.array(schemes[use])], ["key", "set", "scheme"])

    keys = stored(docs.select("text").mapInArrow(keyed, "key long, set long, scheme long"), "shingle-keys")
    ends = keys.groupBy(F.col("key").alias("of")).agg(F.min("set").alias("list"), F.max("set").alias("most")).where("list < most").select("of", "list")
    shared = keys.join(broadcast_if_small(stored(ends, "shared-keys")), F.col("key") == F.col("of"))
    shared = stored(shared.select("list", "set", "scheme"), "shingle-keys")
    # a passage that many texts hold makes them share a key or two; similar sets share many
    enough = shared.groupBy(F.col("set").alias("of"), F.col("scheme").alias("under")).count().where(F.col("count") >= F.col("under").bitwiseAND((1 << 32) - 1))
    lists = stored(shared.join(broadcast_if_small(enough), (F.col("set") == F.col("of")) & (F.col("scheme") == F.col("under")))
                   .select("list", "set").distinct(), "shingle-lists")
    # one cluster has many lists; each moves as a whole to the smallest list that its first set is in
    first = lists.groupBy(F.col("set").alias("of")).agg(F.min("list").alias("to"))
    lists = stored(lists.join(broadcast_if_small(first), F.col("list") == F.col("of"), "left")
                   .select(F.least("list", "to").alias("list"), "set").distinct(), "shingle-lists")

    # texts of the sets in lists; one document stands for each set
    chosen = described.join(broadcast_if_small(lists.select(F.col("set").alias("listed")).distinct()), F.col("set") == F.col("listed"))
    chosen = stored(chosen.groupBy("set").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size")), "shingle-sets")
    lists = _blocked(lists.join(broadcast_if_small(chosen), "set").select("list", "set", "size"), "shingle-blocks")
    # texts are told apart by their sets, as ids may repeat or be missing
    ids = broadcast_if_small(chosen.select("id").distinct())
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    texts = stored(texts.select(set_columns(n)("text")["set"].alias("own"), "text"), "shingle-texts")
    if not texts.groupBy("own").count().where("count > 1").isEmpty():
        texts = stored(texts.dropDuplicates(["own"]), "shingle-texts")

    def linked(rows: pa.Table) -> pa.Table:
        known: dict[int, np.ndarray] = {}
        for part in slices(rows["text"]):
            found, bounds = sets(part, n)
            for k, own in enumerate(set_keys(found, bounds)):
                known[int(own)] = found[bounds[k] : bounds[k + 1]]
        names = sorted(known, key=lambda s: (len(known[s]), s))
        pairs = []
        if len(names) > 1:
            numbers = np.unique(np.concatenate([known[s] for s in names]), return_inverse=True)[1]
            sizes = np.array([len(known[s]) for s in names])
            pairs = _links(sizes, np.split(numbers, np.cumsum(sizes)[:-1]), percent)
        return pa.table({"a": pa.array([names[i] for i, _ in pairs], pa.int64()), "b": pa.array([names[j] for _, j in pairs], pa.int64())})

    def compared(met: DataFrame) -> DataFrame:
        """Links between sets with the same list, one and two."""
        rows = met.join(texts, F.col("set") == F.col("own")).select("list", "one", "two", "text")
        return rows.groupBy("list", "one", "two").applyInArrow(linked, "a long, b long")

    guide = F.pmod(F.xxhash64("set", F.lit(1)), F.ceil(F.col("members") / GUIDES)) == 0
    at = F.when(guide, _up_to("blocks")).otherwise(F.array("block"))
    near = stored(compared(lists.select("list", F.explode(at).alias("one"), F.lit(0).alias("two"), "set")), "shingle-links")
    long = lists.where("blocks > 1")
    if long.isEmpty():
        return near
    known = components(near)
    return known.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(compared(_apart(long, known)))


def _apart(long: DataFrame, known: DataFrame) -> DataFrame:
    """Which sets of lists with several blocks still have to meet: list, one, two and set.

    ``known`` has the group (root) of each linked set (node).  Members of a list's largest group don't meet again.  All
    others meet each other, in blocks of their own, and every block of that group.
    """
    root = F.coalesce("root", "set").alias("root")
    rooted = stored(long.join(broadcast_if_small(known), F.col("set") == F.col("node"), "left").select("list", "set", "size", "block", "blocks", root), "shingle-rooted")
    largest = rooted.groupBy("list", "root").count().groupBy(F.col("list").alias("of")).agg(F.max(F.struct("count", "root"))["root"].alias("most"))
    rooted = rooted.join(broadcast_if_small(largest), F.col("list") == F.col("of"))
    rest = rooted.where("root != most").select("list", "set", "size", F.col("blocks").alias("others"))
    rest = _blocked(rest, "shingle-rest")
    # every two blocks of the rest meet once; blocks of the largest group are numbered from -1 down
    partner = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(_up_to("blocks"), lambda k: k != F.col("block")))
    among = rest.withColumn("other", F.explode(partner)).select("list", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "set")
    across = rest.select("list", F.col("block").alias("one"), F.explode(F.transform(_up_to("others"), lambda k: -1 - k)).alias("two"), "set")
    counts = rest.groupBy(F.col("list").alias("in_list")).agg(F.first("blocks").alias("rest_blocks"))
    group = rooted.where("root = most").join(broadcast_if_small(counts), F.col("list") == F.col("in_list"))
    group = group.select("list", F.explode(_up_to("rest_blocks")).alias("one"), (-1 - F.col("block")).alias("two"), "set")
    return among.unionByName(across).unionByName(group)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For each of ``docs`` (doc_id, text): n_shingles, set, group and component_id.

    Documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more are linked;
    component_id is the smallest doc_id among all that links lead to; group tells groups apart even if ids repeat.
    Texts without words, null ones included, are linked with nothing and have no group.
    """
    ship_package(docs.sparkSession)
    described = stored(docs.select("doc_id", set_columns(n)("text").alias("s")).select("doc_id", "s.*"), "shingle-described")
    roots = components(stored(links(docs, described, n, percent), "shingle-links"))
    roots = broadcast_if_small(stored(roots, "shingle-roots"))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set"))
    grouped = stored(described.join(roots, F.col("set") == F.col("node"), "left").select("doc_id", "n_shingles", "set", group.alias("group")), "shingle-groups")
    several = grouped.where(F.col("group").isNotNull()).groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    several = broadcast_if_small(stored(several.select("of", "least"), "shingle-several"))
    return grouped.join(several, F.col("group") == F.col("of"), "left").select("doc_id", "n_shingles", "set", "group", F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    If several different texts of a group have that id, or none has an id, the one with the smallest set stays.
    """
    columns = [f"`{c}`" for c in docs.columns]
    found = stored(near_duplicates(docs.select("doc_id", "text"), n, percent), "near-duplicates")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    rivals = found.where(first & F.col("group").isNotNull()).groupBy(F.col("group").alias("of")).agg(
        F.min("set").alias("stays"), F.max("set").alias("most")).where("stays < most")
    marked = found.join(broadcast_if_small(rivals), F.col("group") == F.col("of"), "left")
    own, gone, again_in = (free_name(docs, name) for name in ("own_set", "gone", "again"))
    dropped = marked.where(~first | (F.col("set") > F.col("stays"))).select("doc_id", "set").distinct().select(F.struct("doc_id", "set").alias(gone))
    rows = docs.withColumn(own, set_columns(n)(docs["text"])["set"])
    kept = rows.join(broadcast_if_small(dropped), docs["doc_id"].eqNullSafe(F.col(gone)["doc_id"]) & (rows[own] == F.col(gone)["set"]), "left_anti")
    again = found.where("n_shingles > 0").groupBy("doc_id", "set").count().where("count > 1").select(F.struct("doc_id", "set").alias(again_in))
    if again.isEmpty():
        return kept.select(*columns)
    # the same row delivered twice can't be told apart by its id
    twice = docs["doc_id"].eqNullSafe(F.col(again_in)["doc_id"]) & (rows[own] == F.col(again_in)["set"])
    once = kept.join(broadcast_if_small(again), twice, "left_anti")
    return once.unionByName(kept.join(broadcast_if_small(again), twice, "left_semi").dropDuplicates(["doc_id", own])).select(*columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, a similarity of 90 percent."""
    return near_duplicates(read(spark, folder, "documents"), 3, 90).select("doc_id", "n_shingles", "component_id")
