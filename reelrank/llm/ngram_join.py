"""Near-duplicate documents: an exact Jaccard join of their n-gram sets.

1. Every set is ordered by one global order, rarest n-grams first.  Two similar sets then
   share several of their first n-grams, so a document whose first n-grams hardly occur
   elsewhere is left out, and the others fall into small clusters.
2. Within a cluster the sets are stored in a prefix tree.  Each set is carried down the tree
   once, all sets below a node sharing the overlap up to it, and a subtree is left as soon
   as its remaining length cannot reach the similarity.

A large cluster is cut into blocks, so that no task holds more than a fixed number of sets.
Each block first meets itself and a few sets of the whole cluster, which connects most near
copies; after that only sets that are not connected yet have to meet.

Equal sets are represented by one document, so exact copies never meet in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.joins import small
from reelrank.llm.words import encoded, flat_words, shingle_hashes, word_hashes
from reelrank.session import materialize
from reelrank.sources.tables import read_table

WORD_SLOTS = 1 << 17
GRAM_SLOTS = 1 << 16
GROUP_SETS = 600
BROADCAST_ROWS = 500_000  # several tables of this size are held by the driver at once
GUESTS = 16  # sets of a large group that every block of it meets
TREE_RUN = 16


def _grams(data: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, and the n-gram hashes with the text of each."""
    flat, text_of = flat_words([x.lower().split() for x in data])
    words = word_hashes(flat)
    return words, *shingle_hashes(words, text_of, n)


def gram_order(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of all words and n-grams of ``docs``, in tables of a fixed size."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(WORD_SLOTS + GRAM_SLOTS, np.int64)
        for batch in batches:
            for _, data in encoded(batch["text"]):
                words, grams, _ = _grams(data, n)
                counts[:WORD_SLOTS] += np.bincount((words % WORD_SLOTS).astype(np.int64), minlength=WORD_SLOTS)
                counts[WORD_SLOTS:] += np.bincount((grams % GRAM_SLOTS).astype(np.int64), minlength=GRAM_SLOTS)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots.astype(np.int32), "n": counts[slots]})

    sums = docs.select("text").mapInPandas(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(WORD_SLOTS + GRAM_SLOTS, np.int64)
    counts[sums["slot"]] = sums["n"]
    return counts[:WORD_SLOTS], counts[WORD_SLOTS:]


def _shared_at_least(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams similar sets have to share among those listed: more of them list more, but meet fewer others."""
    return np.maximum(1, size // max(1, 100 - percent))


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row its set's size, a 128-bit signature of the set, and its first n-grams in the global order.

    A set of s n-grams lists s - t*s + k of them, t being the similarity and k the number that
    any two similar sets of that size must share among those listed; ``min_shared`` is the
    least k of all sets that can be similar to it.
    """
    words, grams = gram_order(docs, n)
    weight = np.round(16 * np.log2(1 + words)).astype(np.int64)
    typical = max(1.0, float(np.median(grams)))
    # N-grams of passages that many documents repeat come last, however rare their words.
    repeated = np.where(grams > 3 * typical, np.round(160 * np.log2(np.maximum(grams, 1) / typical)), 0).astype(np.int64)
    order = docs.sparkSession.sparkContext.broadcast((weight, repeated))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight, repeated = order.value
        for batch in batches:
            for where, data in encoded(batch["text"]):
                flat, text_of = flat_words([x.lower().split() for x in data])
                hashes = word_hashes(flat)
                common = weight[(hashes % WORD_SLOTS).astype(np.int64)]
                gram, owner = shingle_hashes(hashes, text_of, n)
                # A gram's rank adds up its words' weights; gram i of a text starts at its word i.
                total = np.append(0, np.cumsum(common))
                counts = np.bincount(text_of, minlength=len(data))
                first = np.cumsum(counts) - counts
                per_text = np.bincount(owner, minlength=len(data))
                begin = first[owner] + np.arange(len(gram)) - (np.cumsum(per_text) - per_text)[owner]
                rank = total[np.minimum(begin + n, (first + counts)[owner])] - total[begin] + repeated[(gram % GRAM_SLOTS).astype(np.int64)]
                sort = np.lexsort((gram, rank, owner))
                gram, owner = gram[sort], owner[sort]
                new = np.ones(len(gram), bool)
                new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
                gram, owner = gram[new], owner[new]
                size = np.bincount(owner, minlength=len(data))
                start = np.cumsum(size) - size
                sums = np.append(np.uint64(0), np.cumsum(gram)), np.append(np.uint64(0), np.cumsum((gram ^ (gram >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)))
                listed = np.minimum(size, size - -(-percent * size // 100) + _shared_at_least(size, percent))
                listed[size * (100 - percent) < percent] = 0  # so small a set is similar to equal ones only
                signed = gram.astype(np.int64)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[where].to_numpy(),
                        "n_grams": size,
                        "sig_a": (sums[0][start + size] - sums[0][start]).astype(np.int64),
                        "sig_b": (sums[1][start + size] - sums[1][start]).astype(np.int64),
                        "min_shared": _shared_at_least(-(-percent * size // 100), percent),
                        "first_grams": [signed[a : a + k] for a, k in zip(start, listed)],
                    }
                )

    schema = "doc_id long, n_grams long, sig_a long, sig_b long, min_shared long, first_grams array<long>"
    return materialize(docs.select("doc_id", "text").mapInPandas(signed, schema))


def _clusters(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the ``sets`` that may have a similar one; similar sets share a component."""
    rows = signed.where("size(first_grams) > 0").select("doc_id", "first_grams").join(small(sets.select("doc_id"), BROADCAST_ROWS), "doc_id", "left_semi")
    listed = rows.select("doc_id", F.explode("first_grams").alias("gram")).repartition("gram")
    of_gram = F.count("*").over(Window.partitionBy("gram"))
    shared = materialize(listed.withColumn("n", of_gram).where("n > 1").drop("n"))
    found = shared.groupBy("doc_id").agg(F.count("*").alias("n"))
    enough = found.join(small(sets.select("doc_id", "min_shared"), BROADCAST_ROWS), "doc_id").where("n >= min_shared").select("doc_id")
    left = shared.join(materialize(enough), "doc_id")
    star = materialize(left.groupBy("gram").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return connected_components(left.join(star, "gram").select(F.col("doc_id").alias("a"), "b"))


def tree_links(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of places of similar sets, enough to connect all that are similar, found through a prefix tree."""
    place = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    gram, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = np.ones(len(sets), bool)
    while True:  # grams of one set only overlap nothing; a set with too many of them has no partner
        held = kept[place] & (np.bincount(code[kept[place]], minlength=len(gram))[code] > 1)
        shared = np.bincount(place[held], minlength=len(sets))
        fewer = kept & (100 * shared >= percent * sizes) & (shared > 0)
        if (fewer == kept).all():
            break
        kept = fewer
    if kept.sum() < 2:
        return []
    members = np.flatnonzero(kept)
    row = np.cumsum(kept) - 1
    by_count = np.empty(len(gram), np.int64)
    by_count[np.argsort(-count, kind="stable")] = np.arange(len(gram))  # common grams first: paths share their start
    code, row_of = by_count[code[held]], row[place[held]]
    sort = np.lexsort((code, row_of))
    code, row_of = code[sort], row_of[sort]
    length = np.bincount(row_of)
    levels = -(-int(length.max()) // TREE_RUN)
    paths = np.full((len(members), levels * TREE_RUN), len(gram), np.int32)
    paths[row_of, np.arange(len(code)) - (np.cumsum(length) - length)[row_of]] = code
    size = sizes[members]

    # Every level of the tree holds the next TREE_RUN grams of each distinct path.
    node, tree = np.zeros(len(members), np.int64), []
    for level in range(levels):
        runs = np.column_stack([node.astype(np.int32), paths[:, level * TREE_RUN : (level + 1) * TREE_RUN]])
        distinct, first, node = np.unique(np.ascontiguousarray(runs).view(f"V{runs.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
        longest, least = np.zeros(len(distinct), np.int64), np.full(len(distinct), np.iinfo(np.int64).max)
        np.maximum.at(longest, node, np.maximum(0, length - (level + 1) * TREE_RUN))
        np.minimum.at(least, node, size)
        tree.append((runs[first, 0], runs[first, 1:], longest, least))
    leaf = node

    group = list(range(len(members)))

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    links, mine = [], np.zeros(len(gram) + 1, np.int32)
    for probe in range(len(members)):
        own = paths[probe, : length[probe]]
        mine[own] = 1
        overlap = np.zeros(1, np.int64)
        for parent, run, longest, least in tree:
            overlap = overlap[parent]
            alive = np.flatnonzero(overlap >= 0)
            reached = overlap[alive] + mine[run[alive]].sum(axis=1)
            possible = (100 + percent) * (reached + longest[alive]) >= percent * (size[probe] + least[alive])
            overlap = np.full(len(parent), -1, np.int64)
            overlap[alive[possible]] = reached[possible]
            if not possible.any():
                break
        else:
            both = overlap[leaf]
            similar = (both >= 0) & ((100 + percent) * both >= percent * (size[probe] + size))
            for other in np.flatnonzero(similar[:probe]).tolist():
                if (a := root(probe)) != (b := root(other)):
                    group[max(a, b)] = min(a, b)
                    links.append((int(members[probe]), int(members[other])))
        mine[own] = 0
    return links


def _id_bits(ids: DataFrame) -> tuple[np.ndarray, int]:
    """A bitmap with the hashed ``doc_id`` of every row of ``ids`` set, two bytes for each row, and its number of bits."""
    slots = 16 * max(1 << 16, ids.count())
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    parts = ids.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 32768).alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    bits = np.zeros((slots // 32768 + 1, 4096), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel(), slots


def _gram_sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """``doc_id`` and ``grams``, the n-gram set, of the rows of ``docs`` with an id in ``ids``, and of a few others.

    Texts are looked up in a bitmap of the ids, so that only the wanted ones have to be shuffled.
    """
    found, slots = _id_bits(ids)
    known = docs.sparkSession.sparkContext.broadcast(found)

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["slot"].to_numpy()
            batch = batch[(known.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
            for rows, data in encoded(batch["text"]):
                _, grams, owner = _grams(data, n)
                ends = np.cumsum(np.bincount(owner, minlength=len(data)))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[rows].to_numpy(), "grams": [np.unique(x).tobytes() for x in np.split(grams, ends[:-1])]})

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")
    return docs.where("doc_id is not null").select("doc_id", "text", slot).mapInPandas(gathered, "doc_id long, grams binary")


def part_keys(sets: list[np.ndarray], largest: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and key of parts of each set, of which similar sets have one in common.

    Sets of up to ``largest`` n-grams that are similar differ in a bounded number of them.  Cut
    by hash into more parts than that, two such sets agree in a whole part.  Empty parts tell
    nothing: there are a few parts more to make up for them, and sets with still more empty
    ones share a key of their own.
    """
    differ = (2 * largest * (100 - percent)) // (100 + percent)
    empty = (differ + 1) * np.exp(-largest * percent / 100 * percent / 100 / (differ + 1))
    spare = np.ceil(1.3 * empty + 3 * np.sqrt(empty)).astype(np.int64)
    parts = differ + 1 + spare
    start = np.cumsum(parts) - parts
    place = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    gram = np.concatenate(sets)
    mixed = (gram ^ (gram >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    part = start[place] + ((mixed >> np.uint64(33)).astype(np.int64) % parts[place])
    sums = np.zeros(int(parts.sum()), np.uint64)
    np.add.at(sums, part, mixed ^ (mixed >> np.uint64(31)))
    filled = np.bincount(part, minlength=len(sums)) > 0
    owner = np.repeat(np.arange(len(sets)), parts)
    number = (np.arange(len(sums)) - start[owner]).astype(np.uint64)
    key = (sums + number * np.uint64(0xBF58476D1CE4E5B9)) ^ (largest[owner].astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    unlucky = np.flatnonzero(np.bincount(owner[~filled], minlength=len(sets)) > spare)
    return np.concatenate([owner[filled], unlucky]), np.concatenate([key[filled].view(np.int64), -largest[unlucky]])


def _split(sized: DataFrame, width: float, percent: int) -> DataFrame:
    """``sized`` with large components split up: only sets that agree in a whole part of theirs stay together.

    The more texts there are, the more of them are connected by single n-grams, in the end nearly all.
    """
    large = sized.groupBy("component").agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") > GROUP_SETS).select("component")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                largest = np.exp((batch["band"].to_numpy() + 1) * width).astype(np.int64) + 1
                place, key = part_keys([np.frombuffer(x, np.uint64) for x in batch["grams"]], largest, percent)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[place], "key": key})

    large = materialize(large)
    if large.isEmpty():
        return sized
    keys = sized.join(large, "component", "left_semi").select("doc_id", "band", "grams").mapInPandas(keyed, "doc_id long, key long")
    least = F.min("doc_id").over(Window.partitionBy("key"))
    found = connected_components(keys.select(F.col("doc_id").alias("a"), least.alias("b")))
    parts = small(found.select(F.col("node").alias("doc_id"), F.col("component").alias("part")), BROADCAST_ROWS)
    whole = sized.join(F.broadcast(large), "component", "left_anti")
    return whole.unionByName(sized.join(F.broadcast(large), "component", "left_semi").join(parts, "doc_id").drop("component").withColumnRenamed("part", "component"))


def _links(docs: DataFrame, clusters: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between similar sets of the same cluster."""
    wanted = small(clusters.join(sets.select("doc_id", "n_grams"), F.col("node") == F.col("doc_id")).select("doc_id", "n_grams", "component"), BROADCAST_ROWS)

    # Sets of similar size only: a set meets those of its own band of sizes and of the next.
    width = 1.001 * math.log(100 / percent)
    band = F.floor(F.log("n_grams") / width)
    sized = materialize(_gram_sets(docs, wanted, n).join(wanted, "doc_id")).select("*", F.explode(F.array(band, band + 1)).alias("band"))
    sized = _split(sized, width, percent)
    groups = sized.groupBy("component", "band").agg(F.count("*").alias("n")).where("n > 1")
    groups = materialize(groups.withColumn("blocks", F.ceil(F.col("n") / GROUP_SETS)))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        pairs = tree_links(group["n_grams"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["grams"]], percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["a", "b"], dtype="int64")

    guest = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < GUESTS
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    dealt = sized.join(groups, ["component", "band"]).withColumn("block", F.explode(F.when(guest, _numbers(F.lit(0), F.col("blocks"))).otherwise(own)))
    dealt = dealt.select("component", "band", "block", "doc_id", "n_grams", "grams")
    links = materialize(dealt.groupBy("component", "band", "block").applyInPandas(linked, "a long, b long"))
    large = groups.where("blocks > 1").select("component", "band")
    if large.isEmpty():
        return links
    places = small(_apart(sized.join(large, ["component", "band"]).select("component", "band", "doc_id"), links), BROADCAST_ROWS)
    pairs = sized.join(places, ["doc_id", "band"]).withColumn("other", F.explode("others"))
    pairs = pairs.select("component", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "n_grams", "grams")
    return links.unionByName(pairs.groupBy("component", "band", "low", "high").applyInPandas(linked, "a long, b long"))


def _numbers(first: Column, count: Column) -> Column:
    """``count`` whole numbers from ``first`` on."""
    return F.sequence(first.cast("long"), first + count - 1)


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """``block`` of each of ``members`` (``component``, ``band``, ``doc_id``), and the ``others`` it has to meet.

    Sets that ``links`` connect share blocks of their own if they fill one, and these do not
    meet each other.  The rest of a group is mixed.  Groups that are all connected have no rows.
    """
    group = ["component", "band"]
    known = small(connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("label")), BROADCAST_ROWS)
    members = materialize(members.join(known, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")))
    labels = members.groupBy(*group, "label").agg(F.count("*").alias("n"))
    # Labels are ids, so the mixed part needs a flag of its own.
    labels = materialize(labels.withColumn("mixed", F.col("n") < GROUP_SETS).withColumn("part", F.when(~F.col("mixed"), F.col("label")).otherwise(0)))
    parts = labels.groupBy(*group, "mixed", "part").agg(F.ceil(F.sum("n") / GROUP_SETS).alias("blocks"), F.count("*").alias("n_labels"))
    whole = Window.partitionBy(*group)
    before = F.sum("blocks").over(whole.orderBy("mixed", "part")) - F.col("blocks")
    parts = parts.select("*", before.alias("first"), F.sum("blocks").over(whole).alias("all_blocks"), F.sum("n_labels").over(whole).alias("all_labels"))
    parts = materialize(parts.where("all_labels > 1"))
    placed = members.join(labels.drop("n"), [*group, "label"]).join(parts, [*group, "mixed", "part"])
    placed = placed.withColumn("block", F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    met = F.when(F.col("mixed"), F.array("block")).otherwise(_numbers(F.col("first"), F.col("blocks")))
    others = F.when(F.col("all_blocks") == 1, F.array("block")).otherwise(F.array_except(_numbers(F.lit(0), F.col("all_blocks")), met))
    return placed.select("doc_id", "band", "block", others.alias("others"))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_grams`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of distinct n-grams of words (white space apart,
    A-Z as a-z) have a Jaccard similarity of ``percent`` or more; the component is the smallest
    id reachable through links.  A text of fewer than ``n`` words is one n-gram.  Texts
    without words, null ones too, are linked with nothing.  Rows that share an id are
    one document for its links.  Rows without an id join the component of an equal set only.
    """
    signed = signatures(docs, n, percent)
    set_key = ["n_grams", "sig_a", "sig_b"]
    chosen = materialize(signed.where("n_grams > 0").groupBy(*set_key).agg(F.min("doc_id").alias("chosen")))
    sets = signed.drop("first_grams").join(chosen, set_key).where("doc_id = chosen").dropDuplicates(["doc_id"])
    sets = materialize(sets.select("doc_id", "n_grams", "min_shared"))
    found = materialize(connected_components(_links(docs, _clusters(signed, sets), sets, n, percent)))
    classes = materialize(chosen.join(found, F.col("chosen") == F.col("node"), "left").select(*set_key, F.coalesce("component", "chosen").alias("component")))
    return signed.drop("first_grams").join(classes, set_key, "left").select("doc_id", "n_grams", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of ``documents`` with a similarity of 0.9 or more over sets of three words."""
    groups = similar_groups(read_table(spark, folder, "documents"), n=3, percent=90)
    return groups.withColumnRenamed("n_grams", "n_shingles")
