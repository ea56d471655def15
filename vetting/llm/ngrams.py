"""Near-duplicate documents by the Jaccard similarity of their word shingles, without missing a pair.

Candidates.  Each document's shingle hashes are dealt into buckets by hash.
Two sets whose Jaccard similarity reaches the threshold differ in few shingles,
and each of those spoils at most one bucket, so most buckets are equal in both.
Ordered by hash, the first (allowed differences + 1) bucket signatures of the
two documents must then have one in common.  Documents with a common signature
meet in a family.  Unrelated documents that merely quote the same passage
rarely have a whole bucket in common, so families stay small.

Search.  Within a family, each document is a T-occurrence query over inverted
lists from shingle to documents (DivideSkip): the short lists are merged and
counted, documents that cannot reach the required overlap fall out, and only
the rest are looked up in the long lists.  Documents that are connected already
need not find each other, so those of the largest group are not asked about.

A family too large for one task is cut into blocks, each of which also gets the
family's first document, its head.  What is connected to the head in its own
block is connected everywhere; only the others then meet all blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.tables import PARTS, attach, briefly_saved, components, in_parts, saved
from vetting.llm.words import mix, shingle_set


def _bucket_counts(n: int, threshold: int) -> set[int]:
    """The numbers of buckets under which a set of n shingles is listed, one for each size a smaller partner may have."""
    widest = max(1.0, threshold / (100 - threshold) * 2 / 3)  # shingles per bucket, few enough to leave buckets equal

    def buckets(size: int) -> int:
        return 256 if size < 32 else max(8, 1 << math.ceil(math.log2(size / widest)))

    least = max(1, -(-n * threshold // 100))
    return {buckets(size) for size in range(least, n + 1, max(1, least // 8))} | {buckets(n)}


def _signatures(shingles: np.ndarray, threshold: int) -> list[int]:
    """The bucket signatures by which any other document that is similar enough can be found."""
    n = len(shingles)
    spare = n * (100 - threshold) // threshold  # shingles in which a partner may differ
    if not spare:
        return []
    out = []
    for count in _bucket_counts(n, threshold):
        place = (shingles >> np.uint64(17)) & np.uint64(count - 1)
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.diff(place[order], prepend=np.uint64(count)))
        signs = mix(np.add.reduceat(mix(shingles[order]), starts) + np.uint64(count))
        out.append(np.partition(signs, spare)[: spare + 1] if spare + 1 < len(signs) else signs)
    return np.concatenate(out).view(np.int64).tolist()


#: Sets that are compared with all others before the largest group is known.
FIRST_ASKED = 16

#: What tells the rows of a table apart: doc_id (0 where there is none), whether there is one, and a hash of the text.
ROW = ["doc", "named", "text_hash"]


def _identified(docs: DataFrame) -> DataFrame:
    """The columns of ROW and ``text`` of each row."""
    text, doc_id = F.col("text").cast("string"), F.col("doc_id").cast("long")
    return docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc"), doc_id.isNotNull().alias("named"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def shingle_profiles(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """Per row: the columns of ROW, number of distinct shingles, digest of the set and its signatures."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), digest, _signatures(shingles, threshold)))
            found = pd.DataFrame(rows, columns=["n_shingles", "digest", "signatures"], index=batch.index)
            yield pd.concat([batch[ROW], found], axis=1)

    return _identified(docs).mapInPandas(
        profile, "doc long, named boolean, text_hash long, n_shingles long, digest binary, signatures array<long>")


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by (signature, node): the rows whose signature another row has, with its first node as ``head``.

    The first and last signature of a task may go on in its neighbours.  Their
    rows are always returned, and a row without a node names their head here.
    """
    def rows(signs, nodes, heads) -> pd.DataFrame:
        return pd.DataFrame({"signature": signs, "node": pd.array(nodes, "Int64"), "head": heads})

    signature = head = None
    alone = False  # the last signature so far has one row, which was not returned yet
    for batch in batches:
        signs, nodes = batch["signature"].to_numpy(), batch["node"].to_numpy()
        if not len(signs):
            continue
        starts = np.flatnonzero(np.concatenate(([True], signs[1:] != signs[:-1])))
        sizes = np.diff(np.append(starts, len(signs)))
        heads, kept = nodes[starts].copy(), sizes > 1
        if signature is None:
            yield rows(signs[:1], [None], heads[:1])
            kept[0] = True
        elif signs[0] == signature:
            if alone:
                yield rows([signature], [head], [head])
            heads[0], kept[0] = head, True
        signature, head, alone = signs[-1], heads[-1], not kept[-1]
        wanted = np.repeat(kept, sizes)
        yield rows(signs[wanted], nodes[wanted], np.repeat(heads, sizes)[wanted])
    if signature is not None:
        yield rows([signature, signature][: 1 + alone], [None, head][: 1 + alone], [head, head][: 1 + alone])


def _candidate_groups(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``family``: every two different sets with a common signature are together in some family.

    Equal sets have equal signatures, so the one ``node`` that they have in ``classes`` stands for all of them.

    All documents that share a signature could search each other, but near
    copies share many.  So each document joins the family of the smallest head
    among its signatures, and only a signature whose documents are then in
    different families gets a family of its own.
    """
    def shared_in(part: int) -> DataFrame:
        own = profiles.select("digest", F.filter("signatures", lambda s: F.pmod(s, F.lit(PARTS)) == part).alias("signatures"))
        sets = own.groupBy("digest").agg(F.first("signatures").alias("signatures")).join(classes.select("digest", "node"), "digest")
        postings = sets.select(F.explode("signatures").alias("signature"), "node")
        ordered = postings.repartitionByRange("signature", "node").sortWithinPartitions("signature", "node")
        return ordered.mapInPandas(_shared, "signature long, node long, head long")

    first, *others = map(shared_in, range(PARTS))
    found = saved(first, "shared-signatures", *others)
    divided = found.where("node is null").groupBy("signature").agg(F.min("head").alias("first"))  # two per task and part at most
    shared = (found.where("node is not null").join(F.broadcast(divided), "signature", "left")
              .select("signature", "node", F.coalesce("first", "head").alias("head")))
    own = saved(shared.groupBy("node").agg(F.min("head").alias("family"), F.count("*").alias("postings")), "own-families")
    placed = saved(attach(shared, own, "node", "postings").select("signature", "node", "head", "family"), "placed-signatures")
    spread = placed.groupBy("signature").agg(F.count("*").alias("rows"), (F.min("family") != F.max("family")).alias("apart"))
    apart = attach(placed, saved(spread, "signature-spread"), "signature", "rows").where("apart").select("node", F.col("head").alias("family"))
    return own.select("node", "family").unionByName(apart).distinct()


class _Forest:
    """Disjoint sets over 0..n-1 in which the smallest member is the root."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def link_similar(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For sorted distinct hash sets in order of size, the smallest index each is connected to by links.

    A link is 100 * intersection >= threshold * union.  A few sets of all sizes
    are compared with all others first.  Sets that are then in the largest
    group need no comparison of their own: any set outside it is compared with them.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    lists = np.repeat(np.arange(n), sizes)[order]
    ordered = tokens[order]
    heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    names, lengths = ordered[heads], np.diff(np.append(heads, len(ordered)))
    forest = _Forest(n)

    def link(i: int) -> None:
        """Connect set i with all that are similar to it."""
        needed = -(-threshold * sizes[i] // 100)
        first, end = np.searchsorted(sizes, needed), np.searchsorted(sizes, sizes[i] * 100 // threshold, "right")
        if end - first < 2:
            return
        at = np.searchsorted(names, sets[i])
        at = at[np.argsort(lengths[at], kind="stable")]
        # DivideSkip: the longest lists are probed, fewer of them than the overlap that is needed.
        long = min(needed - 1, int(needed / (0.01 * math.log2(lengths[at[-1]] + 1) + 1)))
        short = at[: len(at) - long]
        merged = np.concatenate([lists[heads[k] : heads[k] + lengths[k]] for k in short])
        counts = np.bincount(merged, minlength=n)
        found = np.flatnonzero(counts >= needed - long)
        found = found[(found >= first) & (found < end) & (found != i)]
        left = long
        for k in at[len(at) - long :][::-1]:
            if not len(found):
                break
            postings = lists[heads[k] : heads[k] + lengths[k]]
            if len(postings) == n:
                hit = 1
            else:
                place = np.searchsorted(postings, found)
                hit = postings[np.minimum(place, len(postings) - 1)] == found
            counts[found] += hit
            left -= 1
            found = found[counts[found] + left >= needed]
        shared = counts[found]
        for j in found[100 * shared >= threshold * (sizes[i] + sizes[found] - shared)]:
            forest.join(i, int(j))

    asked = set(np.linspace(0, n - 1, min(n - 1, FIRST_ASKED), dtype=int).tolist())
    for i in asked:
        link(i)
    largest = int(np.bincount([forest.root(i) for i in range(n)]).argmax())
    for i in range(n):
        if i not in asked and len(asked) < n - 1 and forest.root(i) != forest.root(largest):
            link(i)
            asked.add(i)
    return np.array([forest.root(i) for i in range(n)])


def _search(size: int, threshold: int):
    """For the documents of one block: each ``node`` with the ``root`` it is connected to, and whether the head is elsewhere."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, size) for text in group["text"]]
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        nodes = group["node"].to_numpy()[order]
        roots = link_similar([sets[i] for i in order], threshold)
        head = roots[nodes == group["head"].iloc[0]]
        return pd.DataFrame({"node": nodes, "root": nodes[roots], "loose": ~np.isin(roots, head)})

    return search


def _family_links(docs: DataFrame, families: DataFrame, size: int, threshold: int, block_shingles: int) -> DataFrame:
    """Edges ``a, b`` that connect what the links inside families connect."""
    weights = families.groupBy("family").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("members"), F.min("node").alias("head"))
    blocks = F.ceil(F.col("weight") / F.lit(block_shingles)).cast("int")
    members = attach(families, saved(weights, "family-sizes"), "family", "members").select(*ROW, "node", "n_shingles", "family", "head", blocks.alias("blocks"))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)

    def searched(rows: DataFrame, name: str, *groups: str) -> DataFrame:
        """What ``_search`` finds in each of the groups; texts move to their rows and then to their groups, a part at a time."""
        pairs = zip(in_parts(_identified(docs), "text_hash"), in_parts(rows, "text_hash"))
        first, *others = [texts.join(part, ROW).select("node", "text", "head", *groups) for texts, part in pairs]
        with briefly_saved(first, "family-texts", *others) as texts:
            first, *others = [part.groupBy(*groups).applyInPandas(_search(size, threshold), "node long, root long, loose boolean")
                              for part in in_parts(texts, "family")]
            return saved(first, name, *others)

    in_blocks = members.withColumn("block", F.explode(F.when(F.col("node") == F.col("head"), every_block).otherwise(F.array("block"))))
    found = searched(in_blocks, "block-links", "family", "block")
    edges = found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))

    divided = saved(members.where("blocks > 1"), "divided-families")
    loose = saved(divided.select("node", "family", "n_shingles").join(found.where("loose").select("node").distinct(), "node"), "loose-documents")
    if loose.isEmpty():
        return edges
    parts = loose.groupBy("family").agg(F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("parts"))
    parts = saved(parts, "loose-sizes")
    # Every loose document meets all documents of its family: those of each block, one part of the loose ones at a time.
    rest = divided.join(parts, "family")
    apart = rest.join(loose.select("node", "family"), ["node", "family"], "left_semi")
    apart = apart.withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int")).withColumn("block", F.explode(every_block))
    rest = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = searched(apart.unionByName(rest), "loose-links", "family", "part", "block")
    return edges.unionByName(met.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80, block_shingles: int = 2_000_000) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group of near copies it belongs to.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles (A-Z lower-cased) is at least ``threshold`` percent.
    Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest doc_id
    that links lead to, itself included, and ``text_hash``.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle.  A text without words, or NULL, is linked with nothing.  Rows that
    share a doc_id are linked only by their texts.  A row without a doc_id can
    be linked; component_id is NULL if no member of its group has an id.  Extra
    columns are ignored; an empty table gives an empty result.
    """
    doc_id = F.when(F.col("named"), F.col("doc"))
    with briefly_saved(shingle_profiles(docs, size, threshold), "signed-profiles") as signed:
        profiles = saved(signed.drop("signatures"), "shingle-profiles")
        filled = profiles.where("n_shingles > 0")
        # Documents with equal sets form a class; its node, a number of its own, stands for it in all searches.
        first = F.min_by(F.struct(*ROW, "n_shingles"), F.struct(*ROW)).alias("first")
        classes = filled.groupBy("digest").agg(F.count("*").alias("members"), F.min(doc_id).alias("least_id"), first)
        classes = saved(classes.select("digest", F.monotonically_increasing_id().alias("node"), "members", "least_id", "first.*"), "shingle-classes")
        candidates = _candidate_groups(signed.where("n_shingles > 0"), classes)
        families = saved(classes.select(*ROW, "node", "n_shingles").join(candidates, "node"), "families")
    linked = components(_family_links(docs, families, size, threshold, block_shingles))
    linked = saved(classes.select("digest", "node", "members", "least_id").join(linked, "node", "left")
                   .select("digest", "members", "least_id", F.coalesce("component", "node").alias("component")), "linked-classes")
    groups = saved(linked.groupBy("component").agg(F.min("least_id").alias("component_id"), F.count("*").alias("classes")), "shingle-groups")
    placed = saved(attach(linked.select("digest", "members", "component"), groups, "component", "classes").select("digest", "members", "component_id"), "placed-classes")
    columns = [doc_id.alias("doc_id"), "n_shingles", "component_id", "text_hash"]
    return (attach(filled, placed, "digest", "members").select(columns)
            .unionByName(profiles.where("n_shingles = 0").withColumn("component_id", doc_id).select(columns)))
