"""Archives, shards and packed sequences: exact round trips and the promises of each layout."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from vetting.llm import packing, shards, warc


def archived(pages):
    files = warc.write_archives(pages, warc.archive_folder(pages))
    return files, warc.read_archives(files)


def test_pages_come_back_from_their_archives(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    stored = {r.page_id: r for r in pages.collect()}
    files, found = archived(pages)
    assert sum(r.records for r in files.collect()) == len(stored)
    first = {}
    for page in sorted(stored):
        first.setdefault(stored[page].html, page)
    rows = found.collect()
    assert len(rows) == len(stored)
    for r in rows:
        payload = (stored[r.page_id].html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if len(payload) >= 100 and first[stored[r.page_id].html] != r.page_id:
            assert (r.record_type, r.refers_to, r.html) == ("revisit", first[stored[r.page_id].html], None)
        else:
            assert (r.record_type, r.refers_to, r.html) == ("response", None, payload.decode())


def test_archives_of_odd_pages(spark):
    long = "a page of more than a hundred bytes " * 5
    rows = [(1, None, None), (2, "http://a b", ""), (3, "u", long), (4, None, long), (4, None, long), (None, "u", long), (None, None, "\r\n\r\n\0 WARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = Counter((r.page_id, r.record_type, r.refers_to) for r in archived(pages)[1].collect())
    assert found == Counter({(1, "response", None): 1, (2, "response", None): 1, (3, "response", None): 1, (4, "revisit", 3): 2,
                             (None, "revisit", 3): 1, (None, "response", None): 1})
    assert archived(pages.where("false"))[1].count() == 0


def test_archive_starts_with_its_dictionary(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    path = archived(pages)[0].first().path
    with open(path.removeprefix("file:"), "rb") as file:
        assert int.from_bytes(file.read(4), "little") == warc.DICTIONARY_FRAME


@pytest.mark.parametrize("copies", [0, 30_000])
def test_shards_are_even_and_slots_have_no_gaps(spark, documents, copies):
    """Also with one text held by most of the rows."""
    more = spark.range(copies).selectExpr("id + 1000000 as doc_id", "repeat('the same text ', 20) as text")
    docs = documents.select("doc_id", "text").unionByName(more)
    placed = shards.assign_shards(docs, shards=24).collect()
    assert Counter(r.doc_id for r in placed) == Counter(r.doc_id for r in docs.select("doc_id").collect())
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in placed)


def test_shards_of_odd_documents(odd_documents, no_documents):
    placed = shards.assign_shards(odd_documents, shards=3).collect()
    assert len(placed) == odd_documents.count() and {r.shard for r in placed} <= {0, 1, 2}
    assert shards.assign_shards(no_documents).count() == 0


def test_items_go_to_the_tightest_compatible_bin():
    rng = random.Random(5)
    items = [(rng.randint(1, 60), rng.choice("aaabcdef"), rng.randint(0, 30)) for _ in range(400)]
    lengths, sources, clusters = map(list, zip(*items))
    found = packing.pack(lengths, sources, clusters, 100)
    bins = []  # plain best fit over all bins
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        held = [b for b in bins if b["left"] >= lengths[i] and sources[i] not in b["s"] and clusters[i] not in b["c"]]
        tightest = min((b["left"] for b in held), default=100)
        own = found[i][0]
        if own == len(bins):
            assert not held
            bins.append({"left": 100, "s": set(), "c": set()})
        assert bins[own]["left"] == tightest and found[i][1] == 100 - tightest
        bins[own]["left"] -= lengths[i]
        bins[own]["s"].add(sources[i])
        bins[own]["c"].add(clusters[i])


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_every_byte_is_packed_once(request, name):
    docs = request.getfixturevalue(name)
    pieces = packing.pack_documents(docs, capacity=1000, rows_per_run=300).collect()
    sizes = Counter()
    for r in docs.select("doc_id", "text").collect():
        sizes[r.doc_id] += len((r.text or "").encode())
    packed, used = Counter({d: 0 for d in sizes}), defaultdict(list)
    for p in pieces:
        packed[p.doc_id] += p.length
        assert (p.sequence is None) == (p.length == 0)
        if p.sequence:
            used[p.sequence].append((p.offset, p.length))
    assert packed == sizes
    for held in used.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1000
