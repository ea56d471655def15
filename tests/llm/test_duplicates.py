"""Line, exact and near-duplicate removal against plain Python over all documents."""

import hashlib
import re
import time
from collections import defaultdict

import numpy as np
import pytest

from vetting.llm import digests, lines, ngrams, tables
from vetting.llm.words import shingle_set, word_hashes
from vetting.session import work_dir


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def cut_lines(texts):
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            key = lower(line.strip(" \t\n\x0b\x0c\r"))
            if len(key) >= 20:
                holders[key].add(doc)
    gone = {k: max(d) for k, d in holders.items() if len(d) >= 3}
    return {doc: [line for line in (text or "").split("\n") if gone.get(lower(line.strip(" \t\n\x0b\x0c\r")), doc) == doc]
            for doc, text in texts.items()}


def test_shared_lines_match_plain_python(documents, texts):
    expected = cut_lines(texts)
    found = lines.drop_shared_lines(documents).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.kept_text == "\n".join(expected[row.doc_id])
        assert row.n_lines - row.n_dropped == len(expected[row.doc_id])


def test_a_very_common_line_is_split_over_tasks(spark):
    rows = spark.range(40_000).selectExpr("id as doc_id", "concat('a line that every document has\\nown line number ', id, ' of this text') as text")
    kept = lines.drop_shared_lines(rows).where("n_dropped = 0").collect()
    assert [r.doc_id for r in kept] == [39_999]


def test_shared_lines_of_odd_documents(odd_documents, no_documents):
    found = lines.drop_shared_lines(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r.n_dropped == 0 for r in found)
    assert lines.drop_shared_lines(no_documents).count() == 0


def test_exact_copies_match_plain_python(documents, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[hashlib.sha256(lower(text).encode()).hexdigest()].append(doc)
    found = {r.doc_id: r for r in digests.deduplicate(documents).collect()}
    assert set(found) == set(texts)
    for digest, members in groups.items():
        for doc in members:
            assert tuple(found[doc])[1:] == (max(members), len(members), doc == max(members), digest)


def test_index_remembers_earlier_loads(spark):
    path = work_dir(spark, "test-index")
    first = digests.DigestIndex(spark, path, buckets=4)
    first.add(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))
    first.close()
    again = digests.DigestIndex(spark, path, buckets=4)
    found = {r.doc_id: (r.keep_id, r.kept) for r in again.add(spark.createDataFrame([(3, "A"), (4, "c"), (5, "c")], "doc_id long, text string")).collect()}
    assert found == {3: (1, False), 4: (5, False), 5: (5, True)}
    assert again.entries().count() == 3
    again.close()


def test_a_repeated_load_keeps_the_same_documents(spark):
    index = digests.DigestIndex(spark, work_dir(spark, "test-index"), buckets=4)
    texts = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string")
    first, again, other = ({r.doc_id for r in index.add(texts, load).where("kept").collect()} for load in ("monday", "monday", "tuesday"))
    assert first == again == {2, 3} and other == set() and index.entries().count() == 2
    index.close()


def test_several_loads_keep_what_a_single_load_keeps(spark, documents):
    single = digests.deduplicate(documents).where("kept").collect()
    index, kept, known = digests.DigestIndex(spark, work_dir(spark, "test-index")), {}, 0
    for load in range(3):
        found = index.add(documents.where(f"doc_id % 3 = {load}")).collect()
        known += sum(r.text_sha256 in kept for r in found)
        new = {r.text_sha256: r.doc_id for r in found if r.kept}
        assert not new.keys() & kept.keys()
        kept |= new
        assert all(r.keep_id == kept[r.text_sha256] for r in found)
    assert known > 0 and kept.keys() == {r.text_sha256 for r in single}
    assert index.entries().count() == len(single)
    index.close()


def test_index_keeps_its_buckets_under_other_settings(spark):
    path, setting = work_dir(spark, "test-index"), "spark.sql.shuffle.partitions"
    before, texts = spark.conf.get(setting), spark.range(60).selectExpr("id as doc_id", "concat('text ', id) as text")
    try:
        for partitions, kept in ((7, 60), (3, 0), (16, 0)):
            spark.conf.set(setting, partitions)
            index = digests.DigestIndex(spark, path)
            assert index.add(texts).where("kept").count() == kept
            assert index.buckets == 7 and index.entries().count() == 60
            index.close()
    finally:
        spark.conf.set(setting, before)


def test_index_without_a_stored_number_of_buckets_needs_it_given(spark):
    path = work_dir(spark, "test-index")
    spark.range(1).selectExpr("'a' as digest", "id as keep_id", "id as group_size").write.parquet(path)
    with pytest.raises(ValueError, match="buckets"):
        digests.DigestIndex(spark, path)


def test_exact_copies_of_odd_documents(odd_documents, no_documents):
    found = digests.deduplicate(odd_documents).collect()
    assert len(found) == odd_documents.count()
    same = [r for r in found if r.doc_id in (11, 12, 13)]
    assert {(r.keep_id, r.group_size, r.kept) for r in same} == {(13, 3, False), (13, 3, True)}
    assert digests.deduplicate(no_documents).count() == 0


def near_groups(texts, size, threshold):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()
    root = {d: d for d in texts}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ordered = sorted((d for d in sets if sets[d]), key=lambda d: len(sets[d]))
    for at, a in enumerate(ordered):
        for b in reversed(ordered[:at]):
            if 100 * len(sets[b]) < threshold * len(sets[a]):
                break
            shared = len(sets[a] & sets[b])
            if 100 * shared >= threshold * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in texts}


@pytest.mark.parametrize("size, threshold, block", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 700)])
def test_near_copies_match_comparing_all_pairs(documents, texts, size, threshold, block):
    """The last case cuts families into blocks that have to meet."""
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngrams.near_duplicates(documents, size, threshold, block).collect()}
    assert found == near_groups(texts, size, threshold)


def test_a_large_group_of_near_copies_is_cut_and_stays_whole(spark):
    """Made up: 2,000 and 20 variants of two texts that share half of their words, searched in eight blocks."""
    def variants(first, last, start):
        words = " ".join(f"w{i}" for i in range(start, start + 60))
        text = f"concat_ws(' ', transform(split('{words}', ' '), (w, i) -> if(i = id % 60, concat(w, 'x', id), w)))"
        return spark.range(first, last).selectExpr("id as doc_id", f"{text} as text")

    found = ngrams.near_duplicates(variants(0, 2000, 0).unionByName(variants(5000, 5020, 30)), size=1, threshold=90, block_shingles=15_000).collect()
    assert {(r.doc_id < 5000, r.component_id) for r in found} == {(True, 0), (False, 5000)} and len(found) == 2020


def test_near_copies_of_odd_documents(odd_documents, no_documents):
    found = ngrams.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None and r.doc_id != 5}
    assert groups[13] == groups[12] == groups[11] == 11 and groups[1] == 1 and groups[2] == 2
    assert ngrams.near_duplicates(no_documents).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 164)]
    edges = spark.createDataFrame(chain + [(i, 7) for i in range(8, 60)] + [(3, 3)], "a long, b long")
    found = {r.node: r.component for r in tables.components(edges).collect()}
    assert found == {i: 100 for i in range(101, 165)} | {i: 7 for i in range(8, 60)}


def test_word_hashes_are_independent_of_place_and_piece():
    data = ("alpha  beta\talpha " * 100_000).encode()
    hashes = word_hashes(data)
    assert len(hashes) == 300_000 and len(np.unique(hashes)) == 2
    assert (hashes[::3] == hashes[0]).all() and hashes[0] == hashes[2]
    assert len(shingle_set("a b c d", 3)) == 2 and len(shingle_set(" \n", 3)) == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    """Otherwise a job of many steps holds the shuffles of all of them on disk at once."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    halves = tables.in_parts(spark.range(1000), "id")
    table = tables.saved(halves[0].repartition(3, "id"), "halves", *[h.repartition(3, "id") for h in halves[1:]])
    assert sorted(r.id for r in table.collect()) == list(range(1000))
    ends = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < ends:
        time.sleep(0.1)  # Spark removes them in the background
    assert not shuffles() - before
