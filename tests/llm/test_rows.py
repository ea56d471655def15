"""What every text operator leaves as it is: ids of any size, missing ids, and extra columns with any name."""

import os
from collections import Counter

import pytest
from vetting.llm import bpe, digests, divergence, licenses, lines, ngrams, outliers, packing, shards, token_counts, toxicity, warc

IDS = [2**60 + 1, 2**62 + 5, -(2**62) - 7, None, 2**53 + 1, 3]

#: Names that the operators use inside.
NAMES = ["doc", "text_hash", "whole", "kept_id", "kept_mark", "text_mark", "node", "named", "digest", "size", "key", "cluster", "task", "held_out", "terms", "score", "plain"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of different words, all in one partition, with an extra column for each of NAMES."""
    rows = [(i, " ".join(f"{chr(97 + w)}word{n}" for w in range(26)), "en", f"s{n % 2}", *[0] * len(NAMES))
            for n, i in enumerate(IDS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in NAMES)).coalesce(1)


OPERATORS = {
    "lines": lines.drop_shared_lines,
    "copies": digests.deduplicate,
    "near copies": ngrams.near_duplicates,
    "tokens": lambda d: bpe.encode_documents(d, tokenizer("word_bpe_49k.json")),
    "quality": outliers.judge_documents,
    "shards": shards.assign_shards,
    "counts": lambda d: token_counts.count_tokens(d, tokenizer("byte_bpe_50k.json"), 1024),
    "packing": packing.pack_documents,
    "licences": licenses.scan_licenses,
    "toxicity": lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "doc_id % 2 as toxic")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_ids(docs, name):
    found = OPERATORS[name](docs)
    assert Counter(r.doc_id for r in found.select("doc_id").collect()) == Counter(IDS)
    for column in {"keep_id", "component_id"} & set(found.columns):
        assert Counter(r[0] for r in found.select(column).collect()) == Counter(IDS)


def test_archives_keep_ids(spark):
    """Made up: two pages with the same content and large ids, one without an id."""
    page = "a page of more than a hundred bytes " * 5
    rows = [(2**60 + 1, "u", page), (2**60 + 3, "u", page), (None, "u", "x"), (2**62 + 5, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages)))
    assert {(r.page_id, r.refers_to) for r in found.collect()} == {(2**60 + 1, None), (2**60 + 3, 2**60 + 1), (None, None), (2**62 + 5, None)}


def test_source_comparison_takes_extra_columns(docs):
    assert divergence.source_divergence(docs, least_documents=1).count() > 0
