"""Digest and size columns that the jobs derive from their operators' results, against plain Python."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_duplicates import cut_lines
from vetting.llm import jobs


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def small(spark, data_root):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()}


def test_digests_of_kept_lines(spark, sf0001, small):
    kept = {doc: sha("\n".join(lines)) for doc, lines in cut_lines(small).items()}
    assert {r.doc_id: r.kept_sha256 for r in jobs.shared_lines(spark, sf0001).collect()} == kept


def test_sizes_and_checksums_of_shards(spark, sf0001, small):
    data = {doc: (text or "").encode() for doc, text in small.items()}
    found = {r.doc_id: (r["size"], r.text_crc32) for r in jobs.document_shards(spark, sf0001).collect()}
    assert found == {doc: (len(d) + 8, zlib.crc32(d)) for doc, d in data.items()}


def test_digests_of_ids_and_decoded_texts(spark, sf0001, small):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    expected = {}
    for doc, text in small.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.encoded_documents(spark, sf0001).collect()} == expected
