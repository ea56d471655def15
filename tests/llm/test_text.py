"""Tokenizing, quality rules and licence scans against their libraries or plain Python."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vetting.llm import bpe, license_rules, licenses, outliers, token_counts


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_encoding_and_decoding_match_the_library(documents, odd_documents, folder):
    path = f"{folder}/word_bpe_49k.json"
    tokenizer = library(path)
    for docs in (documents, odd_documents):
        texts = Counter((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
        expected = Counter()
        for (doc, text), n in texts.items():
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            expected[doc, b"".join(i.to_bytes(4, "little") for i in ids), tokenizer.decode(ids, skip_special_tokens=False)] += n
        assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in bpe.encode_documents(docs, path).collect()) == expected


def test_words_of_any_shape_encode_exactly(folder):
    """Repeated letters, long words and letters that merge across many tokens."""
    path = f"{folder}/word_bpe_49k.json"
    encoder, tokenizer = bpe.WordEncoder(bpe.Vocabulary(bpe.read_definition(path))), library(path)
    texts = ["a" * n for n in range(1, 40)] + ["ab" * 900, "the" * 300 + "ing" * 200, "Σας ΌΣΟΣ İx K", "'s's 'll", "\x85 \x1c", "½²3"]
    assert [i.tolist() for i in encoder.encode(texts)] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_match_the_library(documents, odd_documents, folder):
    path = f"{folder}/byte_bpe_50k.json"
    tokenizer = library(path)
    for docs in (documents, odd_documents):
        expected = Counter()
        for r in docs.select("doc_id", "text").collect():
            n = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
            expected[r.doc_id, len((r.text or "").encode()), n, n > 100] += 1
        assert Counter(map(tuple, token_counts.count_tokens(docs, path, limit=100).collect())) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_counted_side_by_side_have_as_many_tokens_as_alone(folder, name):
    """Made-up words from one letter to several hundred, with letters of one to four bytes."""
    vocabulary = bpe.Vocabulary(bpe.read_definition(f"{folder}/{name}"))
    random = np.random.default_rng(5)
    letters = np.array([*"etaoinshrdlu" * 4, *"éß日\U0001f600 '1-\n"])
    words = ["".join(random.choice(letters, random.integers(1, 60))) for _ in range(5000)] + ["a" * n for n in (1, 40, 41, 350)]
    assert vocabulary.count_merged(words) == [len(vocabulary.merged(bpe.spelled(w))) for w in words]
    assert vocabulary.count_merged([]) == []


def test_documents_are_counted_in_steps_of_bounded_size():
    texts = ["a" * 150_000, "", "b" * 150_000, "c" * 900_000, "d"]
    assert list(token_counts._steps(texts)) == [texts[:3], texts[3:4], texts[4:]]
    assert list(token_counts._steps([])) == []


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated)


def test_quality_counts_match_plain_python(documents, texts, odd_documents, no_documents):
    found = outliers.judge_documents(documents).collect()
    assert len(found) == len(texts)
    for r in found:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed)
    odd = outliers.judge_documents(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert outliers.judge_documents(no_documents).count() == 0


def test_outliers_are_the_documents_labelled_bad(spark, documents, data_root):
    """On held labels: no good document that passes the base rules is rejected, and most bad ones are."""
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    judged = outliers.judge_documents(documents).where("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in judged if r.quality == 1]
    bad = [r.kept for r in judged if r.quality == 0]
    assert len(good) > 100 and all(good)
    assert sum(bad) <= 0.25 * len(bad)


def test_small_sources_and_languages_are_judged_too(spark, sf0001):
    """No source or language of this table has enough documents for estimates of its own."""
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", "quality")
    judged = outliers.judge_documents(spark.read.parquet(f"{sf0001}/documents.parquet")).where("not base_failed")
    found = judged.join(labels, "doc_id", "left").collect()
    assert all(r.distance is not None for r in found)
    assert {r.kept for r in found if r.quality == 1} == {True} and {r.kept for r in found if r.quality == 0} == {False}


def test_small_source_is_judged_by_its_whole_language(spark, documents):
    """Estimates of a language are the same whether its documents share one source or only some are in large ones."""
    english = documents.where("lang = 'en'")
    whole = {r.doc_id: r.distance for r in outliers.judge_documents(english.withColumn("source", F.lit("one"))).collect()}
    split = english.withColumn("source", F.when(F.col("doc_id") % 10 == 0, "small").otherwise("large"))
    small = {r.doc_id for r in split.where("source = 'small'").collect()}
    found = {r.doc_id: r.distance for r in outliers.judge_documents(split).collect() if r.doc_id in small and not r.base_failed}
    assert 0 < len(found) < 200
    assert found == pytest.approx({doc: whole[doc] for doc in found})


def plain_licences(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words) - len(parts) + 1) if words[i : i + len(parts)] == parts]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_licence_phrases_match_plain_python(documents, odd_documents, no_documents):
    for docs in (documents, odd_documents):
        expected = Counter((r.doc_id, *plain_licences(r.text)) for r in docs.select("doc_id", "text").collect())
        found = licenses.scan_licenses(docs).collect()
        assert Counter(tuple(r)[:6] for r in found) == expected
        assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)
    assert licenses.scan_licenses(no_documents).count() == 0


@pytest.mark.parametrize("text, labels, score", [
    ("SPDX-License-Identifier: Apache-2.0", "apache-2.0", 1.0),
    ("Licensed under the Apache License, Version 2.0. MIT License", "apache,apache-2.0,mit", 0.9),
    ("the GNU Affero General Public License v3", "agpl-3.0,gpl", 0.5),
    ("GNU Lesser General Public License 2.1 or General Public License 3", "gpl,gpl-3.0,lgpl-2.1", 0.5),
    ("released under CC BY-SA 4.0", "cc-by-sa-4.0", 0.9),
    ("a license to use nothing", "", 0.0),
    ("mit license, or again the mit license", "mit", 0.5),
    ("Released under the 3-clause BSD", "bsd-3-clause", 0.9),
    ("MIT No Attribution", "mit-0", 0.5),
    ("Creative\n * Commons Attribution 4.0", "cc-by-4.0", 0.5),
    ("CC Attribution 4.0", "cc-by-4.0", 0.5),
])
def test_overlapping_licence_findings(spark, text, labels, score):
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == (labels, score)


def test_grants_and_notices_without_a_name_or_identifier(spark):
    cases = {
        "Permission is hereby granted, free of charge": "mit",
        "# Permission is hereby granted, free of charge, to any person or organization\n# obtaining a copy of the software": "bsl-1.0",
        "Redistribution and use in source and binary forms": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "0bsd",
        "Permission to use, copy, modify, and distribute this software for any\n * purpose with or without fee is hereby granted, provided that the above\n * copyright notice": "isc",
        "GNU General Public License as published by\n the Free Software Foundation, either version 3 of the License": "gpl,gpl-3.0",
        "GNU Lesser General Public\n License as published by the Free Software Foundation; either\n version 2.1 of the License": "gpl,lgpl-2.1",
        "This Source Code Form is subject to the terms of the Mozilla Public\n License, v. 2.0.": "mpl-2.0",
        "redistribution of wealth, and permission to speak is granted": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(cases.values()))
    assert {r.score for r in found if r.labels} == {0.9}


def examples(pattern):
    """Every text that a pattern made of letters, [..], (?:..|..) and ? stands for."""
    part = re.search(r"\(\?:([^()?\[]*)\)(\??)|\[(\w+)\]|([\w ,])\?", pattern)
    if not part:
        return {pattern}
    group, optional, letters, letter = part.groups()
    choices = [letter, ""] if letter else list(letters) if letters else group.split("|") + [""] * bool(optional)
    return set().union(*(examples(pattern[: part.start()] + c + pattern[part.end() :]) for c in choices))


def test_no_text_that_a_rule_matches_is_passed_over():
    """Every wording of every rule has the words looked for first, and a keyword of its licence."""
    rules = license_rules.rules()
    gate, found, tried = re.compile(licenses.gate(rules)), set(), set()
    for rule in rules:
        texts = examples(rule.pattern)
        assert all(gate.search(text.upper().replace(" ", "\n * ")) for text in texts)
        found |= {(rule.label, text) for text in texts}
        tried |= {(rule.label, text) for text in texts if rule.keyword in text}
    assert found == tried


def test_own_rules_need_no_licence_word(spark):
    own = [license_rules.Rule("house", "house terms", "our house terms", 1, 0.6)]
    row = licenses.scan_licenses(spark.createDataFrame([(1, "Under our House-Terms only")], "doc_id long, text string"), own).first()
    assert (row.labels, row.score) == ("house", 0.6)


def test_there_are_hundreds_of_valid_rules():
    rules = license_rules.rules()
    assert len(rules) > 200
    assert all(re.compile(r.pattern) for r in rules)




def test_a_text_of_very_many_licence_phrases(spark):
    """Made up: more matches than could be listed one copy at a time."""
    text = "see the mit license and the apache license too " * 50_000
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (450_000, 100_000, 2, 9 * 49_999 + 6)
    assert found.base_labels == "apache,mit"
