"""The document operators against brute-force versions, on rows with gaps, copies and long texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import (
    languages, licenses, mixing, near_duplicates, packing, quality, repeated_passages,
    sharding, token_counts, vector_search)
from crashlens.operators import components
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash(text: str | None) -> int:
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def smallest_linked(values: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest node reachable over links of at most `bits` differing bits, by repeated sweeps."""
    root, changed = {node: node for node in values}, True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_brute_force(odd_docs, odd_rows):
    found = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    prints = {row[0]: simhash(row[1]) for row in odd_rows if row[0] is not None}
    roots = smallest_linked(prints, 3)
    for row in found:
        if row.doc_id is not None:
            assert row.fingerprint % 2 ** 64 == prints[row.doc_id]
            assert row.component_id == roots[row.doc_id]


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_links_connect_a_dense_group_of_fingerprints(spark, max_bits):
    rng = np.random.default_rng(5)
    values = {int(base) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(0, 7))))
              for base in rng.integers(0, 2 ** 62, 3) for _ in range(60)}
    prints = dict(enumerate(sorted(values)))
    nodes = spark.createDataFrame([(i, v, 1) for i, v in prints.items()], "node long, fingerprint long, copies long")
    links = near_duplicates.similar_links(nodes, max_bits).distinct()
    assert all((prints[a] ^ prints[b]).bit_count() <= max_bits for a, b in links.collect())
    roots = dict(map(tuple, components.connected_components(links).collect()))
    assert {node: roots.get(node, node) for node in prints} == smallest_linked(prints, max_bits)


def test_one_of_each_group_stays(odd_docs):
    kept = near_duplicates.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {row.doc_id for row in kept.select("doc_id").collect()}
    assert 5 in ids and 100 not in ids and 107 in ids and None in ids


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    # Made-up prose: a repeated row, a copy without doc_id, and two texts under one doc_id.
    texts = [prose(seed, "en", 80) for seed in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (3, texts[2]), (4, texts[2]), (4, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, texts[0]), (2, texts[1]), (3, texts[2]), (4, texts[3])])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 3), (2, 1)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == {i: 10 for i in range(11, 61)} | {2: 1}


def test_quality_counts_equal_brute_force(odd_docs, odd_rows):
    def counts(text: str | None) -> tuple:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))

    want = Counter((row[0], *counts(row[1])) for row in odd_rows)
    judged = quality.judge_quality(odd_docs, prior_documents=5).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                   for r in judged) == want
    kept = {row.doc_id: row.kept for row in judged}
    assert not any(kept[i] for i in (102, 103, 104, 105, 106, 110)) and kept[1] and kept[2]


def test_quality_verdict_follows_exact_quartiles(spark):
    # Made-up prose of two sources, a small and a large one, with words of different lengths.
    rng = random.Random(6)
    rows = [(i, " ".join("w" * max(1, round(rng.gauss(5 + i % 9 // 8, 1 + i % 5 // 2 * (i % 40 == 0) * 6))) + str(rng.random())[2:9]
                         for _ in range(40)), "en", "small" if i % 9 == 8 else "large") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality.judge_quality(docs, width=1.0, prior_documents=30).toPandas()
    for source, part in judged.groupby("source"):
        low, high = ((len(part) * np.quantile(part.word_length, q) + 30 * np.quantile(judged.word_length, q)) / (len(part) + 30)
                     for q in (0.25, 0.75))
        spread = max(high - low, quality.LEAST_SPREAD["word_length"])
        outside = np.maximum(low - spread - part.word_length, part.word_length - high - spread)
        sure = outside.abs() > 0.02  # the sketches' quartiles are values of the data
        assert (part.kept == (outside < 0))[sure].all() and sure.mean() > 0.9
    assert 0 < judged.kept.mean() < 1


def test_quality_drops_what_is_unusual_in_its_source(spark, odd_rows):
    rows = [row for row in odd_rows if row[0] and row[0] <= 40]
    rows.append((200, rows[0][1].replace(" ", " ### "), "en", "s1"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = quality.judge_quality(docs).where("not kept").collect()
    assert [row.doc_id for row in dropped] == [200]


def test_token_counts_equal_the_library(spark, odd_docs, odd_rows):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    more = [" ", "  a  b ", "x" + " " * 40 + "ﬁ", "a" * 50, "</s> <s> <0x41>", "▁▁ a▁b", "isn't 3.14 ====", "\x00\x01 😀"]
    docs = odd_docs.select("text").union(spark.createDataFrame([(text,) for text in more], "text string"))
    counted = docs.select("text", token_counts.token_count(spark, F.col("text"), file).alias("n")).collect()
    assert len(counted) == len(odd_rows) + len(more)
    assert all(row.n == len(library.encode(row.text or "")) for row in counted)


def test_languages_on_texts_kept_from_training(spark, odd_docs):
    model = languages.train_language_model(odd_docs.where("doc_id % 4 > 0"))
    guesses = odd_docs.select("doc_id", "lang", languages.predict_language(
        spark, F.col("text"), model).alias("g")).collect()
    for row in guesses:
        assert 0 <= row.g.score <= 1
        if row.doc_id in (102, 103, 104, 105):
            assert row.g.lang == "und"
        elif row.doc_id is not None and row.doc_id <= 40:
            assert row.g.lang == row.lang
    kept = languages.keep_known_languages(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id between 102 and 105").count() == 0


def test_rare_languages_train_the_weights(spark, monkeypatch):
    # Made-up prose: 2,000 texts of one language and 20 of the other.
    rows = [(i, prose(i, "de" if i < 20 else "en", 12), "de" if i < 20 else "en") for i in range(2020)]
    train, seen = languages.train_weights, Counter()
    monkeypatch.setattr(languages, "train_weights", lambda texts, labels, classes: (
        seen.update(labels), train(texts, labels, classes))[1])
    model = languages.train_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=100)
    assert model.languages == ["de", "en"] and seen[0] == 16 and 20 < seen[1] < 60
    fresh = spark.createDataFrame([(prose(i, "de", 12),) for i in range(5000, 5040)], "text string")
    guesses = fresh.select(languages.predict_language(spark, F.col("text"), model)["lang"].alias("lang"))
    assert guesses.where("lang = 'de'").count() >= 36


def test_word_encoder_equals_the_library_on_random_text():
    from tokenizers import Tokenizer

    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encode = packing.word_encoder(vocabulary := file.read(), cached_words=50)
    tokenizer, rng = Tokenizer.from_str(vocabulary), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("İIıßé\u0301a1日,.'#$- \n\u2009\u3000") if rng.random() < 0.8 else chr(rng.randrange(32, 0xD800))
                       for _ in range(rng.randrange(12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_refuses_vocabularies_that_keep_white_space(no_docs):
    with pytest.raises(ValueError, match="white space"):
        packing.pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json"))


def test_packing_round_trip(odd_docs, odd_rows):
    from tokenizers import Tokenizer

    file, capacity = tokenizer_file("word_bpe_49k.json"), 256
    pieces = packing.pack_documents(odd_docs, file, capacity, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(file)
    want = Counter()
    for row in odd_rows:
        want[row[0]] += len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + 1
    have, sequences, ids = Counter(), defaultdict(list), {}
    for piece in pieces:
        assert zlib.crc32(piece.ids) == piece.ids_crc32 and len(piece.ids) == 4 * piece.length
        have[piece.doc_id] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        ids[piece.doc_id, piece.start] = bytes(piece.ids)
    assert have == want
    for row in odd_rows:
        if row[0] not in (101, None):
            joined = b"".join(ids[key] for key in sorted(k for k in ids if k[0] == row[0]))
            assert np.frombuffer(joined, "<u4").tolist() == [
                *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        parts.sort()
        assert all(offset == sum(length for _, length in parts[:i]) for i, (offset, _) in enumerate(parts))
        assert sum(length for _, length in parts) <= capacity
    assert sum(have.values()) > 0.95 * capacity * len(sequences)


def test_mixing_meets_targets_and_repeats(spark, odd_docs):
    rows = [(i, f"s{min(i % 7, 3)}" if i % 7 else None, 20 + i % 90) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(sized, [3, 1, 2], 1.5).cache()
    assert mixed.count() == len(rows) and mixed.agg(F.max("copies")).first()[0] <= 2
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.max("target"),
                                         F.max("source_size")).collect()
    for _, taken, target, size in totals:
        assert abs(taken - target) <= 60 and target <= 2 * size
    assert sum(row[2] for row in totals) == pytest.approx(1.5 * sum(row[2] for row in rows))
    again = mixing.mix_sources(sized.repartition(5), [3, 1, 2], 1.5)
    assert again.exceptAll(mixed).count() == 0
    taken = mixing.mix_documents(odd_docs)
    assert taken.columns == odd_docs.columns and taken.count() > 0


def test_mixing_includes_documents_by_their_size(spark):
    # One source at half its size: documents of 10, 20 and 30 words are taken 1 : 2 : 3.
    sized = spark.createDataFrame([(i, "s", 10 * (1 + i % 3)) for i in range(6000)], "doc_id long, source string, size long")
    taken = Counter()
    for seed in range(4):
        mixed = mixing.mix_sources(sized, [1], 0.4, seed=seed).where("copies = 1")
        taken.update(dict(mixed.groupBy("size").count().collect()))
    share = 0.4 * 60 / (10 ** 2 + 20 ** 2 + 30 ** 2)  # of inclusion, for each word
    for size, n in taken.items():
        assert n / 8000 == pytest.approx(share * size, abs=0.02)


def test_licenses_are_found_whole_and_nearly_whole(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = [(1, "Some words first.\nReleased under the MIT License."), (2, "released under the MIT"), (3, None), (4, ""),
            (5, "x " * 50_000 + "Licensed under CC BY-NC 4.0."), (6, mit),
            (7, "More. " + " ".join(licenses.NOTICES["GPL-3.0"][1].split()[:44]) + " and more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    found = {row.doc_id: [(m.license, m.first_word) for m in row.m] for row in docs.select(
        "doc_id", licenses.license_notices(F.col("text"), licenses.NOTICES).alias("m")).collect()}
    assert found == {1: [("MIT", 3)], 2: [], 3: [], 4: [], 5: [("CC-BY-NC-4.0", 50_000)], 6: [],
                     7: [("GPL-3.0", 1)]}


def test_licenses_of_a_family_are_told_apart():
    forms = [(name, form) for name, forms in licenses.NOTICES.items() for form in forms]
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "ISC", "Unlicense", "CC-BY-ND-4.0",
            "CC-BY-NC-SA-4.0"} <= set(licenses.NOTICES)
    templates = [(name, np.unique(licenses.shingles(form))) for name, form in forms]
    alone = licenses.find_notices([f"Some words. {form} More words." for _, form in forms], templates)
    assert [[match[:3] for match in found] for found in alone] == [[(name, 1, 2)] for name, _ in forms]
    pairs = [(a, b) for a in forms for b in forms if a[0] != b[0]]
    both = licenses.find_notices([f"{a[1]} {b[1]}" for a, b in pairs], templates)
    assert [{match[0] for match in found} for found in both] == [{a[0], b[0]} for a, b in pairs]


def test_sharding_moves_only_into_the_new_shard(odd_docs, odd_rows, scratch):
    placed = sharding.assign_shards(odd_docs, 5).collect()
    assert len(placed) == len(odd_rows)
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 5)
    assert all(sorted(slot) == list(range(len(slot))) for slot in slots.values())
    keys = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 20_000)
    moved = sharding.jump_hash(keys, 10) != sharding.jump_hash(keys, 11)
    assert 0.08 < moved.mean() < 0.1 and np.bincount(sharding.jump_hash(keys, 10)).min() > 1800
    sharding.write_shards(odd_docs.drop("shard"), f"{scratch}/shards", 5)
    assert odd_docs.sparkSession.read.parquet(f"{scratch}/shards").count() == len(odd_rows)


def without_repeats(texts: list[bytes], length: int) -> list[bytes]:
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((i, at))
    marks = [bytearray(len(text)) for text in texts]
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            marks[i][at:at + length] = b"\1" * length
    return [bytes(c for c, gone in zip(text, mark) if not gone) for text, mark in zip(texts, marks)]


@pytest.mark.parametrize("part", [8000, 1])
def test_repeated_passages_equal_brute_force(spark, odd_docs, odd_rows, monkeypatch, part):
    monkeypatch.setattr(repeated_passages, "PART", part)  # 1 sends every key the way of crowded ones
    cut = repeated_passages.remove_repeated(odd_docs)
    assert cut.columns == odd_docs.columns
    want = without_repeats([(row[1] or "").encode() for row in odd_rows], 200)
    assert Counter((row.doc_id, row.text or "") for row in cut.collect()) == Counter(
        (row[0], text.decode("utf-8", "ignore")) for row, text in zip(odd_rows, want))


def test_parse_does_not_depend_on_what_surrounds_a_passage():
    rng = np.random.default_rng(3)
    passage = rng.integers(97, 123, 2000, dtype=np.uint8)
    phrases = [set(repeated_passages.parse(text, np.array([len(text)]), 200)[1].tolist()) for text in (
        np.concatenate([rng.integers(97, 123, n, dtype=np.uint8), passage]) for n in (300, 777))]
    assert len(phrases[0] & phrases[1]) > 15


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(400, 8)) * 100).astype(int)
    vectors[50:120] = vectors[7]  # a very common vector, so many ties
    rows = [(i * 3, vector.tolist()) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {tuple(row) for row in vector_search.top_products(table, F.col("vec_id") % 20 == 0, 5).collect()}
    want = set()
    for query, vector in rows:
        if query % 20 == 0:
            scores = sorted((-int(np.dot(vector, other)), i) for i, other in rows if i != query)[:5]
            want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)}
    assert found == want
    few = table.where("vec_id in (0, 3, 6)")
    assert vector_search.top_products(few, F.col("vec_id") == 0, 5).count() == 2


def test_empty_tables(spark, no_docs):
    file = tokenizer_file("word_bpe_49k.json")
    sized = no_docs.select("doc_id", "source", F.lit(1).alias("size"))
    results = [near_duplicates.near_duplicates(no_docs), quality.judge_quality(no_docs),
               languages.keep_known_languages(no_docs), packing.pack_documents(no_docs, file),
               mixing.mix_sources(sized, [1], 1.5), sharding.assign_shards(no_docs, 4),
               repeated_passages.remove_repeated(no_docs), vector_search.top_products(
                   spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True), 5)]
    assert [result.count() for result in results] == [0] * len(results)


def test_digest_of_repeated_passages(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = without_repeats([(row.text or "").encode() for row in rows], 200)
    digests = {row.doc_id: hashlib.sha256(text).hexdigest() for row, text in zip(rows, want)}
    found = repeated_passages.find_repeated_passages(spark, small_dir).collect()
    assert {row.doc_id: row.kept_sha256 for row in found} == digests
