"""Operators on document texts, against the libraries or a plain version, on small
invented rows: nulls, empty and very long texts, repeated rows, extra columns."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from wattbook.llm import (
    bit_groups,
    packing,
    personal_data,
    piece_counts,
    prefix_bpe,
    quality_grades,
    token_files,
    weighted_fingerprints,
)
from wattbook.llm.tokens import byte_level_encoder, default_tokenizer
from wattbook.session import new_work_path

SCHEMA = "doc_id bigint, text string, ids string, part int"
WORDS = "the meter reads seven hundred units of energy in this cold winter month".split()
# Made-up texts, some with addresses and numbers that belong to nobody.
TEXTS = [
    None, "", " ", "\n\n", "one", " two  spaces\t\n here ", "É à ü\r\nß ñ", "中文 текст ٣٤ 😀", "a\x1cb",
    "It's <|endoftext|> he'll", "no 192.168.0.1 or 300.1.2.3 and me.x+y@mail.example.com!",
    "call +1 (234) 555-0199 or pay 4111 1111 1111 1111", "word " * 3000, "x" * 20000,
    " ".join(WORDS), " ".join(WORDS), " ".join(WORDS * 9), " ".join(WORDS * 9) + " more",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[14], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4")


def test_byte_level_ids_are_those_of_the_library():
    path = default_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in TEXTS:
        assert np.array_equal(byte_level_encoder(path).encode(text), ids_of(tokenizer, text)), text


def test_packing_places_every_token_once(docs, empty):
    path = default_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, len(piece.ids) // 4))
        texts[piece.doc_id].append((piece.start, bytes(piece.ids)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == packing.WINDOW or end & (end - 1) == 0
    for i, text in enumerate(TEXTS):
        if i != 14:  # this row is repeated
            expected = np.append(ids_of(tokenizer, text), 1).astype("<u4").tobytes()
            assert b"".join(ids for _, ids in sorted(texts[i])) == expected
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_give_back_all_ids_in_order(spark, docs, empty):
    path, tokenizer = new_work_path(spark, "test"), default_tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, tokenizer)
    rows = (token_files.read_token_files(spark, path)
            .join(token_files.segment_starts(spark, path), ["part", "segment"]).collect())
    at = 0
    for row in sorted(rows, key=lambda r: r.before + r.segment_start):
        assert row.before + row.segment_start == at
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        expected = np.append(byte_level_encoder(tokenizer).encode(text), 0).astype("<u4")
        assert bytes(row.ids) == expected.tobytes()
        at += len(expected)
    assert len(rows) == len(TEXTS) + 2
    path = new_work_path(spark, "test")
    token_files.write_token_files(empty, path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0


def test_coded_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(1, int), np.full(5000, 7), rng.integers(0, 50000, 70001),
                (rng.pareto(1, 9999) * 10).astype(int) % 50257):
        table = token_files.frequency_table(ids)
        assert table.sum() == 1 << token_files.SCALE and (table[ids] > 0).all()
        assert np.array_equal(
            token_files.decode_block(len(ids), *token_files.encode_block(ids, table), table), ids)


def test_word_tokens_are_those_of_the_library(docs, empty):
    path = default_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = prefix_bpe.decode_documents(prefix_bpe.encode_documents(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = ids_of(tokenizer, "no id" if row.doc_id is None else TEXTS[row.doc_id])
        assert bytes(row.ids) == ids.tobytes()
        assert row.decoded == tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    assert prefix_bpe.encode_documents(empty, path).count() == 0


def test_piece_counts_are_those_of_a_unigram_tokenizer(docs, empty):
    vocabulary = piece_counts.sentencepiece_vocabulary(default_tokenizer("piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    for row in piece_counts.count_pieces(docs, vocabulary).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        assert row.n_tokens == len(tokenizer.encode(text or "").ids), text
    assert piece_counts.count_pieces(empty, vocabulary).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
              for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_all_pairs(docs, empty):
    prints = {i: plain_simhash(text) for i, text in enumerate(TEXTS)}
    rows = bit_groups.near_groups(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    for row in rows:
        if row.doc_id is not None:
            assert row.bits % 2**64 == prints[row.doc_id]
            assert row.component_id == root[row.doc_id]
    kept = bit_groups.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({*root.values(), None})
    assert bit_groups.near_groups(empty).count() == 0


def test_links_join_chains_and_dense_groups(spark):
    # Made-up fingerprints: a chain in steps of 4 bits, a cluster around one value, one alone.
    chain = [(1 << 4 * i) - 1 for i in range(1, 9)]
    cluster = [0x7123456789ABCDEF ^ (1 << i) for i in range(0, 60, 3)]
    rows = [(b, 1) for b in [*chain, *cluster, 0x5555000055550000]]
    links = bit_groups.near_links(spark.createDataFrame(rows, "bits bigint, copies bigint"))
    roots = {r.node: r.root for r in bit_groups.connected_components(links).collect()}
    assert {roots.get(b, b) for b in chain} == {min(chain)}
    assert {roots.get(b, b) for b in cluster} == {min(cluster)}
    assert len(roots) == len(chain) + len(cluster) - 2


def test_fingerprints_estimate_weighted_jaccard(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 120, 400)) for _ in range(30)]
    texts += [None, "", texts[0]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.fingerprint
             for r in weighted_fingerprints.fingerprint_texts(frame, ["doc_id"]).collect()}
    assert len(found) == len(texts) and found[30] == found[31] and found[32] == found[0]

    def weights(text):
        return Counter({word: n.bit_length() for word, n in Counter(text.split()).items()})

    errors = []
    for i in range(29):
        a, b = weights(texts[i]), weights(texts[i + 1])
        equal = sum(found[i][4 * k:4 * k + 4] == found[i + 1][4 * k:4 * k + 4] for k in range(32)) / 32
        errors.append(equal - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.06


def test_fingerprints_are_unbiased_where_weights_differ(spark):
    # Each word once against 16 times: weights 1 and 5, so the exact similarity is 0.2.
    words = [[f"w{7 * i + k}" for k in range(7)] for i in range(700)]
    rows = [(i, " ".join(w), " ".join(w * 16)) for i, w in enumerate(words)]
    frame = spark.createDataFrame(rows, "doc_id int, once string, often string")
    once, often = (
        weighted_fingerprints.fingerprint_texts(frame, ["doc_id"], side).withColumnRenamed("fingerprint", side)
        for side in ("once", "often"))
    alike = weighted_fingerprints.likeness(F.col("once"), F.col("often"))
    mean = once.join(often, "doc_id").agg(F.avg(alike)).first()[0]
    assert abs(mean - 0.2) < 0.01


def plain_luhn(digits):
    """What the checksum of a card number leaves over; 0 for a valid one."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def plain_spans(text):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) < 256),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and not plain_luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, passes) in enumerate(checks)
                  for m in re.finditer(pattern, text or "") if passes(m[0]))


def test_personal_data_matches_plain_patterns(spark, docs):
    rng = np.random.default_rng(2)
    parts = ["1", "12", "255", "256", ".", "a@b", "@", "+", "-", " ", "(", ")", "_", "c.d", "é", "😀",
             "4111111111111111", "+1 (234) 555-1234", "1.2.3.4"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(400)]
    texts += ["1 " * 20000, "a" * 20000, "a@b" + ".c" * 10000, None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    nothing_more = personal_data.SpanJudge("0D", 1.0)
    for row in personal_data.find_personal_data(frame, nothing_more).collect():
        assert [tuple(s) for s in row.base_spans] == plain_spans(texts[row.doc_id])
        assert row.spans == row.base_spans
    clean = personal_data.redact(docs, nothing_more)
    assert clean.columns == docs.columns
    text = {r.doc_id: r.text for r in clean.collect()}
    assert text[10] == "no <ip> or 300.1.2.3 and <email>!"
    assert text[11] == "call <phone> or pay <card>" and text[0] is None


def test_numbers_side_by_side_are_judged_one_by_one(spark):
    # Invented numbers and a judge that knows cards by their checksum and phones by their form.
    judge = personal_data.SpanJudge(
        "if(f.digits = 16 and f.checksum = 1 or f.digits = 11 and f.brackets = 2, 1D, 0D)", 0.5)
    cards, grouped = "4111111111111111 5500000000000004", "4111 1111 1111 1111 5500 0000 0000 0004"
    texts = {
        f"é {cards} end": [(2, 2, 18), (19, 2, 35)],
        f"😀 {grouped}": [(2, 2, 21), (22, 2, 41)],
        "+1 (234) 555-0199 190.137.223.204": [(0, 3, 17), (18, 1, 33)],
        "1 " * 30 + cards: [(60, 2, 76), (77, 2, 93)],
    }
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in personal_data.find_personal_data(frame, judge).collect():
        assert set(texts[row.text]) <= {tuple(s) for s in row.spans}, row.text


def test_judge_adds_what_resembles_checked_finds(spark):
    # Invented numbers: with a plus they are checked finds, without one the trees decide.
    rows = [f"call +1 (2{i:02d}) 555-{i:04d} now" for i in range(60)]
    rows += [f"item 12-{i:04d}-7 of {i:06d}" for i in range(200)]
    frame = spark.createDataFrame([(t,) for t in rows], "text string")
    judge = personal_data.fit_judge(frame)
    new = spark.createDataFrame([("call 1 (234) 555-0100 now",), ("item 12-0007-7 of 001234",)], "text string")
    found = {r.text: len(r.spans) for r in personal_data.find_personal_data(new, judge).collect()}
    assert found["item 12-0007-7 of 001234"] == 0
    assert found["call 1 (234) 555-0100 now"] == 1


def test_judge_finds_common_formats_that_no_check_knows(spark):
    # Invented numbers and addresses; most phones lack the plus sign that the checks need.
    rows = [f"call +1 (2{i:02d}) 555-{i:04d} or me{i}@mail.example.com" for i in range(60)]
    rows += [f"ring 1 (3{i % 100:02d}) 555-{i:04d} today" for i in range(400)]
    rows += [f"item 12-{i:04d}-7 of {i:06d}, order {7 * 10**9 + i * 7919}, 2024-01-{i % 28 + 1:02d} 10" for i in range(200)]
    frame = spark.createDataFrame([(t,) for t in rows], "text string")
    found = personal_data.find_personal_data(frame, personal_data.fit_judge(frame)).collect()
    assert all([(s.start, s.kind, s.end) for s in r.spans] == [(5, 3, 21)] for r in found if r.text[:4] == "ring")
    assert not any(r.spans for r in found if r.text[:4] == "item")
    spelled = spark.createDataFrame([("write me (at) mail (dot) example (dot) com",)], "text string")
    added = personal_data.find_personal_data(spelled, personal_data.fit_judge(frame)).first().spans
    assert [tuple(s) for s in added] == [(6, 0, 42)]


def test_judge_learns_from_different_texts_and_all_documents(spark):
    # Invented numbers. The text that comes first by hash is repeated more often than the sample is large.
    rows = [f"call +1 (2{i % 100:02d}) 555-{i:04d} now" for i in range(150)]
    rows += [f"item 12-{i:04d}-7 of {i:06d}, order {7 * 10**9 + i * 7919}" for i in range(150)]
    hashed = "select text, xxhash64(text) as h from {t} order by h"
    order = spark.sql(hashed, t=spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    copies = spark.createDataFrame([(t,) for t in rows + [order[0].text] * 200], "text string")
    phone = spark.createDataFrame([("call 1 (234) 555-0100 now",)], "text string")
    judge = personal_data.fit_judge(copies, sample=100)
    assert len(personal_data.find_personal_data(phone, judge).first().spans) == 1
    # Parts of words that look like phones, in texts behind the sample only.
    words = [(f"part x1 (3{i % 100:02d}) 555-{i:04d}y",) for i in range(300)]
    behind = [r for r in spark.sql(hashed, t=spark.createDataFrame(words, "text string")).collect()
              if r.h > order[100].h]
    parts = spark.createDataFrame([(r.text,) for r in behind], "text string")
    judge = personal_data.fit_judge(copies.union(parts), sample=100)
    assert personal_data.find_personal_data(parts, judge).filter("size(spans) > 0").count() == 0


def test_judge_finds_cards_side_by_side(spark):
    # Invented numbers: those that pass the checksum are cards, the others are not.
    def luhn_digit(number):
        return next(d for d in "0123456789" if not plain_luhn(number + d))

    cards = [number + luhn_digit(number) for number in (str(4 * 10**14 + i * 7919 ** 3) for i in range(201))]
    other = [card[:-1] + str((int(card[-1]) + 1) % 10) for card in cards]
    rows = [f"pay {card} or {wrong}" for card, wrong in zip(cards, other)]
    judge = personal_data.fit_judge(spark.createDataFrame([(t,) for t in rows], "text string"))
    new = spark.createDataFrame([(f"{cards[3]} {cards[8]}",), (f"{other[3]} {other[8]}",)], "text string")
    found = [[tuple(s) for s in r.spans] for r in personal_data.find_personal_data(new, judge).collect()]
    assert found == [[(0, 2, 16), (17, 2, 33)], []]


def test_quality_grades_on_held_out_documents(spark, empty):
    # Invented ratings: rude words mean grade 0, strange marks grade 1.
    rng = np.random.default_rng(5)

    def text(grade):
        words = [f"word{w}" for w in rng.integers(0, 300, 60)]
        if grade == 0:
            words[3:9] = ["rude", "nasty"] * 3
        return " ".join(w + "###" if grade == 1 else w for w in words)

    rows = [(i, text(i % 3), i % 3) for i in range(900)] + [(900, None, 2), (901, "", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = quality_grades.fit_grades(frame, frame.filter("doc_id < 600"), 3)
    graded = {r.doc_id: r for r in quality_grades.grade_documents(frame, model, 2).collect()}
    right = np.mean([graded[i].selected == (i % 3 == 2) for i in range(600, 900)])
    assert len(graded) == 902 and right > 0.97
    kept = quality_grades.select_documents(frame, model, 2)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in graded.items() if r.selected}
    unrated = quality_grades.fit_grades(frame, frame.limit(0), 3)
    assert quality_grades.select_documents(frame, unrated, 2).count() == 902
    assert quality_grades.grade_documents(empty, model, 2).count() == 0


def test_simhash_reads_very_long_texts_whole():
    text = "end of text " * 20000 + "other words at the very end"
    assert bit_groups.simhash(text) % 2**64 == plain_simhash(text)
