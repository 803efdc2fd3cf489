"""Vector codes, token alignment and packing against brute force, through their reports.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tierline.llm import packing, queries, vector_codes
from tierline.llm.byte_tokens import ByteEncoder
from tierline.llm.token_alignment import piece_bytes

ODD_TEXTS = [None, "", " ", "  two  spaces ", "tab\tand\nline\n\n end", "<|endoftext|> in a <|endoftext|>text", "x▁y",
             "日本語 and 한국어", "emoji 👩‍👩‍👧", "\x00\x1c control", "<s> <0x41> </s>", "word" * 9000, "CAPS, it's 1234567!", "ﬁ ligature é",
             "a　b\xa0c"]
WORDS = ["wind", "river", "été", "stone", "Blue", "seven", "cloud", "path,", "night.", "don't", "glass", "rain", "42"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(prose(rng, rng.choice([1, 5, 40, 300])) for _ in range(60)), prose(rng, 6000)]
    rows = [(i, t, [None, "", "web", "web", "web", "books"][i % 6], "clash", 5) for i, t in enumerate(texts)]
    rows += [(100, texts[20], "web", "clash", 5), (100, texts[20], "web", "clash", 5), (None, "no id", "web", "clash", 5)]
    folder = save(spark, tmp_path_factory.mktemp("docs"), "documents", rows,
                  "doc_id long, text string, source string, queue string, length int")
    return folder, rows


def test_byte_encoder_gives_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(1)
    odd = ["a", "É", "\n", " ", "  ", "\t", "1", "²", "!", "'s", "　", "\xa0", "<|endoftext|>", "中", "\x1c", "\x85", "😀", "word"]
    texts = ["".join(rng.choices(odd, k=rng.randrange(9))) for _ in range(3000)] + [t for t in ODD_TEXTS if t]
    for plain in (False, True):
        encoder = ByteEncoder(definition, plain)
        library.encode_special_tokens = plain
        for text in texts:
            ids = np.frombuffer(encoder.encode(text), encoder.width).tolist()
            assert ids == library.encode(text, add_special_tokens=False).ids, text
            if plain:
                assert b"".join(encoder.tokens[i] for i in ids) == text.encode()


def test_byte_encoder_follows_other_definitions(tmp_path):
    import json

    from tokenizers import Tokenizer

    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        parts = json.load(f)
    parts["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(parts)
    encoder = ByteEncoder(definition)
    want = Tokenizer.from_str(definition).encode("Hello big World", add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode("Hello big World"), encoder.width).tolist() == want
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError, match="byte-level"):
        ByteEncoder(f.read())


# vectors

def brute_codes(rows, entries=64, parts=16, rounds=2):
    kept = {i: [min(max(math.floor(256 * x), -vector_codes.LIMIT), vector_codes.LIMIT) for x in v]
            for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for v in cut.values():
                groups[nearest(v[p], book)[1]].append(v[p])
            for k, own in groups.items():
                book[k] = [sum(x) // len(own) for x in zip(*own)]
    out = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in own), sum(d for d, _ in own)) for i, own in out.items()}, digest


@pytest.mark.parametrize("n", [700, 20])
def test_vector_codes_equal_brute_force(spark, tmp_path, n):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 32))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 9] + 0.2 * rng.normal(size=32)], [None, 1, 2][i % 3]) for i in range(n)]
    rows[5] = (5, None, 1)
    rows[6] = (6, [float("nan"), *[0.0] * 31], 1)
    rows[7] = (7, [float("-inf"), *[0.0] * 31], 1)
    rows[8] = (8, [None, *[0.0] * 31], 1)
    rows[9] = (9, [1e30, -1e30, *[0.0] * 30], 2)
    rows += [(n + i, rows[0][1], 3) for i in range(n // 3)]  # a third are copies
    folder = save(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in queries.vector_codes_report(spark, folder).collect()}
    want, digest = brute_codes(rows)
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert {r.codebooks_sha256 for r in got.values()} == {digest}
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += want.get(i, (0, 0))[1]
    assert all(got[i].label_error == by_label[label] for i, _, label in rows if i in got)


def test_vector_codes_of_nothing(spark, tmp_path):
    folder = save(spark, tmp_path, "embeddings", [(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert queries.vector_codes_report(spark, folder).collect() == []


def test_vectors_of_another_length_are_left_out_and_uneven_parts_refused(spark):
    rows = spark.createDataFrame([(1, [1.0] * 4, "x"), (2, [1.0] * 8, "x"), (3, [], "x")], "vec_id long, embedding array<double>, error string")
    coded, books = vector_codes.compress(rows, parts=2)
    assert [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()] == [(1, b"\0\0", 0)]
    assert books.tolist() == [[[256, 256]], [[256, 256]]]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(rows, parts=3)


def test_neighbours_on_the_hilbert_curve_are_neighbours_in_space():
    for axes, side in ((2, 16), (3, 8)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * axes), -1).reshape(-1, axes)
        steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid * 1023 // (side - 1))], axis=0)).sum(1)
        assert np.mean(steps == 1) > 0.9 and steps.max() <= 2 * axes


# alignment

def brute_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from tierline.llm.byte_tokens import _alphabet

    a_model, b_model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    letters, out = _alphabet(), []
    for text in texts:
        text, sides = text or "", []
        if text:
            ids = a_model.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in ids])
            sides.append([(i, piece_bytes(b_model.id_to_piece(i))) for i in b_model.encode(text)])
        if not text or any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
            out.append(([], [], [], []))
            continue
        spans = []
        for side in sides:
            at, own = 0, []
            for i, b in side:
                own.append((i, at, at + len(b)))
                at += len(b)
            spans.append(own)
        a, b = spans
        links, first = [], 0
        for i, lo, hi in a:
            while b[first][2] <= lo:
                first += 1
            k = first
            while k < len(b) and b[k][1] < hi:
                links.append((i, b[k][0]))
                k += 1
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        lists = [[[] for _ in cuts] for _ in range(2)]
        for own, side in zip(lists, spans):
            g = 0
            for i, _, hi in side:
                own[g].append(str(i))
                g += hi == cuts[g]
        groups = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(*lists))
        out.append((a, b, links, groups, len(cuts)))
    return out


def test_token_agreement_equals_brute_force(spark, documents, monkeypatch):
    folder, rows = documents
    found = brute_alignment([r[1] for r in rows])
    held = Counter(pair for x in found for pair in set(x[2]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = Counter()
    for (i, *_), x in zip(rows, found):
        links = x[2]
        want[(i, len(x[0]), len(x[1]), x[4] if links else 0, len(links), sum(held[p] == best[p[0]] for p in links),
              sum(held[p] for p in links), hashlib.sha256(x[3].encode()).hexdigest() if links else "")] += 1
    assert Counter(map(tuple, queries.token_agreement(spark, folder).collect())) == want
    # the same when most pairs are too rare for the table in memory
    monkeypatch.setattr("tierline.llm.token_alignment.COMMON_SHARE", 0.01)
    assert Counter(map(tuple, queries.token_agreement(spark, folder).collect())) == want


# packing

def test_packed_pieces_hold_every_id_once(spark, documents):
    folder, rows = documents
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = ByteEncoder(f.read())
    ids = [np.r_[np.frombuffer(encoder.encode(t), encoder.width), 1].astype("<u4") for _, t, *_ in rows]
    pieces = queries.packed_pieces(spark, folder).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    times = Counter(r[0] for r in rows)
    for (i, *_), own in zip(rows, ids):
        mine = sorted(by_doc[i], key=lambda p: p.start)
        assert sum(p.length for p in mine) == times[i] * len(own) and {p.doc_tokens for p in mine} == {len(own)}
        for p in mine:
            assert p.ids_crc32 == zlib.crc32(own[p.start:p.start + p.length].tobytes())
        assert times[i] > 1 or [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
    total, sizes = sum(map(len, ids)), []
    for k in range(len(by_sequence)):
        at = 0
        for p in sorted(by_sequence[k], key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        sizes.append(at)
    assert sum(sizes) == total and sizes[:total // 2048] == [2048] * (total // 2048)
    assert all(n & (n - 1) == 0 for n in sizes)


def test_sources_are_mixed_evenly_all_along(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.choice([3, 60, 700])), "ab"[i % 4 == 0]) for i in range(800)]
    rows += [(1000 + i, "tiny", f"rare{i}") for i in range(30)] + [(2000, prose(rng, 8000), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json"), end_id=1, length=256, window=40)
    source, stream = {i: s for i, _, s in rows}, pieces.orderBy("sequence_id", "offset").collect()
    total, at, dealt = Counter(), 0, Counter()
    for p in stream:
        total[source[p.doc_id]] += p.length
    n = sum(total.values())
    assert n > 20 * 40 * 256
    for p in stream:
        at += p.length
        dealt[source[p.doc_id]] += p.length
        # a part of 16 sequences and the neighbouring documents of a window's border at most
        assert all(abs(dealt[s] - total[s] * at / n) < 16 * 256 + 3000 for s in "ab")
    rare = [p.sequence_id for p in stream if source[p.doc_id].startswith("rare")]
    assert max(rare) - min(rare) > n / 256 / 2  # single documents of small sources don't meet in one place
    whole = {r.sequence_id: r for r in packing.sequences(pieces).collect()}
    assert all(len(r.ids) == 4 * sum(r.lengths) for r in whole.values()) and len(whole[0].ids) == 4 * 256


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(docs, tokenizer("byte_bpe_50k.json"), end_id=1).collect() == []


def test_queues_take_turns():
    order = packing.take_turns(np.array([0, 0, 0, 1, 1, 1]), np.array([10, 10, 10, 10, 10, 10]), 20)
    assert order.tolist() == [0, 3, 1, 4, 2, 5]
    sizes = np.array([1000, *[10] * 50, *[10] * 50])
    order = packing.take_turns(np.array([0] * 51 + [1] * 50), sizes, 100)
    assert sorted(order.tolist()) == list(range(101)) and order[0] == 0  # the long one first, then its source waits
