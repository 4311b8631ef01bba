"""Token alignment, packing and whitening against plain versions.

All texts and vectors in this file are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from monthcast.llm import alignment, packing, whitening

TEXTS = [
    None, "", " ", "  two  spaces ", "a", "same text here", "same text here", "line\nend\r\n\ttab",
    "ΑΣ İ é ß 漢字 \U0001f600 é", "<|endoftext|> plain </w> <s>", "don't it's 12345 %%%", "▁ already", "ﬁ ligature",
    "\x00\x01 control", "word " * 3000, "x" * 5000,
]
SCHEMA = "doc_id long, text string, a int, piece string, slice string, groups int, part int"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "p", "s", 2, 3) for i, t in enumerate(texts)], SCHEMA)


def random_texts(seed, n):
    rng = random.Random(seed)
    parts = ["the", " ", "  ", "\n", "Token", "ization", "é", "ß", "漢", "1", "23", "'s", ".", "\t", "Σ", "!?", "a"]
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(n)]


def plain_alignment(a, b):
    """Groups and links of two lists of (id, bytes), one byte after the other."""
    owners = [[i for i, (_, piece) in enumerate(side) for _ in piece] for side in (a, b)]
    links = sorted(set(zip(*owners)))
    ends = [set(np.cumsum([len(piece) for _, piece in side]).tolist()) for side in (a, b)]
    groups, cuts = [], [0, *sorted(ends[0] & ends[1])]
    for low, high in zip(cuts, cuts[1:]):
        groups.append("|".join(",".join(str(side[i][0]) for i in sorted(set(own[low:high]))) for side, own in zip((a, b), owners)))
    return ";".join(groups), [(a[i][0], b[j][0]) for i, j in links]


def test_alignment_matches_plain_version(spark):
    texts = TEXTS + random_texts(1, 60)
    byte_bpe = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = {letter: b for b, letter in enumerate(alignment._byte_letters())}
    expected = {}
    for i, text in enumerate(texts):
        a = byte_bpe.encode(" " + text, add_special_tokens=False) if text else None
        a = [(n, bytes(letters[c] for c in t)) for n, t in zip(a.ids, a.tokens)] if text else []
        b = [(n, pieces.id_to_piece(n)) for n in pieces.encode(text or "")]
        b = [(n, bytes([int(p[3:5], 16)]) if pieces.is_byte(n) else p.replace("▁", " ").encode()) for n, p in b]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(p for _, p in side) != whole for side in (a, b)):
            a, b = [], []
        expected[i] = (len(a), len(b), *plain_alignment(a, b))
    counts = collections.Counter(link for *_, links in expected.values() for link in links)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = alignment.align_tokenizers(
        documents(spark, texts).repartition(3), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_links == len(links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
    assert sum(row.n_a == 0 for row in rows) >= 3


def test_merge_path_joins_groups_over_pieces():
    rng = np.random.default_rng(3)
    for n in (1, 2, 300, 5000):
        last = 3 * n
        a, b = (np.append(np.sort(rng.choice(last - 1, n - 1, replace=False)) + 1, last) for _ in range(2))
        found = alignment.merge_path(a, b)
        common = np.intersect1d(a, b)
        assert np.array_equal(a[found.a_groups - 1], common) and np.array_equal(b[found.b_groups - 1], common)
        everywhere = np.arange(last)
        owners = np.stack([np.searchsorted(side, everywhere, side="right") for side in (a, b)])
        assert np.array_equal(np.stack([found.a, found.b]), np.unique(owners, axis=1))


def test_words_encode_by_rank_as_the_tokenizer_does():
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.RankEncoder(file.read())
    texts = [t or "" for t in TEXTS] + random_texts(2, 3000)
    expected = tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_batch(texts)] == [e.ids for e in expected]


@pytest.mark.parametrize("capacity", [7, 64, 4096])
def test_packed_sequences_hold_every_document(spark, capacity):
    texts = TEXTS + random_texts(4, 200) + ["copy of a text"] * 50
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[i, piece] = (start, ids[start : start + capacity])
    packed = packing.pack_documents(documents(spark, texts).repartition(4), path, capacity)
    rows = packed.collect()
    ids_of = {(r.doc_id, r.piece): (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows}
    assert len(rows) == len(expected) and ids_of == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        assert (r.length * 4, r.ids_crc32) == (len(r.token_ids), zlib.crc32(r.token_ids))
        sequences[r.sequence_id].append((r.offset, r.length, bytes(r.token_ids)))
    for places in sequences.values():
        end = 0
        for offset, length, _ in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    counts = collections.Counter(r.length for r in rows)
    assert len(sequences) == sum(times for _, times in packing.plan_packing(counts, capacity))
    assert len(sequences) <= packing.least_sequences(counts, capacity) + 1
    whole = {r.sequence_id: zlib.crc32(r.token_ids) for r in packing.packed_sequences(packed).collect()}
    assert whole == {s: zlib.crc32(b"".join(ids for *_, ids in sorted(places))) for s, places in sequences.items()}


def fewest_sequences(lengths, capacity):
    """Every way to pack, shortest last."""
    lengths, best, rooms = sorted(lengths, reverse=True), len(lengths), []

    def place(i):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in {room: k for k, room in enumerate(rooms) if room >= lengths[i]}.values():
            rooms[k] -= lengths[i]
            place(i + 1)
            rooms[k] += lengths[i]
        rooms.append(capacity - lengths[i])
        place(i + 1)
        rooms.pop()

    place(0)
    return best


def test_bin_completion_finds_the_fewest_sequences():
    rng, best_fit_worse = random.Random(1), 0
    for _ in range(200):
        capacity = rng.choice([20, 50, 100])
        lengths = [rng.randrange(capacity // 5, capacity // 2 + 2) for _ in range(rng.randrange(1, 13))]
        counts, fewest = collections.Counter(lengths), fewest_sequences(lengths, capacity)
        plan, placed = packing.plan_packing(counts, capacity), collections.Counter()
        for filling, times in plan:
            assert sum(length * each for length, each in filling) <= capacity
            for length, each in filling:
                placed[length] += each * times
        assert placed == counts
        assert packing.least_sequences(counts, capacity) <= fewest == sum(times for _, times in plan)
        best_fit_worse += sum(times for _, times in packing.best_fit(counts, capacity)) > fewest
    assert best_fit_worse


def test_empty_tables_pack_and_align_to_nothing(spark):
    none = documents(spark, TEXTS).limit(0)
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.align_tokenizers(none, *files).count() == 0


VECTORS = "vec_id long, embedding array<double>, whitened int, row string, steps int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "r", 2) for i, v in enumerate(rows)], VECTORS)


def whitened(spark, rows, components=4):
    table = vectors(spark, rows).repartition(3)
    fitted = whitening.fit_whitening(table, components=components)
    return fitted, {r.vec_id: r for r in whitening.whiten(table, fitted).collect()}


@pytest.mark.parametrize("offset", [0.0, 1e9, -3e12])
def test_whitening_matches_plain_version(spark, offset):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + offset).tolist()
    rows += rows[:40] + [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6]
    fitted, found = whitened(spark, rows)
    steps = [[math.floor(256 * c) for c in v] for v in rows[:340]]
    distinct = sorted(set(map(tuple, steps)))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    assert (fitted.n, fitted.sums, set(found)) == (n, sums, set(range(340)))
    # centred exactly, in whole numbers
    centred = np.array([[float(n * x - s) / n for x, s in zip(v, sums)] for v in distinct])
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(fitted.explained, eigenvalues[::-1][:4] / eigenvalues.sum(), rtol=1e-9)
    assert fitted.identity_error < 1e-9
    for i, v in enumerate(steps):
        assert found[i].deviation == sum((n * x - s) ** 2 for x, s in zip(v, sums))
        own = np.array([(n * x - s) / n for x, s in zip(v, sums)]) @ components[:, ::-1][:, :4] / np.sqrt(eigenvalues[::-1][:4])
        assert np.allclose(np.abs(found[i].whitened), np.abs(own), atol=1e-7)


def test_whitening_of_odd_vectors(spark):
    assert whitened(spark, [None, [None], [math.nan]]) == (None, {})
    assert whitened(spark, [[]]) == (None, {})
    fitted, found = whitened(spark, [[1.0, 2.0], [1.0, 2.0]])
    assert fitted.n == 1 and found[0].whitened == [None, None] and found[0].deviation == 0
    # a shorter vector ends in zeros; the third dimension never varies
    fitted, found = whitened(spark, [[1.0], [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.5, 1.0, 0.0]])
    assert fitted.n == 3 and found[0].whitened == found[1].whitened
    assert found[0].whitened[2] is None and None not in found[0].whitened[:2]
    # entries beyond 64 bits are taken as the largest number that fits
    fitted, found = whitened(spark, [[1e300], [0.0], [-1e300]])
    assert fitted.n == 3 and [found[i].deviation for i in range(3)][0] is None
    assert abs(found[0].whitened[0]) == pytest.approx(math.sqrt(1.5))
