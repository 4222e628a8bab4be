"""How documents are spread over windows, on made-up sizes."""

import random

import numpy as np

from freightflow.llm.packing import _Packer, balance


def loads(windows):
    return [sum(n for _, _, n in w) for w in windows]


def test_the_number_of_windows_rises_until_none_is_exceeded():
    # Two windows hold the sum of 180, but not three whole pieces of 60.
    assert sorted(loads(balance([(i, 0, 60) for i in range(3)], 100))) == [60, 60, 60]
    draw = random.Random(4)
    for _ in range(200):
        pieces = [(i, 0, draw.randint(1, 100)) for i in range(draw.randint(1, 80))]
        windows = balance(pieces, 100)
        assert max(loads(windows)) <= 100 and sorted(p for w in windows for p in w) == pieces


def test_windows_are_nearly_equal():
    draw = random.Random(5)
    found = loads(balance([(i, 0, draw.randint(1, 900)) for i in range(500)], 4096))
    assert max(found) - min(found) < 41


def packed(sizes, capacity, group):
    packer = _Packer(capacity, group, 0)
    for key, size in enumerate(sizes):
        packer.add(key, np.arange(size, dtype="<u4"))
    packer.finish()
    return packer.done


def test_gaps_are_filled_by_the_documents_that_come_next():
    draw = random.Random(6)
    for draws in ((1, 60), (51, 70), (1, 1), (1, 700)):
        sizes = [draw.randint(*draws) for _ in range(2000)]
        rows, seen, sequences = packed(sizes, 100, 8), {}, {}
        for key, start, n, ids, total, sequence, offset in rows:
            assert total == sizes[key] and np.frombuffer(ids, "<u4").tolist() == list(range(start, start + n))
            seen.setdefault(key, []).append((start, n))
            assert offset == sequences.get(sequence, 0)
            sequences[sequence] = offset + n
        for key, runs in seen.items():
            runs.sort()
            assert [a for a, _ in runs] == [sum(n for _, n in runs[:k]) for k in range(len(runs))] and sum(n for _, n in runs) == sizes[key]
        assert len(seen) == len(sizes)
        short = [n for n in sequences.values() if n != 100]
        assert sum(short) < 100 and all(n & (n - 1) == 0 for n in short)
