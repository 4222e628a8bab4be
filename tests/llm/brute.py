"""Plain Python versions of the corpus operators, to compare results with."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

SPACES = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def shared_lines(docs, min_chars=40, min_documents=5):
    """{id: (n_lines, n_dropped, kept text)} of (id, text) rows."""
    key = lambda line: line.strip(SPACES).translate(FOLD)
    found = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                found[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(found[key(x)]) < min_documents or max(found[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text."""
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(inside)


def shingles(text, n=5):
    words = [w.translate(FOLD) for w in WORD.findall(text or "")]
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def components(ids, links):
    """{id: smallest id reachable over the links}."""
    top = {i: i for i in ids}

    def find(i):
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {i: find(i) for i in ids}


def near_copies(docs, percent=75):
    """{id: (size of the shingle set, component)}."""
    sets = {i: shingles(text) for i, text in docs}
    by = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            by[x].add(i)
    common = Counter()
    for group in by.values():
        group = sorted(group)
        common.update((a, b) for k, a in enumerate(group) for b in group[k + 1 :])
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    of = components(sets, links)
    return {i: (len(s), of[i]) for i, s in sets.items()}


def repeated_bytes(docs, length):
    """{id: (kept bytes, removed bytes, runs removed)}: every byte covered by a
    string of ``length`` bytes that starts in more than one place goes."""
    data = {i: (text or "").encode() for i, text in docs}
    starts = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if starts[d[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        runs = sum(1 for k, x in enumerate(gone) if x and not (k and gone[k - 1]))
        out[i] = (bytes(b for b, x in zip(d, gone) if not x), sum(gone), runs)
    return out


def clusters(rows, width, count, rounds):
    """{id: (cluster, squared distance)} and the centroids of (id, vector) rows."""
    kept = {}
    for i, v in rows:
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = [math.floor(256 * x) for x in v]
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:count]
    centroids = [kept[i] for i in first]
    for left in range(rounds, -1, -1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}
        for k in range(len(centroids)) if left else ():
            own = [kept[i] for i, (_, c) in near.items() if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (k, d) for i, (d, k) in near.items()}, centroids


def resampled(docs, target, longest, percent, least_words, buckets=10_000):
    """{id: (features, weight, score, rank)} of (id, text) rows and target texts."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        found = words.findall((text or "").translate(FOLD))
        runs = [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(r.encode()) % buckets for r in runs]

    read = {i: features(t) for i, t in docs}
    s = Counter(b for _, found in read.values() for b in found)
    t = Counter(b for text in target for b in features(text)[1])
    ratio = lambda b: (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))
    out, able = {}, []
    for i, (n, found) in read.items():
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in found)
        h = int(sha(f"2024:{i}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(found), weight, score, None)
        able += [(-score, i)] if n >= least_words else []
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[i] = (*out[i][:3], rank)
    return out
