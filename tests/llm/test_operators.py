"""The corpus operators against plain Python versions, on small rows made up for
the tests: null and empty texts, repeated rows, ties, copies and long passages."""

import gzip
import json
import os
import random
import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path[:0] = [os.path.dirname(__file__)]
import brute
from freightflow.llm import chunks, dom, maintext, warc
from freightflow.llm.columns import filled, word_count
from freightflow.llm.fingerprint import fingerprint, likeness, to_hex
from freightflow.llm.linededup import drop_shared_lines
from freightflow.llm.mixing import mix_sources
from freightflow.llm.nearcopies import near_copies
from freightflow.llm.neighbours import with_next
from freightflow.llm.packing import fill_windows, pack
from freightflow.llm.repeats import remove_repeats
from freightflow.llm.repetition import repetition
from freightflow.llm.suffixes import suffix_array

TOKENIZER = f"{os.environ.get('TOKENIZER_DIR')}/word_bpe_49k.json"


def phrase(draw, n):
    return " ".join("".join(draw.choices("abcdefgé", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id, with odd ones, exact copies, edited copies and shared lines."""
    draw = random.Random(8)
    shared = [phrase(draw, 12) for _ in range(3)]
    out = {0: None, 1: "", 2: " \t\n ", 3: "one two", 4: "One two", 5: "x" * 3000, 6: "a b " * 400, 7: "Ünï\n\n" + shared[0].upper() + "\r"}
    for i in range(8, 60):
        body = [phrase(draw, draw.randint(3, 80)) for _ in range(draw.randint(1, 5))]
        out[i] = "\n".join(body + [shared[i % 3] + " "] * (i % 4 > 0))
    for i in range(60, 100):
        words = (out[i - 50] or "").split(" ")
        words[draw.randrange(len(words))] = "edited"
        out[i] = " ".join(words) if i % 3 else out[i - 50]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "extra") for i, t in texts.items()]
    # Further columns are named like ones that the operators make.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id string").repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shared_lines(docs, texts):
    got = by_id(drop_shared_lines(docs))
    assert {i: (r.lines.n_lines, r.lines.n_dropped, r.text) for i, r in got.items()} == brute.shared_lines(texts.items())


def test_repetition_counts(docs, texts):
    for i, r in by_id(repetition(docs)).items():
        found = r.repetition
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == brute.counts(texts[i])
        assert not (found.base_failed and found.kept)


def test_near_copies(docs, texts):
    assert {i: (r.n_shingles, r.component_id) for i, r in by_id(near_copies(docs)).items()} == brute.near_copies(texts.items())


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_strings(docs, texts, length):
    got = by_id(remove_repeats(docs, length=length))
    assert {i: (bytes(r.kept), r.n_removed, r.n_spans) for i, r in got.items()} == brute.repeated_bytes(texts.items(), length)


def test_suffix_array():
    draw = random.Random(2)
    for size in range(60):
        for letters in (b"a", b"ab", b"abcd"):
            text = bytes(draw.choices(letters, k=size))
            assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def test_packing_is_a_partition_of_all_tokens(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, TOKENIZER, capacity=256, group=4).collect():
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert np.frombuffer(r.ids, "<u4").tolist() == own and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for runs, sizes in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for name, run in runs.items():
            run.sort()
            total = sum(n for _, n in run)
            assert [a for a, _ in run] == [sum(n for _, n in run[:k]) for k in range(len(run))]
            assert total == sizes[name] if sizes else (total <= 256 and total & (total - 1) == 0)


def test_windows_never_exceed_their_capacity():
    draw = random.Random(3)
    for _ in range(50):
        pieces = [(i, 0, draw.randint(1, 100)) for i in range(draw.randint(1, 60))]
        loads = [sum(n for _, _, n in w) for w in fill_windows(pieces, 100)]
        assert sum(loads) == sum(n for _, _, n in pieces) and max(loads) <= 100 and len(loads) == -(-sum(loads) // 100)


def test_mix(docs, texts):
    rows = mix_sources(docs).collect()
    assert sorted((r.doc_id, r.mix) for r in rows) == sorted((r.doc_id, r.mix) for r in mix_sources(docs.repartition(5)).collect())
    assert len(rows) == len(texts)
    sized = docs.select("doc_id", "source", word_count(filled("text")).alias("words"))
    assert sorted((r.doc_id, r.mix) for r in rows) == sorted((r.doc_id, r.mix) for r in mix_sources(sized, size=F.col("words")).collect())
    found = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        assert r.mix.size == brute.counts(texts[r.doc_id])[0] and 0 <= r.mix.copies <= 3
        found[r.source][0] += r.mix.size
        found[r.source][1] = r.mix.target
        found[r.source][2] += r.mix.size * r.mix.copies
    total = sum(size for size, _, _ in found.values())
    # Four sources weigh 1, 2, 3 and 1; none reaches three times its size here.
    for source, weight in (("s0", 1), ("s1", 2), ("s2", 3), (None, 1)):
        size, target, taken = found[source]
        assert target <= 3 * size + 1e-6 and abs(taken - target) < 0.15 * target
    assert sum(t for _, t, _ in found.values()) == pytest.approx(total)


def test_fingerprints(docs, texts):
    printed = docs.select("doc_id", "text", fingerprint("text").alias("p"))
    rows = with_next(printed, columns=("doc_id", "text", "p")).select("*", to_hex(F.col("p")).alias("hex"), likeness(F.col("p"), F.col("next.p")).alias("near")).collect()
    order = sorted(texts)
    prints = {}
    for r in rows:
        assert r.next.doc_id == order[(order.index(r.doc_id) + 1) % len(order)]
        assert prints.setdefault(r.text or "", r.hex) == r.hex
        a, b = brute.shingles(r.text), brute.shingles(r.next.text)
        if len(a) > 30 and len(b) > 30:
            assert abs(r.near - brute.jaccard(a, b)) < 0.2


def test_repeated_chunks(spark):
    draw = random.Random(5)
    passages = [phrase(draw, 60) for _ in range(30)]
    rows = [(i, f"{phrase(draw, 40)} {passages[i % 30] if i % 2 else ''} {phrase(draw, 50)}") for i in range(90)] + [(90, None)]
    got = by_id(chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i for i, r in got.items() if r.n_removed} == {i for i in range(30, 90) if i % 2}
    assert all(i % 30 in r.copied_from for i, r in got.items() if r.n_removed)


def test_gear_hash_depends_on_the_last_bytes_only():
    data = np.frombuffer(random.Random(1).randbytes(500), np.uint8)
    whole = chunks.gear_hash(data)
    assert all(chunks.gear_hash(data[i - 31 : i + 1])[-1] == whole[i] for i in range(31, 500))


def test_main_text_of_unseen_templates():
    model = maintext.train([], pages=300)
    composer = maintext._Composer(["long text " * 9, "another one, with more of it. " * 4], ["short", "two words"], seed=77)
    rows, labels = zip(*(composer.page() for _ in range(100)))
    right = (model.log_odds(np.concatenate(rows)) > 0) == np.concatenate(labels)
    assert right.mean() > 0.97


def test_main_text(spark):
    # Made-up pages; the last ones are broken or empty.
    body = "<p><b>First &amp; long  paragraph, with some words in it.<br><p>Second one, also with several words in it.</p>"
    page = f'<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></ul></nav><article><h1>Head</h1>{body}</article><footer>&copy; us</footer>'
    rows = [(1, page), (2, None), (3, ""), (4, "<<<"), (5, page)]
    got = {r.page_id: r.text for r in maintext.main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    want = "Head First & long paragraph, with some words in it. Second one, also with several words in it."
    assert (got[1], got[2], got[3], got[5]) == (want, "", "", want)


def test_derived_records_link_back():
    page = "<title>A  b</title><p>Hé"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + page.encode("latin-1")
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/"}
    made = warc.derive(warc.write_record("response", source, http))
    assert [m["type"] for m in made] == ["metadata", "conversion"] and made[1]["content"].decode() == "Hé"
    about = json.loads(made[0]["content"])
    assert about["title"] == "A b" and about["payload_digest"] == warc.sha1(page.encode("latin-1"))
    for m in made:
        fields, content = warc.read_record(m["record"])
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Block-Digest"] == warc.sha1(content) and content == m["content"]
    assert warc.derive(None) == warc.derive(b"junk") == warc.derive(warc.write_record("request", source, b"")) == []


def chunked(data, size=7):
    parts = [data[i : i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def bare_deflate(data):
    made = zlib.compressobj(wbits=-15)
    return made.compress(data) + made.flush()


PAGE = "<title>A</title><p>Made-up page, zwölf words. ".encode() * 90


@pytest.mark.parametrize(
    "fields, body, payload",
    [
        ("Transfer-Encoding: chunked", chunked(PAGE), PAGE),
        ("Content-Encoding: gzip", gzip.compress(PAGE, mtime=0), None),
        ("content-encoding: x-gzip", gzip.compress(PAGE[:900], mtime=0) + gzip.compress(PAGE[900:], mtime=0), None),
        ("Content-Encoding: gzip", gzip.compress(PAGE, mtime=0)[:-6] + b"wrong!", None),
        ("Content-Encoding: deflate", zlib.compress(PAGE), None),
        ("Content-Encoding: deflate", bare_deflate(PAGE), None),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(PAGE, mtime=0)), gzip.compress(PAGE, mtime=0)),
        ("Transfer-Encoding: gzip, chunked", chunked(gzip.compress(PAGE, mtime=0)), PAGE),
        # Stored decoded, with the old headers.
        ("Content-Encoding: br\r\nTransfer-Encoding: chunked", PAGE, None),
        ("Content-Encoding: gzip", PAGE, None),
        ("Content-Encoding: deflate", PAGE, None),
    ],
    ids=range(11),
)
def test_coded_responses_give_their_text(fields, body, payload):
    """The responses are composed for the test; one has a wrong checksum on purpose."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{fields}\r\n\r\n".encode() + body
    about, text = (m["content"] for m in warc.derive(warc.write_record("response", {"WARC-Record-ID": "<urn:uuid:1>"}, http)))
    assert text.decode() == warc.visible_text(PAGE.decode())
    assert json.loads(about)["title"] == "A" and json.loads(about)["payload_digest"] == warc.sha1(payload or body)


def test_unknown_coding_is_named():
    http = b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n" + bytes(range(200))
    about, text = (m["content"] for m in warc.derive(warc.write_record("response", {}, http)))
    assert text == b"" and json.loads(about)["not_decoded"] == "br"


def test_repeated_headers_are_kept(spark):
    # Made-up cookies and ids.
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n<p>x"
    record = warc.write_record("response", {"WARC-Concurrent-To": "<urn:uuid:2>\n<urn:uuid:3>"}, http)
    assert record.count(b"WARC-Concurrent-To: ") == 2
    rows = warc.derive_records(spark.createDataFrame([(bytearray(record),)], "record binary")).collect()
    assert [r.source_headers["WARC-Concurrent-To"] for r in rows] == ["<urn:uuid:2>\n<urn:uuid:3>"] * 2
    assert json.loads(rows[0].content)["http"]["Set-Cookie"] == "a=1\nb=2"


def test_empty_tables(docs):
    none = docs.where("false")
    for made in (drop_shared_lines(none), repetition(none), near_copies(none), remove_repeats(none), pack(none, TOKENIZER), mix_sources(none), chunks.drop_repeated_chunks(none), with_next(none)):
        assert made.count() == 0


def test_words_split_at_ascii_space_only():
    from freightflow.llm.textarrays import slices, words

    text = "a b\x0bc  d e"
    for part in slices(pa.array([None, text, text[:3]])):
        assert np.diff(words(part).of).tolist() == [0, 3, 1]
    assert dom.parse("")[0].tag == "html"
