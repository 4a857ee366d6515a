"""Operators on documents against plain restatements, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from routewise.llm import bpe, decontaminate, license_scan, license_texts, pii, quality_model, quality_rules, repeats, simhash


def texts(seed: int, count: int, size: int = 120) -> list[str]:
    """Made-up texts over few words, so that passages repeat; some share parts with earlier ones."""
    rng = random.Random(seed)
    words = ["ab", "cde", "F", "g,", "h.", "\u00e9t\u00e9", "12", "ij-k", "lmno"]
    found: list[str] = []
    for _ in range(count):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(rng.randint(0, size)))
        if found and rng.random() < 0.4:
            other = rng.choice(found)
            cut = rng.randint(0, len(other))
            text = text[: rng.randint(0, len(text))] + other[cut : cut + rng.randint(50, 900)]
        found.append(text)
    return found


def frame(spark, values):
    rows = [(i, t, "en", "s") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_quality_counts(spark):
    values = texts(1, 80)
    for row in quality_rules.judge_quality(frame(spark, values)).collect():
        text = values[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(repeated) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_outliers_are_rejected(spark):
    rng = random.Random(2)
    ordinary = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 300))) for _ in range(150)]
    junk = [" ".join(w + "&&$$" for w in t.upper().split()) for t in ordinary[:15]]
    rows = quality_rules.judge_quality(frame(spark, ordinary + junk)).collect()
    assert all(r.kept == (r.doc_id < 150) for r in rows)


def test_copies_of_junk_are_rejected(spark):
    """Junk that makes up two fifths of a group, as copies of one text or as different texts."""
    rng = random.Random(11)
    ordinary = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 300))) for _ in range(180)]
    junk = [" ".join(w + "&&$$" for w in t.upper().split()) for t in ordinary[:120]]
    rows = [(i, t, "en", source) for source, bad in (("a", junk[:1] * 120), ("b", junk)) for i, t in enumerate(ordinary + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert all(r.kept == (r.doc_id < 180) for r in quality_rules.judge_quality(docs).collect())


def test_license_places(spark):
    values = ["Released under the MIT License. MIT license!", "mit licenses", "GNU General Public License v3; Apache-License", "", None]
    values.append(f"x {license_texts.BSD_CONDITIONS.upper()} y")
    found = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, values)).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (2, 3, 5, "mit")
    assert (found[1].n_base, found[1].first_word, found[1].labels) == (0, None, "")
    assert found[2].base_labels == "apache,gpl" and found[2].score == 1
    assert found[3].n_words == found[4].n_words == 0 and found[4].score == 0
    assert (found[5].n_base, found[5].labels) == (0, "bsd-2-clause")


def test_license_spans(spark):
    """Whole texts, later parts of them, notices and variants, each between other words."""
    mit, isc, gnu = license_texts.MIT, license_texts.ISC, license_texts.GNU_NOTICE
    cases = {
        mit: ["mit"],
        mit[mit.index("THE SOFTWARE IS") :]: ["mit"],
        mit.replace("Software", "Program"): ["mit"],
        isc[isc.index("THE SOFTWARE IS") :]: ["isc"],
        license_texts.BSD_DISCLAIMER: ["bsd-2-clause"],
        license_texts.BSD_CONDITIONS + license_texts.BSD_NAMES + license_texts.BSD_DISCLAIMER: ["bsd-3-clause"],
        license_texts.MOZILLA: ["mpl"],
        gnu.format("Lesser General Public License", "3"): ["lgpl"],
        gnu.format("General Public License", "2"): ["gpl"],
        "licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": ["cc-by-nc-sa"],
        "available as CC BY-ND 4.0": ["cc-by-nd"],
        f"{mit} {license_texts.APACHE} {mit}": ["mit", "apache", "mit"],
        "the software is provided for any purpose, in no event shall the authors use this list of conditions": [],
    }
    docs = frame(spark, [f"some words before {text} and after" for text in cases])
    for row in license_scan.scan_licenses(docs).collect():
        text, labels = list(cases.items())[row.doc_id]
        size = len(plain(text))
        assert [s.label for s in row.spans] == labels, text
        assert all(3 <= s.start < s.end <= 3 + size for s in row.spans)
        if text in (mit, license_texts.MOZILLA):
            assert (row.spans[0].start, row.spans[0].end, row.score) == (3, 3 + size, 1)


@pytest.mark.parametrize("cell_rows", [simhash.CELL_ROWS, 8])
def test_near_duplicate_groups(spark, cell_rows):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        for _ in range(4):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(value)
    values = sorted(prints)
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(rows, "fingerprint long, node long")
    links = simhash.near_links(nodes, 4, cell_rows=cell_rows).collect()

    def groups(pairs):
        parent = list(range(len(values)))

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i

        for a, b in pairs:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        return [root(i) for i in range(len(values))]

    close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    expected = groups(close)
    assert groups([(r.a, r.b) for r in links]) == expected
    folder = simhash.job_dir(spark, "test-components")
    found = dict(simhash.smallest_reachable(spark.createDataFrame(close, "a long, b long"), folder).collect())
    assert [found.get(i, i) for i in range(len(values))] == expected


def test_fingerprints():
    for text in texts(4, 30):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    encoder = bpe.ChunkEncoder(path)
    odd = ["", "It's <|endoftext|> \u00a0 e\u0301 \x1c \x85 \u2028 x", "<|STARTOFTEXT|> \u0130stanbul", "a" * 5000, " lead and trail \n"]
    for text in [*odd, *texts(5, 40, 3000)]:
        ids, decoded = encoder.encode(text)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded.decode() == tokenizer.decode(expected, skip_special_tokens=False)


def test_tokens_of_long_words_beyond_ascii():
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    tokenizer, encoder, rng = Tokenizer.from_file(path), bpe.ChunkEncoder(path), random.Random(10)
    for letters in ("\u7684\u4e00\u662f\u4e0d\u4e86", "\u0e01\u0e32\u0e23\u0e19", "\u00e9\u00e8\u00fca"):
        for _ in range(5):
            # Words of several hundred to two thousand letters, as in prose written without spaces.
            text = " ".join("".join(rng.choices(letters, k=rng.randint(300, 2000))) for _ in range(12))
            assert len(bpe.chunk_cuts(text.encode())) > 1
            ids, _ = encoder.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block_chars", [decontaminate.BLOCK_CHARS, 300])
def test_benchmark_windows(spark, block_chars):
    values = texts(6, 60)
    items = [(f"i{k}", t[:200]) for k, t in enumerate(values[::7])] + [("short", "lmno F lmno"), ("short", "lmno F lmno"), ("none", " . "), (None, "ab cde"), ("null", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs, clean = frame(spark, values), set()
    for row in decontaminate.find_contamination(docs, benchmark, block_chars=block_chars).collect():
        words, hit, found = plain(values[row.doc_id]), set(), set()
        for item, text in items:
            own = plain(text or "")
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at : at + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found |= {item} - {None}
        clean |= set() if hit else {row.doc_id}
        assert (row.n_words, row.n_hit, row.items) == (len(words), len(hit), sorted(found))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark, block_chars=block_chars).collect()} == clean


def test_most_frequent_words(spark):
    rng = random.Random(31)
    counts = {f"w{i}": rng.choice([2, 3, 3, 3, 5, 9, 17, 40, 900]) for i in range(400)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    expected = sorted(counts, key=lambda w: (-counts[w], w))
    for most in (1, 30, 200, 399, 400, 1000):
        assert quality_model.most_frequent(frame, most) == expected[:most]


@pytest.mark.parametrize("group_runs", [repeats.GROUP_RUNS, 3])
def test_repeated_bytes(spark, group_runs):
    values = [*texts(7, 40, 500), "zz" * 600, None]
    length = 120
    counts = Counter()
    data = [(t or "").encode() for t in values]
    for b in data:
        counts.update(b[i : i + length] for i in range(len(b) - length + 1))
    for row in repeats.repeat_digests(frame(spark, values), length=length, group_runs=group_runs).collect():
        b = data[row.doc_id]
        gone = {k for i in range(len(b) - length + 1) if counts[b[i : i + length]] > 1 for k in range(i, i + length)}
        kept = bytes(c for i, c in enumerate(b) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(b), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_quality_scores_hold_out():
    rng = random.Random(8)

    def sentence():
        return " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "and", "slept"]) for _ in range(40)) + "."

    good = [sentence() for _ in range(200)]
    bad = [" | ".join(sentence().split()) for _ in range(100)] + [sentence().upper() + "!!" for _ in range(100)]
    model = quality_model.fit_quality(good[:150] + bad[::2], [1] * 150 + [0] * 100)
    assert (model.scores(good[150:]) >= 0.7).mean() > 0.9
    assert (model.scores(bad[1::2]) < 0.7).mean() > 0.9
    assert 0 < quality_model.fit_quality([], []).scores([""])[0] < 1


def test_word_vectors_cover_all_documents(spark):
    values = [*texts(12, 60), "rare words here", "rare words there", None]
    found, expected = quality_model.corpus_vectors(frame(spark, values)), quality_model.learn_vectors([t or "" for t in values])
    assert found.numbers.keys() == expected.numbers.keys() >= {"rare", "words"}
    sums = np.zeros(found.vectors.shape, np.int64)
    index = quality_model.index_vectors(list(found.numbers)[1:])
    for text in filter(None, values):
        numbers = index.word_numbers(text).tolist()
        for a, b in zip(numbers, numbers[1:]):
            sums[a] += index.vectors[b]
            sums[b] += index.vectors[a]
    assert np.allclose(found.vectors, quality_model.meaning_vectors(index, sums).vectors, atol=1e-5)


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    text = "Ask jo.doe@mail.example.com, 10.0.0.256 or 10.0.0.255; card 4111 1111 1111 1111, call +1 (555) 010-9999."
    spans = pii.base_spans(text)
    assert [(text[a:b], k) for a, b, k in spans] == [
        ("jo.doe@mail.example.com", "email"),
        ("10.0.0.255", "ip"),
        ("4111 1111 1111 1111", "card"),
        ("+1 (555) 010-9999", "phone"),
    ]
    assert pii.masked(text, spans).startswith("Ask <email>, 10.0.0.256 or <ip>; card <card>, call <phone>")


def test_model_finds_held_out_spans():
    # Made-up credentials in made-up sentences.
    rng = random.Random(9)

    def row():
        words = [rng.choice(["open", "the", "door", "now", "2024", "v1.2"]) for _ in range(12)]
        words.insert(rng.randrange(12), f'token = "{rng.getrandbits(120):030x}"')
        return " ".join(words)

    model = pii.fit_spans([row() for _ in range(300)])
    tests = [row() for _ in range(50)]
    found = pii.model_spans(model, tests)
    assert sum(f == pii.labelled_spans(t) for f, t in zip(found, tests)) >= 40
    assert pii.model_spans(model, ["no digits here", ""]) == [[], []]


def test_credentials_of_letters_only():
    # Made-up credentials in made-up sentences.
    rng = random.Random(13)

    def row():
        words = [rng.choice(["open", "the", "door", "now", "and", "wait"]) for _ in range(12)]
        value = "-".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3))
        words.insert(rng.randrange(12), f"password = '{value}'")
        return " ".join(words)

    text = "Set password = 'correct-horse-battery' first."
    assert pii.masked(text, pii.all_spans(None, [text])[0][1]) == "Set password = '<secret>' first."
    model = pii.fit_spans([row() for _ in range(300)])
    tests = [row() for _ in range(50)]
    assert sum(f == pii.labelled_spans(t) for f, t in zip(pii.model_spans(model, tests), tests)) >= 40


def test_odd_rows(spark, odd_documents):
    """Every operator gives one row per input row, with and without rows."""
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([("b", "a few short words")], "item_id string, text string")
    operators = [
        quality_rules.judge_quality,
        license_scan.scan_licenses,
        simhash.near_duplicates,
        bpe.digest_documents,
        lambda d: decontaminate.find_contamination(d, benchmark),
        lambda d: quality_model.score_quality(d, labels),
        repeats.repeat_digests,
        pii.find_personal_data,
    ]
    for operator in operators:
        ids = sorted(str(r.doc_id) for r in operator(odd_documents).collect())
        assert ids == sorted(str(r.doc_id) for r in odd_documents.collect())
        assert operator(odd_documents.where("false")).count() == 0


def test_filters_keep_columns(spark, odd_documents):
    benchmark = spark.createDataFrame([("b", "a few short words")], "item_id string, text string")
    left = decontaminate.drop_contaminated(odd_documents, benchmark)
    assert left.columns == odd_documents.columns and left.count() == 5
    masked = pii.mask_personal_data(odd_documents)
    assert masked.columns == odd_documents.columns and masked.where("text is null").count() == 1
    firsts = simhash.keep_first_copies(odd_documents)
    assert firsts.columns == odd_documents.columns and {r.doc_id for r in firsts.collect()} >= {1, 3, 4, None}
    assert repeats.remove_repeats(odd_documents).columns == odd_documents.columns



def test_passages_around_the_length(spark):
    """Copied passages go from 400 bytes on; one of over 50 words can be shorter than that."""
    rng = random.Random(12)

    def words(count: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijk", k=5)) for _ in range(count))

    found = {}
    for size in (320, 399, 400, 401, 900):
        shared = words(200)[:size]
        values = [f"{words(30)}|{shared}|{words(30)}", f"{words(20)}#{shared}#{words(40)}"]
        found[size] = [(r.n_removed, r.n_spans) for r in repeats.repeat_digests(frame(spark, values)).collect()]
    assert found == {320: [(0, 0)] * 2, 399: [(0, 0)] * 2, 400: [(400, 1)] * 2, 401: [(401, 1)] * 2, 900: [(900, 1)] * 2}


def test_base_spans_against_patterns():
    """Random strings of address and number characters against the plain patterns."""
    rng = random.Random(21)

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    for alphabet in ("ab.@@-_ 1", "0123456789.. ", "0123456789- ", "+0123456789().- "):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            found = [(m.start(), m.end(), kind) for kind, (p, valid) in patterns.items() for m in re.finditer(p, text) if valid(m[0])]
            assert pii.base_spans(text) == sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_model_reads_every_window(monkeypatch):
    """Windows at all places of texts of all lengths, with a model that marks one letter."""
    monkeypatch.setattr(pii.SpanModel, "tags", lambda self, chars: (chars == ord("X") - 31).astype(int))
    monkeypatch.setattr(pii, "WINDOWS", 7)
    rng = random.Random(22)
    texts = ["".join(rng.choices("a1 X", [90, 5, 5, 3], k=rng.choice([0, 1, 255, 256, 257, 900, 5000]))) for _ in range(60)]
    expected = [[(*m.span(), "email") for m in re.finditer("X+", t)] for t in texts]
    assert pii.model_spans(pii.SpanModel({}, {"email": (1, 99)}), texts) == expected
