"""Corpus operators against plain versions of the same rules, on small tables made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwear.llm import (encoder, exact_dedup, language, licenses, mixing, packing, privacy, simhash, substring_dedup,
                           token_files, vector_forest)
from fleetwear.llm.components import components
from fleetwear.llm.staging import fresh_path, stage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Extra columns with names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size int, kept string, vector string"


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts():
    rng = random.Random(7)
    vocabulary = [f"word{i}" for i in range(200)]
    shared = " ".join(rng.choices(vocabulary, k=80))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    texts += [f"{t[:30]} {shared[40 * k:]} tail{k}" for k, t in enumerate(texts[:8])]
    texts += texts[:6] + [None, None, "", " ", "!?", "a", "z " * 400, "x" * 30_000, texts[0].upper()]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k % 17 else None, t, "en", None if k % 5 == 0 else "ab"[k % 2], 1, "x", "y") for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[1], rows[1]], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df):
    return [(r["doc_id"], r["text"]) for r in df.collect()]


def test_piece_encoder_equals_whole_encoding():
    rng = random.Random(3)
    parts = ["a", "Bc", " ", "  ", "\n", "'s", "é", "́", "12", ".", "$$", "中", "😀", " ", "<|endoftext|>", "_", "DENİZİ", "\t", "ß"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + [None]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        enc = encoder.PieceEncoder(_path(name), keep=500)
        for text, ids in zip(texts, enc.encode(texts), strict=True):
            assert ids.tolist() == enc.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_packing_is_gapless_and_tight(docs, none):
    pieces = packing.pack(docs, _path("byte_bpe_50k.json"), capacity=256, end_id=0).collect()
    t = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    want = Counter((i, len(t.encode(x or "").ids) + 1) for i, x in _rows(docs))
    assert sum(n * c for (_, n), c in want.items()) == sum(p["length"] for p in pieces)
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == by_sequence.get(p["sequence_id"], 0)
        by_sequence[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(by_sequence.values()) <= 256
    assert len(by_sequence) <= 1.05 * sum(by_sequence.values()) / 256 + 1
    assert packing.pack(none, _path("byte_bpe_50k.json")).count() == 0


def test_a_piece_above_a_capacity_is_an_error():
    with pytest.raises(ValueError):
        packing.best_fit_slots({60: 1}, 64, max_cost=2500)


def test_vector_capacities_hold():
    counts = {n: 7 * n % 23 + 1 for n in range(1, 50)}
    loads, placed = {}, Counter()
    for length, first, last, sequence, each, place in packing.best_fit_slots(counts, 64, max_documents=5, max_cost=2500):
        for k in range(last - first + 1):
            loads.setdefault(sequence + k // each, []).append((place + k % each * length, length))
            placed[length] += 1
    assert placed == counts
    for load in loads.values():
        load.sort()
        assert [a for a, _ in load] == [sum(n for _, n in load[:k]) for k in range(len(load))]
        assert sum(n for _, n in load) <= 64 and len(load) <= 5 and sum(n * n for _, n in load) <= 2500


def test_repeated_words_are_looked_up_once(monkeypatch):
    asked, find = [], encoder.IdTable.find
    monkeypatch.setattr(encoder.IdTable, "find", lambda table, pieces: asked.extend(pieces) or find(table, pieces))
    enc = encoder.PieceEncoder(_path("byte_bpe_50k.json"))
    ids = list(enc.encode(["one two two\nthree", "two one one"] * 500))
    assert len(ids) == 1000 and len(asked) < 20
    assert ids[-1].tolist() == enc.tokenizer.encode("two one one", add_special_tokens=False).ids



def test_token_files_round_trip(spark, docs, none):
    folder = fresh_path(spark, "corpus")
    token_files.write_token_files(docs, _path("word_bpe_49k.json"), folder, end_id=1)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    t = Tokenizer.from_file(_path("word_bpe_49k.json"))
    want = Counter()
    for i, text in _rows(docs):
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want[i, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == want
    ids = [r["doc_id"] for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:k]) for k in range(len(got))]
    empty = fresh_path(spark, "corpus")
    token_files.write_token_files(none, _path("word_bpe_49k.json"), empty, end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("largest", [True, False])
def test_exact_groups(docs, none, largest):
    groups = {}
    for i, text in _rows(docs):
        groups.setdefault(text or "", []).append(i)
    keep = {t: (max if largest else min)([i for i in ids if i is not None], default=None) for t, ids in groups.items()}
    want = Counter((i, keep[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    got = exact_dedup.exact_groups(docs, largest).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    left = exact_dedup.drop_exact_copies(docs, largest)
    assert left.columns == docs.columns
    assert Counter((i, t or "") for i, t in _rows(left)) == Counter((keep[t], t) for t in groups)
    assert exact_dedup.exact_groups(none).count() == exact_dedup.drop_exact_copies(none).count() == 0


def test_a_text_shared_by_most_rows_spans_ranges(spark):
    many = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, string(id), 'same') AS text").repartition(6)
    got = exact_dedup.exact_groups(many).filter("group_size > 1").selectExpr("keep_id", "group_size").distinct().collect()
    assert [tuple(r) for r in got] == [(1, 2666)]
    assert exact_dedup.drop_exact_copies(many).count() == 1335


def _plain_simhash(text):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    import xxhash
    hashes = [xxhash.xxh64(" ".join(words[k:k + 3]).encode(), seed=42).intdigest() for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def _groups(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in linked:
        old, new = sorted((root[a], root[b]), reverse=True)
        root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_simhash_groups(docs, none):
    prints = [(i, _plain_simhash(t)) for i, t in _rows(docs)]
    distinct = sorted({p for _, p in prints})
    root = _groups(distinct, [(a, b) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= 2])
    least = {r: min((i for i, p in prints if root[p] == r and i is not None), default=None) for r in root.values()}
    got = simhash.near_duplicates(docs).collect()
    assert Counter(map(tuple, got)) == Counter((i, f"{p:016x}", least[root[p]]) for i, p in prints)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(least)
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_fingerprint_links_are_complete(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints):
        for bits in (1, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    assert {(min(r), max(r)) for r in simhash.links(frame, 3).collect()} == want


def _joins_that_gather_a_table(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_copies_of_fingerprints_are_never_gathered_in_one_place(spark):
    """The table is small enough to be sent around, but not the 17 copies that each fingerprint gets."""
    prints = stage(spark.range(1000).select(F.xxhash64("id").alias("print")), "prints")
    assert _joins_that_gather_a_table(simhash.links(prints, 2)) == 0


def test_groups_of_fingerprints_are_never_gathered_in_one_place(docs):
    assert _joins_that_gather_a_table(simhash.near_duplicates(docs)) == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(200, 200), (300, 299)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()))
    assert got == {**{k: 0 for k in range(61)}, **{k: 100 for k in range(100, 140)}, 299: 299, 300: 299}


@pytest.mark.parametrize("busy", [2, 2000])
def test_repeated_windows_are_removed(docs, none, busy, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUSY", busy)
    rows = [(i, WORDS.findall(t or "")) for i, t in _rows(docs)]
    starts = Counter(tuple(w[k:k + 35]) for _, w in rows for k in range(len(w) - 34))
    want = Counter()
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 34) if starts[tuple(w[k:k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeats(docs).collect())) == want
    assert substring_dedup.remove_repeats(none).count() == 0


def test_language_accuracy_on_held_out_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = language.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert got and np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got)


def test_language_of_odd_texts(docs, none):
    got = language.predict_languages(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    for r in got:
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")), r
    assert language.predict_languages(none).count() == 0


def test_a_text_with_many_copies_does_not_fill_the_language_sample(spark):
    rng = random.Random(2)
    words = {lang: ["".join(rng.choices(letters, k=6)) for _ in range(300)] for lang, letters in (("aa", "abcdefgh"), ("bb", "abcdefgh"))}
    rows = [(" ".join(rng.choices(words[lang], k=60)), lang) for lang in words for _ in range(20)]
    copied = [(text, lang) for text, lang in rows if lang == "aa" for _ in range(10)]
    model = language.fit_on(spark.createDataFrame([*rows, *copied], "text string, lang string"), rows=20)
    alone = language.fit_on(spark.createDataFrame(rows, "text string, lang string"), rows=20)
    assert np.array_equal(model.moves, alone.moves)


def test_mixture_reaches_its_targets(docs, none):
    got = mixing.mix(docs).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(_rows(docs))
    total = sum(len(WORDS.findall(r["text"] or "")) for r in got)
    by_source = {}
    for r in got:
        assert r["mix_size"] == len(WORDS.findall(r["text"] or "")) and len(r["mix_places"]) <= 2
        assert all(0 <= x <= 1 for x in r["mix_places"])
        by_source.setdefault(r["source"], []).append(r)
    assert sum(rows[0]["mix_target"] for rows in by_source.values()) == pytest.approx(1.5 * total)
    for rows in by_source.values():
        taken = sum(r["mix_size"] * len(r["mix_places"]) for r in rows)
        assert abs(taken - rows[0]["mix_target"]) <= max(r["mix_size"] for r in rows)
    assert mixing.training_order(docs).columns == docs.columns
    assert mixing.mix(none).count() == mixing.training_order(none).count() == 0


def test_mixture_with_a_source_without_words_and_clashing_columns(spark):
    rows = [(k, " ".join(["w"] * (k % 40 + 1)), "ab"[k % 2], k, "x") for k in range(3000)] + [(5000, None, "c", 1, "x"), (5001, " ", "c", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_note long, place string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and {len(r["mix_places"]) for r in got if r["source"] == "c"} == {0}
    for source in "ab":
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["mix_size"] * len(r["mix_places"]) for r in own) - own[0]["mix_target"]) <= 40
        # The place follows from the words taken before: the middle of training has had about its share of them.
        done = sum(r["mix_size"] for r in own for t in r["mix_places"] if t < 0.5) / own[0]["mix_target"]
        assert done == pytest.approx(0.5 - 0.25 * {"a": -0.5, "b": 0.0}[source], abs=0.03)
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns and ordered.filter("mix_note <> doc_id").count() == 0
    assert ordered.count() == sum(len(r["mix_places"]) for r in got)


def test_dropping_copies_keeps_columns_with_clashing_names(spark):
    schema = "doc_id long, text string, row long, print string, doc string, run_text string, run_id long, run_at long"
    rows = [(k, f"some words of text {k % 20}", k + 7, f"p{k}", f"d{k}", f"r{k}", -k, k) for k in range(60)]
    docs = spark.createDataFrame(rows, schema).repartition(4)
    for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_duplicates):
        kept = drop(docs)
        assert kept.columns == docs.columns
        got = [tuple(r) for r in kept.collect()]
        assert got and set(got) <= set(rows) and all(r[0] < 20 for r in got)


def test_targets_reshare_what_a_small_source_cannot_take():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.targets([10, 0], [1, 1], 1.5, 2) == [15, 0]


def test_personal_data_spans(spark, none):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    text = "é😀 mail a.b@c.de, ip 10.0.0.1 or 1.2.3.999; card 4111 1111 1111 1111, not 4111 1111 1111 1112; " \
           "+1 (132) 555-1352; call 132-555-1352; iban GB82 WEST 1234 5698 7654 32"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 50_000), (5, "a." * 20_000)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in privacy.personal_data_report(rows).collect()}
    spans = [s.split(":") for s in got[1]["spans"].split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (132) 555-1352"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "132-555-1352")]
    assert all(got[k]["spans"] == "" and got[k]["base_sha256"] == hashlib.sha256(b"").hexdigest() for k in (2, 3, 4, 5))
    assert privacy.personal_data_report(none).count() == 0


def _found(spark, text):
    row = spark.createDataFrame([(1, text)], "doc_id long, text string").select(privacy.find_personal_data(None).alias("f")).first()
    return [(x["kind"], text[x["start"]:x["end"]]) for x in row["f"]]


def test_base_spans_equal_a_plain_search(spark):
    # Random made-up text; enough matches in one text that their places are summed up over several blocks.
    rng = random.Random(11)
    parts = ["a.b@c.de", "x@y", "@", "10.0.0.1", "1.2.3.999", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (132) 555-1352", "+49 30",
             " ", " ", "é", "😀", ".", "-", "7", "call "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)] + ["".join(rng.choices(parts, k=9000))]

    def luhn(m):
        digits = [int(d) for d in re.sub("[^0-9]", "", m)][::-1]
        return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.personal_data_report(rows).collect():
        want = [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, texts[r["doc_id"]]) if ok(m[0])]
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r["doc_id"]]


def test_one_context_word_serves_a_list_of_numbers(spark):
    # Made-up numbers.
    assert _found(spark, "Call 555-123-4567 or 555-987-6543") == [("local_phone", "555-123-4567"), ("local_phone", "555-987-6543")]
    assert _found(spark, "SSN 123-45-6789, 000-45-6789, 234-56-7890") == [("national_id", "123-45-6789"), ("national_id", "234-56-7890")]
    assert _found(spark, f"Call 555-123-4567 {'x' * 40} 555-987-6543") == [("local_phone", "555-123-4567")]


def test_account_numbers_end_before_the_next_word(spark):
    # Published example account numbers.
    one, two = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for after in ("", " Please pay", " EUR", " 00 EUR", " 12", "."):
        assert _found(spark, f"To {one}{after}") == [("iban", one)], after
    assert _found(spark, f"{one} {two}") == [("iban", one), ("iban", two)]


def test_license_notices(spark, none):
    filler = " ".join(f"q{k}" for k in range(333))
    texts = {
        f"{filler} {licenses.PASSAGES[0][1]} {filler}": {"MIT"}, "released under the mit license": {"MIT"}, filler: set(), "": set(),
        "This project is licensed under the terms of the MIT license.": {"MIT"}, "Licensed under the MIT License.": {"MIT"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        f"{filler} licensed under the GNU Lesser General Public License, version 2.1 {filler}": {"LGPL-2.1"},
        "// SPDX-License-Identifier: MIT\nint main() {}": {"MIT"}, "# SPDX-License-Identifier: GPL-2.0-or-later\n": {"GPL-2.0"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"}, "The house rules were published under the old regime of 1999.": set(),
        " * under the terms of the GNU Affero General Public License as published by\n * the Free Software Foundation, either "
        "version 3 of the\n * License, or (at your option) any later version.": {"AGPL-3.0"}}
    rows = [*enumerate(texts), (None, "released under the MIT License"), (99, None), (0, list(texts)[0])]
    got = {}
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r["doc_id"], []).append(r["license"])
    assert got.pop(None) == ["MIT"]
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in enumerate(texts.values()) if v}
    assert licenses.find_licenses(none).count() == 0


def test_licenses_equal_plain_containment(spark):
    rng = random.Random(5)
    words = lambda text: re.findall(r"[^\W_]+", text.lower())
    known = [(name, text) for name, text in licenses.PASSAGES]
    texts = []
    for _ in range(120):  # passages with some words lost, among other words
        lost = rng.choice([0, 0.01, 0.03, 0.1])
        kept = [w for w in words(rng.choice(known)[1]) if rng.random() >= lost]
        texts.append(" ".join([*(f"x{rng.random()}" for _ in range(rng.randint(0, 50))), *kept, *(f"y{k}" for k in range(rng.randint(0, 50)))]))
    cut = lambda w: [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    want = set()
    for k, text in enumerate(texts):
        have = cut(words(text))
        for name, passage in known:
            own = set(cut(words(passage)))
            span = 2 * 2 ** (len(own) - 1).bit_length()
            for at in range(0, len(have), span // 2):
                part = own & set(have[at:at + span])
                if len(part) >= 0.8 * len(own) and not any(re.search("[0-9]|gnu", "".join(s)) for s in own - part):
                    want.add((k, name))
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == want and len(want) > 60


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF", 60)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:100] + 0.05 * rng.standard_normal((100, 16)), np.repeat(base[:1], 50, axis=0)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in vector_forest.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    found = np.array([got[k]["n_links"] for k in range(len(vectors))])
    assert (found <= close.sum(axis=1) - 1).all() and found.sum() >= 0.98 * (close.sum() - len(vectors))
    assert got[449]["component_id"] == 0 and not got[449]["kept"] and got[0]["kept"]
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k and got[k]["kept"] for k in range(900, 906))


@pytest.mark.parametrize("part", [150, 8192])
def test_large_groups_of_close_vectors_keep_their_links(spark, monkeypatch, part):
    monkeypatch.setattr(vector_forest, "LEAF", 60)
    monkeypatch.setattr(vector_forest, "PART", part)
    monkeypatch.setattr(vector_forest, "BLOCK", 70)
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(16)
    vectors = np.concatenate([centre + 0.12 * rng.standard_normal((600, 16)), rng.standard_normal((500, 16))])
    got = {r["vec_id"]: r for r in vector_forest.near_duplicate_vectors(spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[k]["n_links"] for k in range(len(vectors))])
    assert want[:600].min() > 500 and (found <= want).all() and found.sum() >= 0.99 * want.sum()
    assert {got[k]["component_id"] for k in range(600)} == {0}


def test_pipeline_stages_keep_the_columns(spark, docs, none):
    pipeline = pytest.importorskip("corpus_pipeline")
    for start in (docs, none):
        now = start
        for name, apply in pipeline.STAGES[:-1]:
            now = apply(spark, now, "")
            assert now.columns == docs.columns, name
        assert (pipeline.STAGES[-1][1](spark, now, "").count() > 0) == (start is docs)


def test_languages_are_learnt_from_short_texts_where_there_are_no_others(spark):
    lines = {"en": ["the house is old", "where is the road", "they went home", "this is that"],
             "de": ["das haus ist alt", "wo ist die strasse", "sie gingen heim", "dies ist das"]}
    long = " ".join(["je ne sais pas où est la maison du vieux roi"] * 3)
    rows = [(k, t, lang) for lang, texts in lines.items() for k, t in enumerate(texts)] + [(9, long, "fr"), (10, "", "fr"), (11, None, "fr")]
    model = language.fit_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    assert model.predict(["the road is old", "die strasse ist alt", "la maison du roi", "12"])[0] == ["en", "de", "fr", "und"]
