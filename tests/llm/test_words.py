"""Phrases, spelling variants and SentencePiece ids against plain versions of the same rules, on rows made up here."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from fleetwear.llm import phrases, sentence_pieces, spelling

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _plain_phrases(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q[i:i + n] for q in often for n in range(2, len(q)) for i in range(len(q) - n + 1)
                if 100 * often[q] >= 80 * f[q[i:i + n]]}
        ranked = []
        for p, a in often.items():
            if p not in held:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, k + 1, p.decode(), -a, left, right, n, -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["New", "york", "of", "the", "É", "x\x00", "a-b", "İz", "\xa0", "中"] + [f"w{k}" for k in range(30)]
    rows = []
    for k in range(300):
        parts = rng.choices(vocabulary, weights=[9, 9, 9, 9] + [1] * 36, k=rng.randint(0, 60))
        rows.append(("".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for p in parts), [None, "en", "fr"][k % 3]))
    return rows + [rows[0]] * 5 + [(None, None), ("", "en"), ("the " * 3000, "fr"), ("NEW YORK", "one")]


@pytest.mark.parametrize("tiles", [{}, {"SIDE": 8, "DENSE": 64, "TEXT": 2000}])
def test_collocations_equal_plain_counts(spark, texts, monkeypatch, tiles):
    for name, value in tiles.items():
        monkeypatch.setattr(phrases, name, value)
    rows = [(*r, 1, "x", 2) for r in texts]
    docs = spark.createDataFrame(rows, "text string, lang string, f int, phrase string, n int").repartition(3)
    got = phrases.collocations(docs, least=5, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _plain_phrases(texts, 5, 40)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("shared", [1, 16, 100_000])
def test_variants_equal_plain_search(spark, monkeypatch, shared):
    monkeypatch.setattr(spelling, "LIST", shared)
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.randint(7, 9))): rng.choice([2, 3, 20, 200, 2000]) for _ in range(700)}
    counts |= {"x" * 3000: 5, "x" * 2999: 50, "x" * 2998: 500, "a" * 7 + "ÿ": 3, "alone": 2}
    want = {}
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and _near(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        want[word] = len(near)
    rows = [(w, n, "x", 1) for w, n in counts.items()] + [(None, 4, "x", 1)]
    got = spelling.variants(spark.createDataFrame(rows, "word string, n long, near string, key int")).collect()
    assert len(got) == len(counts)
    for r in got:
        root = r["word"]
        while form[root]:
            root = form[root]
        word = r["word"]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (
            form[word], root, counts[word], want[word], counts.get(form[word]))


def test_words_are_runs_of_letters(spark):
    texts = ["Straße STRASSEN, straße", None, "", "a1bcdefgh ÀÉabcde àéabcde", "x" * 20_000]
    got = dict(map(tuple, spelling.words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), shortest=6).collect()))
    assert got == {"straße": 2, "strassen": 1, "bcdefgh": 1, "ÀÉabcde": 1, "àéabcde": 1, "x" * 20_000: 1}
    assert spelling.variants(spelling.words(spark.createDataFrame([], "text string"))).count() == 0


def test_sentence_pieces_round_trip(spark):
    rng = random.Random(4)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "é", "́", "12", "▁", "中", "😀", "\xa0", "<s>", "</s>", "\x00", "ﬁ", "Hello"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)] + [None, "", " ", "▁", "z" * 50_000, "to be " * 5000]
    sp = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(k if k % 9 else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = sentence_pieces.decode(sentence_pieces.encode(docs, MODEL), MODEL).collect()
    want = []
    for k, text in enumerate(texts):
        ids = sp.encode(text or "", add_eos=True)
        want.append((k if k % 9 else None, tuple(ids), sp.decode(ids)))
        assert sp.decode(ids) == (text or "").replace("▁", " ")
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in got) == Counter(want)
    assert sentence_pieces.encode(docs.limit(0), MODEL).count() == 0
