"""Subwords against the public library, language model against a brute-force one, token files."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm.language_model import PRIOR, Tokens, score_documents
from riskframe.llm.subwords import decode_documents, encode_documents
from riskframe.llm.token_files import count_document_tokens

PARTS = ["a", "b", "the", "in", "ti", "on", "er", " ", "漢", "   ", "x", "\n", "é", "\u2028"]


def texts():
    rng = random.Random(1)
    made = ["".join(rng.choices(PARTS, k=n)) for n in (1, 30, 63, 64, 65, 900)]
    made += ["".join(rng.choices(["a", "b", "on", "er", "ti"], k=400))]  # one long word
    return [None, "", " ", *made, made[-1], " " * 200, "z" * 300]


@pytest.mark.parametrize("chunk_chars", [64, 1 << 15])
def test_encoding_equals_the_library_and_decodes(docs, model_file, chunk_chars):
    library = SentencePieceProcessor(model_file=model_file)
    encoded = encode_documents(docs(texts()), model_file, chunk_chars)
    rows = sorted(decode_documents(encoded, model_file).collect(), key=lambda r: (r["doc_id"], r["chunk"]))
    for i, text in enumerate(texts(), 1):
        mine = [r for r in rows if r["doc_id"] == i]
        assert [t for r in mine for t in r["ids"]] == library.encode(text or "")
        assert "".join(r["text"] for r in mine) == (text or "")
        assert len(mine) == max(1, -(-(len(text or "") + 1) // chunk_chars))
    assert encode_documents(docs(["a"]).limit(0), model_file).count() == 0


def test_repeated_long_rows_keep_their_chunks(frame, model_file):
    text = "word " * 100
    table = frame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert Counter(r["doc_id"] for r in encode_documents(table, model_file, 64).collect()) == {1: 16, 2: 8}


def tokens(text):
    lowered = (text or "").encode().lower()  # A-Z only
    return [*(w.decode() for w in lowered.split()), "</s>"]


@pytest.mark.parametrize("order,block_chars", [(1, 10 ** 7), (2, 300), (3, 10 ** 7), (3, 100), (4, 300)])
def test_language_model_equals_brute_force(docs, order, block_chars):
    rng = random.Random(3)
    made = [None, "", *(" ".join(rng.choices("a b c d e f g".split(), k=rng.randint(1, 30))) for _ in range(40)), "new words here", "A b", " \t a\x0bb\x1c \x0c\r", "É é\xa0a  b "]
    learnt = [tokens(t) for i, t in enumerate(made, 1) if crc32(str(i).encode()) % 7 != 2]
    single = Counter(t for ts in learnt for t in ts)
    seen = Counter((t,) for ts in learnt for t in ts)
    for n in range(2, order + 1):
        seen.update(g for ts in learnt for g in zip(*(["</s>", *ts][k:] for k in range(n))))
    total, kinds = sum(single.values()), len(single)
    once, twice = (sum(c == k for c in single.values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def chance(word):
        return (single[word] - discount) / total if single[word] else discount * kinds / total

    def chance_after(context, word):
        if not context:
            return chance(word)
        return (seen[*context, word] + PRIOR * chance_after(context[1:], word)) / (seen[context] + PRIOR)

    found = {r["doc_id"]: r for r in score_documents(docs(made), order, block_chars).collect()}
    for i, text in enumerate(made, 1):
        ts = tokens(text)
        score = sum(math.log10(chance_after(("</s>", *ts)[max(0, k - order + 2):k + 1] if order > 1 else (), t)) for k, t in enumerate(ts))
        base = sum(math.log10((single[t] + 1) / (total + kinds + 1)) for t in ts)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ts), sum(single[t] > 0 for t in ts), total)
        assert r["held_out"] == (crc32(str(i).encode()) % 7 == 2)
        assert r["base_score"] == pytest.approx(base) and r["score"] == pytest.approx(score)
    # chances of all known words and of an unseen one sum to one
    assert sum(map(chance, single)) + chance("unseen") == pytest.approx(1)
    assert score_documents(docs(made).limit(0)).count() == 0


def test_slices_have_the_same_tokens():
    made = ["A  é b", None, "漢 c", "", " É d\n"] * 400
    texts = pa.array(made)
    for start in (0, 3, 1500):
        part = Tokens(list(range(500)), texts.slice(start, 500))
        assert part.sizes.tolist() == [len(tokens(t)) for t in made[start:start + 500]]
        assert (part.word == Tokens(list(range(500)), pa.array(made[start:start + 500])).word).all()


def test_model_beats_unigrams_on_held_out_documents(spark, sf_dir):
    scored = score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).where("held_out").selectExpr(
        "sum(score) / sum(n_tokens) score", "sum(base_score) / sum(n_tokens) base").first()
    assert scored["score"] > scored["base"] + 0.1


@pytest.mark.parametrize("block_tokens", [1, 3, 7, 1000])
def test_token_files(spark, tmp_path, block_tokens):
    rng = random.Random(block_tokens)
    files = {"a.bin": [5, 6, 2, 2, 7, 2], "b.bin": [1, 1, 1, 1], "c.bin": [], "d.bin": [2], "e.bin": [rng.choice([2, 3, 4, 258]) for _ in range(50)]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    expected = set()
    for name, ids in files.items():
        start = document = 0
        for end in [i for i, t in enumerate(ids) if t == 2] + ([len(ids)] if ids and ids[-1] != 2 else []):
            expected.add((name, document, start, end - start))
            start, document = end + 1, document + 1
    found = [tuple(r) for r in count_document_tokens(spark, str(tmp_path), 2, block_tokens=block_tokens).collect()]
    assert len(found) == len(expected) and set(found) == expected
