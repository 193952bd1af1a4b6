"""Fingerprints, host rules, mixing, near-duplicates and line runs against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash

from riskframe.llm.components import connected_components
from riskframe.llm.fingerprints import differing_pieces, digests, fingerprint_versions, likeness
from riskframe.llm.host_rules import apply_host_rules, shrunk_rates
from riskframe.llm.line_runs import delete_copied_runs
from riskframe.llm.mixing import mix_sources
from riskframe.llm.simhash import fingerprint, linked_prints, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) + str(rng.randint(0, 99)) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t", "one", "a b c", words(400, 1), words(400, 1), words(3000, 2), "é\u00a0x\x1cy \u2028", "x" * 50000]


def test_likeness_is_exact():
    rng = random.Random(5)
    pool = [words(6, i) + "." for i in range(300)]
    for _ in range(20):
        a, b = (" ".join(rng.choices(pool, k=rng.randint(0, 250))) for _ in range(2))
        left, right = Counter(digests(a).tolist()), Counter(digests(b).tolist())
        both = (left & right).total()
        expected = both / (left | right).total() if left or right else 1.0
        assert likeness([digests(a)], [digests(b)])[0] == pytest.approx(expected)


def test_differing_pieces_are_named(frame):
    many = [words(6, i) + "." for i in range(400)]
    rows = [(1, "One. Two. Two. Three.", "One. Two. Four."), (2, "Same.", "Same."), (3, None, "é" * 101), (4, None, ""),
            (5, "".join(many), "".join(many[200:]))]
    found = differing_pieces(frame(rows, "doc_id long, before string, after string")).collect()
    named = Counter((r["doc_id"], r["added"], bytes(r["piece"])) for r in found)
    assert named == Counter([(1, False, b" Two."), (1, False, b" Three."), (1, True, b" Four."), (3, True, "é".encode() * 100),
                             (3, True, "é".encode()), *((5, False, p.encode()) for p in many[:200])])
    assert {r["digest"] for r in found if r["doc_id"] == 3} == set(digests("é" * 101).astype("int64").tolist())


@pytest.mark.parametrize("texts", [ODD_TEXTS, ["only one here"], []])
def test_fingerprint_versions(spark, docs, texts):
    found = {r["doc_id"]: r for r in fingerprint_versions(docs(texts) if texts else spark.createDataFrame([], "doc_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        text, following = text or "", texts[i - 2] or ""  # ids descend, and the last is followed by the first
        changed = len(text) // 3
        edited = text[:len(text) - changed] + following[:changed]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i]["near_next"] <= 1 and (edited != text or found[i]["near_edited"] == 1)
    if len(texts) > 7:
        assert found[6]["fingerprint"] == found[7]["fingerprint"] and found[7]["near_next"] == 1


def test_rows_without_id_are_fingerprinted(frame):
    table = frame([(None, "none"), (None, "none"), (1, "one"), (1, "one"), (5, "five")], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in fingerprint_versions(table).collect()) == ["1", "1", "5", "None", "None"]


def test_host_rules_measures(docs):
    texts = [*ODD_TEXTS, "a b c a b c a b", "l 1\nl 1\n\n\nl 1 ", "## a|b <c>", "a b c d " + words(60) + " b c d"]
    found = {r["doc_id"]: r for r in apply_host_rules(docs(texts)).collect()}
    for i, text in enumerate(texts, 1):
        text = text or ""
        ws = WORD.findall(text)
        windows = Counter(zip(ws, ws[1:], ws[2:]))
        repeated = {j + k for j, w in enumerate(zip(ws, ws[1:], ws[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert found[i]["base_failed"] == (len(ws) < 50 or 100 * len(repeated) > 50 * len(ws))
        assert not (found[i]["kept"] and found[i]["base_failed"])
    assert apply_host_rules(docs(texts).limit(0)).count() == 0


def test_bad_hosts_lose_all_documents(frame):
    good = [(i, words(80, i), f"host{i % 20}", "x") for i in range(400)]
    bad = [(1000 + i, words(80, i) if i % 5 == 0 else "# " * 60 + words(60, i), "bad", "x") for i in range(100)]
    small = [(2000, "# " * 60 + words(60, 1), "small", "x"), (2001, words(80, 7), "small", "x"), (2002, words(80, 7), None, "x")]
    found = {r["doc_id"]: r for r in apply_host_rules(frame(good + bad + small, "doc_id long, text string, source string, rate string")).collect()}
    assert all(found[i]["kept"] for i, *_ in good)
    assert not any(found[i]["kept"] for i, *_ in bad)
    assert (found[2000]["kept"], found[2001]["kept"], found[2002]["kept"]) == (False, True, True)


def test_shrunk_rates_lie_between_host_and_corpus(frame):
    rows = [(f"h{i}", "r", 10 * (i + 1), i) for i in range(10)] + [("new", "r", 1, 1)]
    corpus = sum(r[3] for r in rows) / sum(r[2] for r in rows)
    for r in shrunk_rates(frame(rows, "host string, rule string, n long, failed long")).collect():
        own = r["failed"] / r["n"]
        assert min(own, corpus) - 1e-9 <= r["rate"] <= max(own, corpus) + 1e-9


def test_mixture_reaches_target_weights(frame):
    rows = [(i, f"text {i}", "big" if i % 10 else "small", "c") for i in range(20000)] + [(99999, "one", "rare", "c"), (99998, None, None, "c")]
    table = frame(rows, "doc_id long, text string, source string, parts string")
    mixed = mix_sources(table, weights={"big": 0.5, "small": 0.4, "rare": 0.1}, size="1")
    assert mixed.columns == [*table.columns, "copy"]
    counts = Counter((r["doc_id"], r["source"]) for r in mixed.collect())
    by_source = Counter()
    for (_, source), n in counts.items():
        by_source[source] += n
    assert by_source["big"] == pytest.approx(10000, abs=400) and by_source["small"] == pytest.approx(8000, abs=400)
    assert by_source["rare"] == pytest.approx(2000, abs=200) and by_source[None] == 0
    # repetitions of the documents of one source are Poisson distributed
    rate = 4.0
    share = Counter(counts[i, "small"] for i in range(0, 20000, 10))
    for k in range(8):
        assert share[k] / 2000 == pytest.approx(math.exp(-rate) * rate ** k / math.factorial(k), abs=0.04)
    again = Counter((r["doc_id"], r["source"]) for r in mix_sources(table.repartition(7), weights={"big": 0.5, "small": 0.4, "rare": 0.1}, size="1").collect())
    assert again == counts


def test_sources_without_text_stay(frame):
    rows = [(1, "", "empty", 5), (2, None, "empty", 5), (3, "some text", "full", 5), (4, "", None, 5)]
    table = frame(rows, "doc_id long, text string, source string, Copy int")
    assert {r["doc_id"] for r in mix_sources(table, seed=2).collect()} <= {1, 2, 3, 4}
    many = frame([(i, None, "empty", 5) for i in range(2000)], "doc_id long, text string, source string, Copy int")
    for mixed in (mix_sources(many), mix_sources(many, weights={"empty": 1.0})):
        assert 1800 < mixed.count() < 2200
    assert mix_sources(many, weights={"full": 1.0}).count() == 0


def test_mixture_of_odd_tables(docs):
    assert mix_sources(docs(ODD_TEXTS).limit(0)).count() == 0
    copies = Counter((r["doc_id"], r["copy"]) for r in mix_sources(docs(ODD_TEXTS * 5)).collect())
    assert copies and max(copies.values()) == 1


def brute_print(text, n):
    ws = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(ws[i:i + n]) for i in range(max(1, len(ws) - n + 1))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    for text in [*ODD_TEXTS, "A B C D", "A B C D E", "É É É É É É"]:
        assert fingerprint(text, 4) % 2 ** 64 == brute_print(text, 4)


def groups(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_every_link_is_found_once(frame):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for _ in range(20):
            for b in rng.sample(range(64), rng.randint(1, 6)):
                p ^= 1 << b
            prints.add(p)
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    for most in (1, 4):
        links = [tuple(sorted((r["node"], r["to"]))) for r in linked_prints(frame(rows, "node long, print long"), most).collect()]
        expected = {(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= most}
        assert sorted(links) == sorted(tuple(sorted(p)) for p in expected)


def test_index_of_few_prints_is_not_broadcast(frame):
    links = linked_prints(frame([(i, i) for i in range(20)], "node long, print long"), 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_components(frame):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)] + [(7, 7), (None, 3), (3, 2)]
    real = [(a, b) for a, b in links if a is not None and a != b]
    expected = groups({n for link in real for n in link}, real * 2)
    found = {r["node"]: r["component"] for r in connected_components(frame(links, "node long, to long")).collect()}
    assert all(found.get(n, n) == c for n, c in expected.items())


def test_near_duplicates(docs):
    base = words(500, 3)
    texts = [*ODD_TEXTS, base, base.replace("a", "A"), base + " end", "tail " + base, words(500, 4)]
    prints = {i: brute_print(t, 4) for i, t in enumerate(texts, 1)}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = groups(prints, links)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs(texts)).collect()}
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert near_duplicates(docs(texts).limit(0)).count() == 0


def brute_runs(texts, min_words):
    """Mark every line of every run of enough words that starts earlier as well."""
    lines = {i: (t or "").split("\n") for i, t in enumerate(texts, 1) if t is not None}
    deleted = {i: set() for i in lines}
    for i, mine in lines.items():
        for start in range(len(mine)):
            for j in range(1, i + 1):
                for other in range(len(lines.get(j, ())) if j < i else start):
                    n = 0
                    while start + n < len(mine) and other + n < len(lines[j]) and mine[start + n] == lines[j][other + n]:
                        n += 1
                    if sum(len(WORD.findall(line)) for line in mine[start:start + n]) >= min_words:
                        deleted[i].update(range(start, start + n))
    return {i: "\n".join(line for k, line in enumerate(mine) if k not in deleted[i]) for i, mine in lines.items()}


def test_line_runs(docs):
    rng = random.Random(4)
    pool = [words(rng.choice([0, 1, 2, 3, 5, 8]), i) for i in range(25)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(25)]
    texts += [texts[3] + "\n" + texts[4] + "\nnew", texts[3], None, "", "a b c d e f g h i j\n" * 40]
    for min_words in (6, 12):
        found = {r["doc_id"]: r["text"] for r in delete_copied_runs(docs(texts), min_words).collect()}
        assert found.pop(28) is None
        assert found == brute_runs(texts, min_words)


def test_line_runs_of_odd_tables(frame, docs):
    same = words(80, 1) + "\n" + words(5, 2)
    rows = [(1, same, "a", 0), (1, same, "a", 0), (2, "first\n" + same, "b", 0), (None, None, None, None)]
    table = frame(rows, "doc_id long, text string, runs string, at long")
    found = sorted(((r["doc_id"] or 0, r["text"]) for r in delete_copied_runs(table).collect()), key=lambda r: r[0])
    assert found == [(0, None), (1, same), (1, same), (2, "first")]
    assert delete_copied_runs(docs(["a"]).limit(0)).count() == 0
