"""Score texts with a backoff language model learnt from the same corpus.

The model is a weighted automaton.  Its states are the contexts seen in training: the
previous words, one fewer than the model's order, or the last few of them, or nothing.  An
arc carries the log-probability of a word after the state's context; where a state has no
arc for a word, a failure arc leads to the context without its first word at the price of
the state's backoff weight.  Reading a text once from left to right carries the state along
and sums the arcs' weights.

Probabilities after a context are counts smoothed with ``PRIOR`` imagined observations of
the next shorter context's distribution.  In the empty context every count is lowered by a discount
estimated from the words seen once and twice; what that frees is the chance of an unseen word.

No machine holds the whole model.  Documents are dealt into blocks of equal size; a block asks for
the n-grams that its texts contain, sending its own training counts along.  Each share of the
n-grams sums the counts of all blocks and answers those that asked.  A block then has all states
and arcs that its texts can reach.  A block writes to a share only about n-grams that it has, so
messages never outnumber n-grams.  Words are named by 64-bit hashes and longer n-grams by names
whose length follows the corpus's size, so that few share a name.  N-grams are counted before
they are sent, and those of one length are handled at a time.

A null text counts as empty and consists of the end token.  Repeated rows are scored alike
and count as often as they occur.  Without any training text every token has the chance one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil, log2
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.llm.batches import pieces
from riskframe.session import ship_to_workers

#: Characters in a block of documents, which is also the text behind each share of the n-grams.
BLOCK_CHARS = 5_000_000
#: Words in the longest n-grams.
ORDER = 3
#: Weight of the next shorter context's distribution.
PRIOR = 50.0
#: An n-gram shares its name with another at most once in two to this power.
SPARE_BITS = 12
END = np.uint64(xxh64_intdigest(b"\n"))  # no word holds a line break

REQUEST = "share int, level int, block int, grams binary, counts binary"
ANSWER = "share int, level int, block int, counts binary"
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def held_out(doc_id: int | None) -> bool:
    """One document in seven, by a checksum of its id; not learnt from."""
    return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2


class Level(NamedTuple):
    """The n-grams of one length in a block's texts."""

    names: np.ndarray  # of the distinct ones, ascending
    gram: np.ndarray  # for each token that ends one, which of them it is
    ends: np.ndarray  # these tokens' places
    counts: np.ndarray  # how often each distinct one occurs in training texts


def distinct(names: np.ndarray, ends: np.ndarray, learnt: np.ndarray) -> Level:
    found, gram = np.unique(names, return_inverse=True)
    gram = gram.astype(np.int32)
    return Level(found, gram, ends, np.bincount(gram[learnt[ends]], minlength=len(found)))


class Tokens:
    """The tokens of a block's texts in a row, each text followed by an end token."""

    def __init__(self, doc_ids: list, texts: pa.Array | pa.ChunkedArray):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        # taken anew, as Arrow lowers a slice of an array wrongly
        texts = pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(trimmed)
        sizes = np.where(pc.binary_length(trimmed).to_numpy() > 0, pc.list_value_length(words).to_numpy(), 0)
        flat = words.flatten()
        coded = flat.filter(pc.greater(pc.binary_length(flat), 0)).dictionary_encode()
        hashes = np.array([*map(xxh64_intdigest, coded.dictionary.to_pylist()), END], np.uint64)
        self.word = hashes[np.insert(coded.indices.to_numpy(), np.cumsum(sizes), len(hashes) - 1)]
        self.sizes = sizes.astype(np.int64) + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held = np.array([held_out(i) for i in doc_ids], bool)
        self.learnt = np.repeat(~self.held, self.sizes)

    def levels(self, order: int, bits: int) -> Iterator[Level]:
        """The n-grams of one, two and more words, one length at a time.

        Words are named by 64-bit hashes, longer ones by ``bits`` bits."""
        everywhere = np.arange(len(self.word), dtype=np.int32)
        yield distinct(self.word, everywhere, self.learnt)
        place = everywhere - np.repeat(self.starts, self.sizes).astype(np.int32)
        # the end token of the text before stands for a text's beginning
        context = np.roll(self.word, 1)
        context[self.starts] = END
        for n in range(2, order + 1):
            ends = everywhere[place >= n - 2]
            mixed = (context[ends] * np.uint64(0x9E3779B97F4A7C15)) ^ (self.word[ends] >> np.uint64(1))
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            yield distinct(mixed >> np.uint64(64 - bits), ends, self.learnt)
            inner = ends + 1 < len(self.word)
            context[ends[inner] + 1] = mixed[inner]


def pack(numbers: np.ndarray) -> bytes:
    """Compressed, all lowest bytes first, then all second ones and so on, which suits small numbers."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(size, -1).T).view(kind).ravel()


def asks(shares: int, order: int, bits: int):
    def run(block: pa.Table) -> pa.Table:
        """A message to every share that holds any of the block's n-grams."""
        number, messages = block["block"][0].as_py(), []
        for level, found in enumerate(Tokens(block["doc_id"].to_pylist(), block["text"]).levels(order, bits)):
            width = min(-(-(1 << (bits if level else 64)) // shares), (1 << 64) - 1)
            share = found.names // np.uint64(width)
            cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(share)]
            for a, b in zip(cuts, cuts[1:]):
                messages.append((int(share[a]), level, number, pack(np.diff(found.names[a:b], prepend=np.uint64(0))), pack(found.counts[a:b])))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*messages), [pa.int32()] * 3 + [pa.binary()] * 2)],
                        ["share", "level", "block", "grams", "counts"])
    return run


def answers(share: pa.Table) -> pa.Table:
    """Sum the counts of one share of the n-grams of one length over all blocks, for each block that asked."""
    names = [np.cumsum(unpack(g.as_py(), np.uint64), dtype=np.uint64) for g in share["grams"]]
    cuts = np.cumsum([len(n) for n in names])[:-1]
    _, back = np.unique(np.concatenate(names), return_inverse=True)
    del names  # large, and not needed any more
    totals = np.bincount(back, np.concatenate([unpack(c.as_py(), np.int64) for c in share["counts"]])).astype(np.int64)
    return share.select(["share", "level", "block"]).append_column("counts", pa.array(map(pack, np.split(totals[back], cuts)), pa.binary()))


class Corpus(NamedTuple):
    """Distinct training words, training tokens, and words seen once and twice."""

    seen: int
    total: int
    once: int
    twice: int


def read_block(tokens: Tokens, counts: list[np.ndarray], corpus: Corpus, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's training count, and the weight of the automaton's step over it.

    The state before a step is given by the words before it, so all steps of all texts can be
    taken together; longer contexts refine the weights of shorter ones."""
    levels = tokens.levels(order, bits)
    words = next(levels)
    discount = corpus.once / (corpus.once + 2 * corpus.twice) if corpus.once and corpus.twice else 0.5
    unseen = discount * corpus.seen / corpus.total if corpus.total else 1.0
    known = counts[0][words.gram]
    weights = np.log10(np.where(known > 0, (known - discount) / max(corpus.total, 1), unseen))
    state = np.roll(known, 1)  # how often the context before each step was seen
    state[tokens.starts] = known[tokens.starts[0] + tokens.sizes[0] - 1]  # that of the end token
    for level, found in enumerate(levels, 1):
        count, context, shorter = counts[level][found.gram], state[found.ends], weights[found.ends]
        smoothed = np.log10((count + PRIOR * 10 ** shorter) / (context + PRIOR))
        failure_arc = np.log10(PRIOR / (context + PRIOR))
        weights[found.ends] = np.where(count > 0, smoothed, failure_arc + shorter)
        inner = found.ends + 1 < len(weights)
        state[found.ends[inner] + 1] = count[inner]
    return known, weights


def score_block(block: pa.Table, answered: pa.Table, corpus: Corpus, order: int, bits: int) -> pa.Table:
    tokens = Tokens(block["doc_id"].to_pylist(), block["text"])
    parts = sorted(zip(answered["level"].to_pylist(), answered["share"].to_pylist(), answered["counts"]), key=lambda p: p[:2])
    counts = [np.concatenate([unpack(c.as_py(), np.int64) for at, _, c in parts if at == level]) for level in range(order)]
    known, steps = read_block(tokens, counts, corpus, order, bits)
    sums = lambda values: np.add.reduceat(values, tokens.starts)
    return pa.table([
        block["doc_id"], pa.array(tokens.held), pa.array(tokens.sizes), pa.array(sums((known > 0).astype(np.int64))),
        pa.array(np.full(block.num_rows, corpus.total, np.int64)),
        pa.array(sums(np.log10((known + 1) / (corpus.total + corpus.seen + 1)))), pa.array(sums(steps)),
    ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def count_words(docs: DataFrame) -> Corpus:
    """The corpus's numbers.  Words are counted in every task before they are summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2000):
            words = next(Tokens(batch["doc_id"].to_pylist(), batch["text"]).levels(1, 64))
            learnt = words.counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(words.names[learnt].view(np.int64)), pa.array(words.counts[learnt])], ["word", "n"])

    words = docs.select("doc_id", "text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Corpus(*words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())


def score_documents(docs: DataFrame, order: int = ORDER, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Token counts, the add-one unigram score and the log10 probability of every text under a
    model of n-grams of up to ``order`` words."""
    chars = docs.agg(F.sum(F.char_length("text") + 1)).first()[0] or 1
    bits = min(64, ceil(log2(chars + 1)) + SPARE_BITS)
    blocks = -(-chars // block_chars)
    corpus = count_words(docs)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    answered = (dealt.groupBy("block").applyInArrow(asks(blocks, order, bits), REQUEST)
                .groupBy("share", "level").applyInArrow(answers, ANSWER))
    score = lambda block, answer: score_block(block, answer, corpus, order, bits)
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, SCORED)


ship_to_workers(sys.modules[__name__])
