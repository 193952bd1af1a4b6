"""SentencePiece encoding and decoding in which one document can be shared by many tasks.

The vocabulary merges pairs of pieces in order of rank.  A sequence of pieces is the encoding
of its text exactly when each two neighbours are the encoding of theirs.  So encoding is a
search for the best path over a text's pieces in max-plus algebra, where a step weighs 0 if the
two pieces agree and minus infinity if they don't.

Texts are cut into chunks of equal length.  The state at a cut is the piece that reaches it.
A chunk turns every state at its beginning into the states that it can reach at its end: a
transfer matrix, of which only the zeros are kept.  Matrices of a document are combined from
left to right, which needs no text, and then give the one state at each cut that lies on the
whole document's path.  With its two states fixed, each chunk is encoded on its own.  No piece
crosses the beginning of a word, so within a chunk words are looked up in a table of those
met before.

Texts that fit into one chunk have only the document's beginning and end as states.  Null
and empty texts have no pieces.  Repeated rows are encoded alike.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import pieces
from riskframe.session import ship_to_workers

#: How model files write a space.
SPACE = "▁"
#: A word with the spaces before it.
WORD = re.compile(" *[^ ]+| +")
CHUNK_CHARS = 1 << 15
ENCODED = "doc_id long, chunk int, n_tokens int, ids array<int>"


class Vocabulary:
    """Pieces with their ids and merge ranks, read from a model file on the driver."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        all_ids = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): i for i in all_ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)):
            raise ValueError("the model needs a piece for every byte")
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("the model has pieces that cross a word's beginning")
        self.longest = max(map(len, self.ids))
        self.as_bytes = [b""] * len(all_ids)
        for piece, i in self.ids.items():
            self.as_bytes[i] = piece.encode()
        for b, i in enumerate(self.bytes):
            self.as_bytes[i] = bytes([b])
        #: The two pieces that each longer piece is merged from last.  Pieces that merging never makes go.
        self.parts = {piece: self.last_merge(piece) for piece in self.ids if len(piece) > 1}
        self.ids = {piece: i for piece, i in self.ids.items() if len(piece) == 1 or self.parts[piece]}
        self.same = {piece: piece for piece in self.ids}
        self.packed = {piece: i.to_bytes(4, sys.byteorder) for piece, i in self.ids.items()}
        self.packed_bytes = [i.to_bytes(4, sys.byteorder) for i in self.bytes]

    def encoder(self) -> Encoder:
        """One encoder for all tasks of a worker, so that words met before stay known."""
        if not hasattr(self, "_encoder"):
            self._encoder = Encoder(self)
        return self._encoder

    def last_merge(self, text: str) -> tuple[str, str] | None:
        """Merge neighbours in order of rank, the leftmost first among equals, until two are left."""
        parts = list(text)
        while len(parts) > 2:
            rank, i = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]


class Encoder:
    """Encodes words, and the ends of words at cuts, remembering what it has seen.

    Ids are kept as four-byte numbers in a row, which are small and quick to join.
    """

    #: Words remembered before starting afresh, to bound memory.
    MOST_WORDS = 400_000
    #: Length up to which a word is looked at from its end.
    SHORT_WORD = 100

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.agreed: dict[tuple[str, str], bool] = {}
        self.tails: dict[str, str] = {}
        self.words: dict[str, bytes] = {}

    def agree(self, left: str, right: str) -> bool:
        """Whether two pieces next to each other are the encoding of their text.

        Merges are undone, the latest first.  The pieces don't agree if at some point the two
        that then meet would have been merged before the merge undone last.
        """
        known = self.agreed.get((left, right))
        if known is None:
            known = self.agreed[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        rank, parts = self.v.rank, self.v.parts
        undone, ties = float("inf"), False
        while True:
            joint = rank.get(left + right)
            if joint is not None and (joint < undone or ties and joint == undone):
                return False
            of_left = rank[left] if len(left) > 1 else -1.0
            of_right = rank[right] if len(right) > 1 else -1.0
            if of_left < 0 and of_right < 0:
                return True
            # among equal ranks the leftmost merge comes first
            if of_left > of_right:
                undone, ties, left = of_left, False, parts[left][1]
            else:
                undone, ties, right = of_right, True, parts[right][0]

    def is_piece(self, text: str) -> bool:
        return text in self.v.ids or len(text) == 1

    def path(self, text: str, before: str = "") -> list[str]:
        """The pieces of a text that follows the piece ``before``, or begins a word."""
        ids, longest, agree = self.v.ids, self.v.longest, self.agree
        last: list[str | None] = [before]  # the piece that ends at each place, if one does
        for end in range(1, len(text) + 1):
            found = None
            for start in range(max(0, end - longest), end):
                previous = last[start]
                if previous is not None:
                    piece = text[start:end]
                    if (piece in ids or end - start == 1) and (not previous or agree(previous, piece)):
                        found = piece
                        break
            last.append(found)
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def tail(self, text: str) -> str:
        """The last piece of a text that begins a word; looks only at the beginnings it needs."""
        ids, tails, agreed, size = self.v.ids, self.tails, self.agreed, len(text)
        for start in range(max(0, size - self.v.longest), size):
            piece = text[start:]
            if piece in ids or start == size - 1:
                if not start:
                    break
                head = text[:start]
                pair = tails.get(head) or self.tail(head), piece
                fits = agreed.get(pair)
                if fits or fits is None and self.agree(*pair):
                    break
        piece = tails[text] = self.v.same.get(piece, piece)
        return piece

    def word(self, text: str) -> list[str]:
        if len(text) > self.SHORT_WORD:
            return self.path(text)
        out, tails = [], self.tails
        while text:
            piece = tails.get(text) or self.tail(text)
            out.append(piece)
            text = text[:-len(piece)]
        return out[::-1]

    def to_ids(self, path: list[str]) -> bytes:
        packed, single = self.v.packed, self.v.packed_bytes
        return b"".join([packed.get(piece) or b"".join([single[b] for b in piece.encode()]) for piece in path])

    def encode(self, text: str, before: str = "") -> bytes:
        """Ids of a text that begins a word or follows the piece ``before``."""
        out = []
        words = self.words
        if len(words) > self.MOST_WORDS:
            words.clear()
            self.tails.clear()
            self.agreed.clear()
        found = WORD.findall(text)
        if before and found and not (text[0] == " " != before[-1]):
            out.append(self.to_ids(self.path(found.pop(0), before)))
        for word in found:
            known = words.get(word)
            if known is None:
                known = words[word] = self.to_ids(self.word(word))
            out.append(known)
        return b"".join(out)

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces that begin before a cut and end at or after it, as places in the text."""
        if cut == 0:
            return [(0, 0)]
        return [(start, end) for start in range(max(0, cut - self.v.longest), cut)
                for end in range(cut, min(len(text), start + self.v.longest) + 1) if self.is_piece(text[start:end])]

    def transfer(self, text: str, begin: int, stop: int) -> list[tuple[int, int, int, int]]:
        """The zeros of a chunk's matrix: a state at ``begin`` and one at ``stop`` that it leads to."""
        entries = self.states(text, begin)
        reached: dict[int, dict[int, int]] = {}  # end of a piece -> its start -> set of entries, as bits
        for k, (start, end) in enumerate(entries):
            reached.setdefault(end, {})[start] = reached.get(end, {}).get(start, 0) | 1 << k
        opens = [i for i in range(max(begin, 1), stop) if text[i] == " " != text[i - 1]]
        exits: dict[tuple[int, int], int] = {}
        i = begin
        while i < stop:
            here = reached.pop(i, None)
            if here:
                if opens and i == opens[0] < opens[-1]:  # one path leads from the first word to the last
                    every = 0
                    for bits in here.values():
                        every |= bits
                    i, here = opens[-1], {opens[-1]: every}
                for end in range(i + 1, min(len(text), i + self.v.longest) + 1):
                    piece = text[i:end]
                    if self.is_piece(piece):
                        bits = 0
                        for start, entry_bits in here.items():
                            if start == i or text[i] == " " != text[i - 1] or self.agree(text[start:i], piece):
                                bits |= entry_bits
                        if bits:
                            (exits if end >= stop else reached.setdefault(end, {}))[(i, end) if end >= stop else i] = bits
            i += 1
        for end, starts in reached.items():  # an entry can reach past a short chunk
            for start, bits in starts.items():
                if end >= stop:
                    exits[start, end] = exits.get((start, end), 0) | bits
        return [(*entries[k], *state) for state, bits in exits.items() for k in range(len(entries)) if bits >> k & 1]


def combine(left: set, right: set) -> set:
    """The product of two transfer matrices, given by their zeros."""
    onward: dict = {}
    for middle, end in right:
        onward.setdefault(middle, []).append(end)
    return {(start, end) for start, middle in left for end in onward.get(middle, ())}


def states_on_path(matrices: list[set], length: int) -> list[tuple[int, int]]:
    """The state at every cut of a document, its beginning and end included."""
    upto = list(accumulate(matrices, combine))
    state = next(end for _, end in upto[-1] if end[1] == length)
    path = [state]
    for k in range(len(matrices) - 1, 0, -1):
        reachable = {end for _, end in upto[k - 1]}
        state = next(start for start, end in matrices[k] if end == state and start in reachable)
        path.append(state)
    return [(0, 0), *path[::-1]]


def batch_of(doc_ids, chunks, ids: list[bytes]) -> pa.RecordBatch:
    sizes = np.array([len(x) // 4 for x in ids], np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    flat = np.frombuffer(b"".join(ids), np.int32)
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(chunks, pa.int32()), pa.array(sizes), pa.ListArray.from_arrays(offsets, flat)],
                                      ["doc_id", "chunk", "n_tokens", "ids"])


def marked(text: str) -> str:
    """A text as the vocabulary sees it: with a space before the first word."""
    return " " + text.replace(SPACE, " ") if text else ""


def encode_documents(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``chunk`` (from 0), ``n_tokens`` and ``ids`` of every chunk of every document."""
    vocabulary = Vocabulary(model_file)
    margin = vocabulary.longest
    if chunk_chars <= margin:
        raise ValueError("a chunk must be longer than the longest piece")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the model file

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in pieces(batches):
            yield batch_of(batch["doc_id"], [0] * batch.num_rows, [encoder.encode(marked(t or "")) for t in batch["text"].to_pylist()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 20):
            for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text"))):
                text = marked(text)
                begins = range(0, len(text), chunk_chars)
                frames = [max(0, b - margin) for b in begins]
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_id] * len(begins), pa.int64()), pa.array([key] * len(begins)), pa.array(range(len(begins)), pa.int32()),
                    pa.array([len(text)] * len(begins), pa.int64()), pa.array(frames, pa.int64()),
                    pa.array([text[f:b + chunk_chars + margin] for f, b in zip(frames, begins)], pa.string()),
                ], ["doc_id", "text_key", "chunk", "length", "frame", "text"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in pieces(batches, 20):
            matrices = []
            for chunk, length, frame, text in zip(*(batch[c].to_pylist() for c in ("chunk", "length", "frame", "text"))):
                begin, stop = chunk * chunk_chars, min(length, (chunk + 1) * chunk_chars)
                matrices.append([frame + place for row in encoder.transfer(text, begin - frame, stop - frame) for place in row])
            yield pa.RecordBatch.from_arrays([batch["text_key"], batch["chunk"], batch["length"], pa.array(matrices, pa.list_(pa.int64()))],
                                             ["text_key", "chunk", "length", "matrix"])

    def trace(document: pa.Table) -> pa.Table:
        rows = sorted(zip(*(document[c].to_pylist() for c in ("chunk", "length", "matrix"))))
        matrices = [{((m[i], m[i + 1]), (m[i + 2], m[i + 3])) for i in range(0, len(m), 4)} for _, _, m in rows]
        path = states_on_path(matrices, rows[0][1])
        return pa.table([pa.array([document["text_key"][0].as_py()] * len(rows)), pa.array([r[0] for r in rows], pa.int32()),
                         *(pa.array([state[i] for state in side], pa.int64()) for side in (path[:-1], path[1:]) for i in (0, 1))],
                        ["text_key", "chunk", "from_start", "from_end", "to_start", "to_end"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in pieces(batches, 20):
            found = []
            for frame, text, *places in zip(*(batch[c].to_pylist() for c in ("frame", "text", "from_start", "from_end", "to_start", "to_end"))):
                from_start, from_end, to_start, to_end = (p - frame for p in places)
                if to_start < from_end:  # one piece spans the chunk
                    found.append(b"")
                    continue
                ids = encoder.encode(text[from_end:to_start], text[from_start:from_end])
                found.append(ids + encoder.to_ids([text[to_start:to_end]]))
            yield batch_of(batch["doc_id"], batch["chunk"].to_pylist(), found)

    size = F.coalesce(F.char_length("text"), F.lit(0))  # one more once marked
    whole = docs.where(size < chunk_chars).select("doc_id", "text").mapInArrow(encode_whole, ENCODED)
    chunks = docs.where(size >= chunk_chars).select("doc_id", F.md5("text").alias("text_key"), "text").mapInArrow(
        cut, "doc_id long, text_key string, chunk int, length long, frame long, text string")
    path = (chunks.mapInArrow(transfer, "text_key string, chunk int, length long, matrix array<long>")
            .dropDuplicates(["text_key", "chunk"]).groupBy("text_key")
            .applyInArrow(trace, "text_key string, chunk int, from_start long, from_end long, to_start long, to_end long"))
    return whole.unionByName(chunks.join(path, ["text_key", "chunk"]).mapInArrow(encode_chunks, ENCODED))


def decode_ids(ids: pa.ListArray, table: pa.LargeBinaryArray) -> pa.LargeStringArray:
    """The text of every list of ids; bytes that don't form a character become a replacement mark."""
    offsets = pa.array(ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py())
    joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, table.take(ids.flatten())), pa.scalar(b"", pa.large_binary()))
    try:
        return joined.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([b.decode(errors="replace") for b in joined.to_pylist()], pa.large_string())


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``: what each chunk's ids stand for.  A document's chunks in order make its text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file).as_bytes)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in pieces(batches):
            text = decode_ids(batch["ids"], table)
            # a document's first chunk begins with a space that isn't in the text
            text = pc.if_else(pc.equal(batch["chunk"], 0), pc.utf8_slice_codeunits(text, 1), text)
            yield pa.RecordBatch.from_arrays([*batch.columns, text.cast(pa.string())], [*batch.schema.names, "text"])

    return encoded.select("doc_id", "chunk", "n_tokens", "ids").mapInArrow(decode, ENCODED + ", text string")


ship_to_workers(sys.modules[__name__])
