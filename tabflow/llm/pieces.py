"""SentencePiece encoding and decoding of whole tables, many words at a time.

A text is cut into words at its spaces, and each distinct word of a batch is encoded once.  Words
of equal length advance together through a Viterbi search: at every character the hashes of the
substrings that end there are looked up among the sorted keys of the pieces, and the best way to
get there is kept as a back-pointer.

Unigram models maximise the sum of the pieces' scores.  Merge (BPE) models have one valid path
instead: a sequence of pieces is the model's encoding exactly if every two neighbours stay two
pieces when their joined text is encoded alone.  So there a step is open only between such
neighbours.  The ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabflow.llm.text import row_slices

SPACE = "▁"
UNIGRAM = 1
_STEP = np.uint64(0x9E3779B97F4A7C55)
_SIEVE = 1 << 20
_PAIRS = 1 << 21
_REMEMBERED = 200_000


@dataclass
class PieceModel:
    """Pieces by id, their scores, and the ids of the 256 byte pieces (empty without byte fallback)."""

    pieces: list[str]
    scores: np.ndarray
    normal: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    merges: bool
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.rank = {p: float(self.scores[i]) for i, p in enumerate(self.pieces) if self.normal[i]}
        usable = [i for p, i in ((p, i) for i, p in enumerate(self.pieces)) if self.normal[i] and (not self.merges or self.merge(p) == [p])]
        keys = np.array([_key(self.pieces[i]) for i in usable], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable, np.int64)[order]
        self.sieve = np.zeros(_SIEVE, bool)
        self.sieve[_sieve(self.keys)] = True
        self.longest = max((len(self.pieces[i]) for i in usable), default=1)
        self.pairs, self.apart = np.full(_PAIRS, -1, np.int64), np.zeros(_PAIRS, bool)
        self.forget_words()
        if self.merges:
            self._read_merges(usable)

    def forget_words(self) -> None:
        self.known, self.word_ids, self.word_sizes = {}, np.zeros(0, np.int32), np.zeros(0, np.int64)

    def words(self, distinct: list[str]) -> np.ndarray:
        """Places of the words among those this process remembers, encoding the new ones; drops all when full."""
        if len(self.known) + len(distinct) > _REMEMBERED:
            self.forget_words()
        if new := [w for w in distinct if w not in self.known]:
            ids, sizes = encode_words(self, new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.word_ids, self.word_sizes = np.concatenate([self.word_ids, ids.astype(np.int32)]), np.concatenate([self.word_sizes, sizes])
        return np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))

    def _read_merges(self, usable: list[int]) -> None:
        """Which two pieces the last merge of each piece joined, and the score of every possible merge."""
        number = {self.pieces[i]: i for i in usable}
        score, self.halves, joins = self.rank, np.full((len(self.pieces), 2), -1, np.int64), {}
        for i in usable:
            piece = self.pieces[i]
            splits = [(piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in number and piece[k:] in number]
            for a, b in splits:
                joins[number[a] * len(self.pieces) + number[b]] = score[piece]
            # The last merge is the split whose halves stay two pieces when nothing joins them.
            own = score.pop(piece)
            for a, b in splits:
                if len(splits) == 1 or self.merge(piece) == [a, b]:
                    self.halves[i] = number[a], number[b]
                    break
            score[piece] = own
        keys = np.array(sorted(joins), np.int64)
        self.join_keys, self.join_scores = keys, np.array([joins[k] for k in keys.tolist()])
        self.blank = np.array([set(p) == {SPACE} and len(p) > 1 for p in self.pieces])

    def merge(self, text: str) -> list[str]:
        """Encode a short string by merging neighbours, the best-scored first and the leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: (self.rank.get(parts[k] + parts[k + 1], -np.inf), -k))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo the merges of both pieces, latest first, and look for a better merge across their border.

        A piece always scores below its parts, so the latest merge is the one with the lower score.
        Between equal scores the leftmost merge comes first.
        """
        apart, row = np.ones(left.size, bool), np.arange(left.size)
        x, y = left.copy(), right.copy()
        limit, ties = np.full(left.size, -np.inf), np.ones(left.size, bool)
        while row.size:
            pair = x * len(self.pieces) + y
            at = np.minimum(np.searchsorted(self.join_keys, pair), self.join_keys.size - 1)
            across = np.where(self.join_keys[at] == pair, self.join_scores[at], -np.inf)
            crossed = (across > limit) | ((across == limit) & ties & np.isfinite(across))
            apart[row[crossed]] = False
            low = [np.where(self.halves[z, 0] >= 0, self.scores[z], np.inf) for z in (x, y)]
            undo_left = low[0] < low[1]
            go = ~crossed & np.isfinite(np.minimum(*low))
            limit, ties = np.minimum(*low)[go], ~undo_left[go]
            x, y = np.where(undo_left, self.halves[x, 1], x)[go], np.where(undo_left, y, self.halves[y, 0])[go]
            row = row[go]
        return apart

    def are_neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two pieces stay apart when encoded together; answers are kept in a table of fixed size."""
        wanted = left * len(self.pieces) + right
        slot = ((wanted.view(np.uint64) * _STEP) >> np.uint64(64 - _PAIRS.bit_length() + 1)).view(np.int64)
        answer = self.apart[slot]
        if (new := np.flatnonzero(self.pairs[slot] != wanted)).size:
            a, b = left[new], right[new]
            apart = self._stay_apart(a, b)
            for k in np.flatnonzero(self.blank[a] | self.blank[b]):  # runs of spaces share one score
                apart[k] = self.merge(self.pieces[a[k]] + self.pieces[b[k]]) == [self.pieces[a[k]], self.pieces[b[k]]]
            answer[new] = apart
            # Two pairs may want one slot, so both arrays are written from the same choice of rows.
            slots, first = np.unique(slot[new], return_index=True)
            self.pairs[slots], self.apart[slots] = wanted[new][first], apart[first]
        return answer


def _sieve(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _SIEVE.bit_length() + 1)


def _key(piece: str) -> int:
    h = 0
    for char in piece:
        h = (h * int(_STEP) + ord(char) + 1) % (1 << 64)
    return h


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffers message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece model file that keeps text as it is but for spaces."""
    import sentencepiece

    with open(path, "rb") as file:
        data = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    n = model.get_piece_size()
    trainer = dict(_fields(next((v for k, v in _fields(data) if k == 2), b"")))
    byte_ids = np.array([i for i in range(n) if model.is_byte(i)], np.int64)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    normal = np.array([not any(f(i) for f in special) for i in range(n)])
    return PieceModel([model.id_to_piece(i) for i in range(n)], np.array([model.get_score(i) for i in range(n)]), normal, byte_ids, model.unk_id(), trainer.get(3, UNIGRAM) != UNIGRAM)


def _search(model: PieceModel, codes: np.ndarray) -> list[np.ndarray]:
    """Best piece lengths and ids for words of one length: ``codes`` has a row per character, a column per word."""
    n, many = codes.shape
    best = np.full((n + 1, many), -np.inf)
    best[0] = 0
    last = np.full((n + 1, many), -1, np.int64)
    size = np.ones((n + 1, many), np.int16)
    floor = (model.scores[model.normal].min() if model.normal.any() else 0.0) - 10
    for end in range(1, n + 1):
        # Horner's rule from each possible start would cost a pass per start; extend them all at once.
        hashes = np.zeros(many, np.uint64)
        power = np.uint64(1)
        for length in range(1, min(end, model.longest) + 1):
            hashes = hashes + codes[end - length] * power
            power = np.multiply(power, _STEP, dtype=np.uint64)
            maybe = np.flatnonzero(model.sieve[_sieve(hashes)])
            place = np.minimum(np.searchsorted(model.keys, hashes[maybe]), model.keys.size - 1)
            known = model.keys[place] == hashes[maybe]
            at, piece = maybe[known], model.ids[place[known]]
            before = last[end - length, at]
            gain = best[end - length, at]
            if model.merges:
                pair = before >= 0
                shut = np.isinf(gain)
                shut[pair] |= ~model.are_neighbours(before[pair], piece[pair])
                gain = np.where(shut, -np.inf, 1.0)
            else:
                gain = gain + model.scores[piece]
            better = gain > best[end, at]
            at = at[better]
            best[end, at], last[end, at], size[end, at] = gain[better], piece[better], length
            if length == 1:
                # A character without a piece stands alone, as bytes or as the unknown piece.
                alone = np.ones(many, bool)
                alone[maybe[known]] = False
                best[end, alone] = 1.0 if model.merges else best[end - 1, alone] + floor
    return [last, size]


def encode_words(model: PieceModel, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each word in a row, and how many each word has."""
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    order = np.argsort(lengths, kind="stable")
    found, owner, place = [], [], []
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        n = int(lengths[group[0]]) if group.size else 0
        if not n:
            continue
        for part in np.array_split(group, -(-group.size * n // 400_000)):
            text = "".join([distinct[i] for i in part])
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(part.size, n).T.astype(np.uint64) + np.uint64(1)
            last, size = _search(model, codes)
            at, row = np.full(part.size, n), np.arange(part.size)
            while row.size:
                piece = last[at, row]
                if (strange := piece < 0).any():
                    for r, a in zip(row[strange], at[strange], strict=True):
                        raw = chr(int(codes[a - 1, r]) - 1).encode("utf-8", "replace")
                        ids = model.byte_ids[list(raw)] if model.byte_ids.size else [model.unknown]
                        found.append(np.asarray(ids, np.int64))
                        owner.append(np.full(len(ids), part[r]))
                        place.append((a - 1) * 4 + np.arange(len(ids)))
                found.append(piece[~strange])
                owner.append(part[row[~strange]])
                place.append((at[~strange] - 1) * 4)
                at = at - size[at, row]
                row, at = row[at > 0], at[at > 0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(distinct), np.int64)
    owner, place = np.concatenate(owner), np.concatenate(place)
    return np.concatenate(found)[np.lexsort((place, owner))], np.bincount(owner, minlength=len(distinct))


def encode(model: PieceModel, texts: list[str | None]) -> pa.ListArray:
    """Piece ids of each text; null stays null and an empty text has none."""
    # A word keeps the spaces before it; the model puts one before the text.  As no plain space is left, it can part the words.
    marked = pc.binary_join_element_wise(SPACE, pc.replace_substring(pa.array([t or None for t in texts], pa.string()), " ", SPACE), "")
    words = pc.split_pattern(pc.replace_substring_regex(marked, f"([^{SPACE}]){SPACE}", rf"\1 {SPACE}"), " ")
    counts = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    flat = words.flatten().dictionary_encode()
    index = model.words(flat.dictionary.to_pylist())[flat.indices.to_numpy()]
    ids, sizes = model.word_ids, model.word_sizes
    start = np.concatenate([[0], np.cumsum(sizes)])
    many = sizes[index]
    ends = np.concatenate([[0], np.cumsum(many)])
    ids = ids[np.arange(ends[-1]) + np.repeat(start[index] - ends[:-1], many)]
    offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
    missing = np.array([t is None for t in texts])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=pa.array(missing) if len(texts) else None)


def decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """The texts that lists of piece ids stand for; null stays null."""
    raw = [p.replace(SPACE, " ").encode("utf-8", "surrogatepass") if ok else b"" for p, ok in zip(model.pieces, model.normal, strict=True)]
    for value, i in enumerate(model.byte_ids):
        raw[i] = bytes([value])
    raw[model.unknown] = " ⁇ ".encode()
    table = pa.array(raw, pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, table.take(ids.flatten())), b"")
    texts = [b.decode("utf-8", "replace").removeprefix(" ") for b in joined.to_pylist()]
    return pa.array(texts, pa.string(), mask=np.array(ids.is_null()) if len(ids) else None)


def encode_documents(docs: DataFrame, model_path: str, check: bool = False) -> DataFrame:
    """Add ``piece_ids`` to documents: the model's encoding of the whole ``text``, null for null.

    With ``check`` also add ``round_trip``: whether decoding the ids gives the text again (a
    character U+2581 comes back as a space); null for null.  Existing columns of these names are
    replaced.  The model file is read on the driver alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in list(row_slices(batch["text"].to_pylist(), 2 << 20)):  # a list, so that the texts are let go
                part = batch.slice(begin, end - begin)
                texts = part["text"].to_pylist()
                columns = [ids := encode(shared.value, texts)]
                if check:
                    plain = pc.replace_substring(part["text"], SPACE, " ")
                    columns.append(pc.equal(decode(shared.value, ids), plain))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names)

    added = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())][: 1 + check]
    docs = docs.drop(*(f.name for f in added))
    schema = T.StructType([*docs.schema.fields, *added])
    names = schema.fieldNames()
    return docs.mapInArrow(run, schema)


def default_model() -> str:
    """The merge model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, and decode it again as a check: ``doc_id``, ``piece_ids``, ``round_trip``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, default_model(), check=True).drop("text")
