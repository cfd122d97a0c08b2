"""SentencePiece encoding with merge dropout, and its lossless decoding.

A text is split into words with their leading spaces, and each word is merged
from single characters by an agenda: the best-ranked neighbouring pair first.
With dropout, a candidate merge is skipped when a keyed hash of the merge, the
word and the document's variant says so.  The same document and
seed always give the same pieces, other documents other segmentations of the
same words.

Characters outside the vocabulary become byte pieces, so decoding restores
every text exactly, whatever was skipped.

- A null text has null ids and 0 pieces; an empty text an empty list.
- A literal U+2581 is kept apart from the vocabulary's mark for a space.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import text as T
from sensorloom.llm.corpus import read

MODEL_FILE = "piece_bpe_32k.model"
#: Share of candidate merges that is skipped.
DROPOUT = 0.1
SEED = 23
#: Segmentations that one word can have across the corpus; every document uses one variant.
VARIANTS = 4
#: Words whose pieces a worker remembers.
REMEMBERED_WORDS = 400_000
#: Characters from which a word's agenda is a heap.
LONG_WORD = 64
#: Words of up to so many characters are merged together.
WIDTHS = (4, 8, 12, 20, LONG_WORD)

_SPACE = "▁"
_NEVER = (1 << 31) - 1
#: No piece reaches over a line break or from a letter to a space, so words can be merged one by one.
WORDS = re.compile(r"\n| +[^ \n]*|[^ \n]+")


def _draws(dropout: float, seed: int) -> bytes:
    """65,536 keyed draws: 1 where a merge that hashes there is skipped."""
    return (np.random.default_rng(seed).random(1 << 16) < dropout).astype(np.uint8).tobytes()


class Segmenter:
    """Encodes and decodes with one vocabulary.

    ``ranks`` maps a piece, with real spaces, to its merge rank and ``ids`` to its
    id; ``spelled`` lists the bytes of every id; ``byte_ids`` has the 256 byte pieces.
    """

    def __init__(self, ranks: dict[str, int], ids: dict[str, int], spelled: list[bytes], byte_ids: list[int],
                 dropout: float = DROPOUT, seed: int = SEED):
        self.ranks, self.ids, self.spelled, self.byte_ids = ranks, ids, spelled, byte_ids
        self.dropout, self.seed = dropout, seed
        self.skipped = _draws(dropout, seed)
        self.word = functools.lru_cache(REMEMBERED_WORDS)(self.merge)
        length = np.array([len(x) for x in spelled], np.int64)
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(length) - length, length
        self.draws = np.frombuffer(self.skipped, bool)
        self.characters = np.full(sys.maxunicode + 1, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        pairs = sorted((ids[p[:k]] << 32 | ids[p[k:]], rank, ids[p]) for p, rank in ranks.items()
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs = np.array(pairs or [(-1, _NEVER, 0)], np.int64).T.copy()

    def __reduce__(self):
        return Segmenter, (self.ranks, self.ids, self.spelled, self.byte_ids, self.dropout, self.seed)

    def key(self, word: str, variant: int) -> int:
        """Where the word's draws start in the table of keyed random numbers."""
        return variant * 40_503 + len(word) * 9_973 + ord(word[0]) * 613 + ord(word[-1]) * 31

    def merge(self, word: str, variant: int) -> tuple[int, ...]:
        """The ids of one word."""
        parts = self.merge_long(word, variant) if len(word) > LONG_WORD else self.merge_short(word, variant)
        ids: list[int] = []
        for part in parts:
            found = self.ids.get(part)
            ids += [found] if found is not None else [self.byte_ids[b] for b in part.encode()]
        return tuple(ids)

    def merge_short(self, word: str, variant: int) -> list[str]:
        """The agenda as a list of the neighbours' ranks: quick for the words of prose."""
        rank, parts = self.ranks.get, list(word)
        skipped, key = self.skipped, self.key(word, variant)
        agenda = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while agenda:
            best = min(agenda)
            if best == _NEVER:
                break
            i = agenda.index(best)
            if skipped[key + best + len(parts[i]) * 7_919 & 0xFFFF]:
                agenda[i] = _NEVER
                continue
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
            if i < len(agenda):
                agenda[i] = rank(parts[i] + parts[i + 1], _NEVER)
        return parts

    def merge_long(self, word: str, variant: int) -> list[str]:
        """The same merges with the agenda as a heap, whose cost hardly grows with the word."""
        n, skipped, key = len(word), self.skipped, self.key(word, variant)
        ends, begins, agenda = list(range(1, n + 1)), list(range(-1, n)), []

        def propose(i: int, j: int, k: int) -> None:
            rank = self.ranks.get(word[i:k])
            if rank is not None:
                heapq.heappush(agenda, (rank, i, j, k))

        for i in range(n - 1):
            propose(i, i + 1, i + 2)
        while agenda:
            rank, i, j, k = heapq.heappop(agenda)
            if ends[i] != j or ends[j] != k or skipped[key + rank + (j - i) * 7_919 & 0xFFFF]:
                continue
            ends[i], ends[j], begins[k] = k, 0, i
            if i:
                propose(begins[i], i, k)
            if k < n:
                propose(i, k, ends[k])
        parts, at = [], 0
        while at < n:
            parts.append(word[at:ends[at]])
            at = ends[at]
        return parts

    def propose(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, id) of the pieces that two neighbours would merge into."""
        keys, rank, merged = self.pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, rank[at], _NEVER), merged[at]

    def merge_together(self, parts: np.ndarray, length: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of words given as rows of character ids, of which the first ``length`` count.

        Every step takes the best merge from each word's agenda, as ``merge_short`` does for one word.
        """
        n, width = parts.shape
        column = np.arange(width)
        alive = column < length[:, None]
        after, before = np.tile(column + 1, (n, 1)), np.tile(column - 1, (n, 1))
        agenda, merged = np.full((n, width), _NEVER), np.zeros((n, width), np.int64)
        pair = alive[:, 1:]
        agenda[:, :-1][pair], merged[:, :-1][pair] = self.propose(parts[:, :-1][pair], parts[:, 1:][pair])
        row = np.arange(n)
        while len(row):
            i = agenda[row].argmin(axis=1)
            best = agenda[row, i]
            open_ = best < _NEVER
            row, i, best = row[open_], i[open_], best[open_]
            j = after[row, i]
            skip = self.draws[key[row] + best + (j - i) * 7_919 & 0xFFFF]
            agenda[row[skip], i[skip]] = _NEVER
            r, i, j = row[~skip], i[~skip], j[~skip]
            k = after[r, j]
            parts[r, i], after[r, i], alive[r, j] = merged[r, i], k, False
            agenda[r, i] = agenda[r, j] = _NEVER
            some = k < length[r]
            x, a, b = r[some], i[some], k[some]
            before[x, b] = a
            agenda[x, a], merged[x, a] = self.propose(parts[x, a], parts[x, b])
            some = i > 0
            x, b = r[some], i[some]
            a = before[x, b]
            agenda[x, a], merged[x, a] = self.propose(parts[x, a], parts[x, b])
        return parts[alive], alive.sum(axis=1)

    def merge_all(self, spelled: np.ndarray, size: np.ndarray, variants: np.ndarray) -> tuple[
            np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, sizes) of many words, given by their bytes one after another.

        Very long words and those with characters outside the vocabulary are merged one by one.
        """
        codes = np.frombuffer(spelled.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        length = T.row_sums((spelled & 0xC0) != 0x80, np.concatenate([[0], np.cumsum(size)]))
        begin = np.cumsum(length) - length
        parts = self.characters[codes]
        plain = T.row_sums(parts < 0, np.append(begin, len(codes))) == 0
        key = variants * 40_503 + length * 9_973 + codes[begin] * 613 + codes[begin + length - 1] * 31
        starts, sizes = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        found, total, low = [np.zeros(0, np.int64)], 0, 0
        for width in WIDTHS:
            own = np.flatnonzero(plain & (length > low) & (length <= width))
            rows = np.zeros((len(own), width), np.int64)
            rows[np.arange(width) < length[own, None]] = gather(parts, begin[own], length[own])
            ids, sizes[own] = self.merge_together(rows, length[own], key[own])
            starts[own] = total + np.cumsum(sizes[own]) - sizes[own]
            found.append(ids)
            total, low = total + len(ids), width
        for w in np.flatnonzero(~plain | (length > LONG_WORD)).tolist():
            word = codes[begin[w]:begin[w] + length[w]].astype(np.uint32).tobytes().decode("utf-32-le")
            ids = self.word(word, int(variants[w]))
            starts[w], sizes[w] = total, len(ids)
            found.append(np.array(ids, np.int64))
            total += len(ids)
        return np.concatenate(found), starts, sizes

    def encode(self, text: str, variant: int = 0) -> list[int]:
        """The ids of a text; a space is put before it, as the vocabulary expects of a first word."""
        ids: list[int] = []
        for word in WORDS.findall(" " + text if text else ""):
            ids += self.word(word, variant)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode()[1:]


def load(model_file: str, dropout: float = DROPOUT, seed: int = SEED) -> Segmenter:
    """Read a SentencePiece BPE vocabulary with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ranks, ids, spelled, byte_ids = {}, {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            piece = piece.replace(_SPACE, " ")
            if len(WORDS.findall(piece)) != 1:
                raise ValueError(f"piece {i} reaches over the end of a word")
            ranks[piece], ids[piece] = int(-model.get_score(i)), i
            spelled.append(piece.encode())
    if 0 in byte_ids:
        raise ValueError("the vocabulary has no byte pieces, so decoding would lose characters")
    return Segmenter(ranks, ids, spelled, byte_ids, dropout, seed)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first) of each row's words, as ``WORDS`` finds them."""
    begins = np.ones(len(data), bool)
    line, space = data == ord("\n"), data == ord(" ")
    begins[1:] = line[1:] | line[:-1] | (space[1:] & ~space[:-1])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts, len(data))[1:], np.searchsorted(starts, bounds)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def encode_block(own: Segmenter, data: np.ndarray, bounds: np.ndarray, variants: np.ndarray) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """(ids, first, restored) of texts that have a space before them.

    Each distinct word of the block is merged once and its ids are copied to all
    its places.  Words are told apart by 64-bit hashes; a text in which two of them
    collide does not decode to itself, and is encoded again word by word.
    """
    raw, (starts, ends, first) = data.tobytes(), word_bounds(data, bounds)
    hashes = T.span_hashes(T.prefix_hashes(data), starts, ends)
    of_word = np.repeat(variants, np.diff(first))
    _, once, place = np.unique(T.mix(hashes + of_word.astype(np.uint64)), return_index=True, return_inverse=True)
    pool, at, sizes = own.merge_all(gather(data, starts[once], (ends - starts)[once]), (ends - starts)[once], of_word[once])
    ids = gather(pool, at[place], sizes[place])
    first = np.concatenate([[0], np.cumsum(sizes[place])])[first]

    spelled, begin, length = own.spelling
    decoded = gather(spelled, begin[ids], length[ids]).tobytes()
    at = np.concatenate([[0], np.cumsum(length[ids])])[first].tolist()
    rows = bounds.tolist()
    restored = np.array([decoded[at[i]:at[i + 1]] == raw[rows[i]:rows[i + 1]] for i in range(len(variants))], bool)
    if not restored.all():
        parts = np.split(ids, first[1:-1])
        for i in np.flatnonzero(~restored):
            text = raw[rows[i] + 1:rows[i + 1]].decode()
            parts[i] = np.array(own.encode(text, int(variants[i])), np.int64)
            restored[i] = own.decode(parts[i].tolist()) == text
        ids, first = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return ids, first, restored


def encode_documents(docs: DataFrame, segmenter: Segmenter) -> DataFrame:
    """(doc_id, variant, n_pieces, n_bytes, piece_ids, restored) of every document.

    ``restored`` says that decoding the ids gave back the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(segmenter)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            text = batch.column("text")
            spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
            for lo, hi, data, bounds in T.blocks(spaced):
                part = batch.slice(lo, hi - lo)
                ids, first, restored = encode_block(own, data, bounds, part.column("variant").to_numpy())
                size = np.diff(bounds)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()),
                                                 mask=pc.is_null(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("variant"), pa.array(np.diff(first), pa.int64()),
                     pa.array(size - (size > 0), pa.int64()), lists, pa.array(restored)],
                    ["doc_id", "variant", "n_pieces", "n_bytes", "piece_ids", "restored"])

    variant = F.pmod(F.xxhash64(F.lit(segmenter.seed), "doc_id"), F.lit(VARIANTS)).cast("int").alias("variant")
    return docs.select("doc_id", "text", variant).mapInArrow(
        encode, "doc_id long, variant int, n_pieces long, n_bytes long, piece_ids array<int>, restored boolean")


def default_model() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with varied segmentations and a check that they decode."""
    return encode_documents(read(spark, data_dir, "documents"), load(default_model()))
