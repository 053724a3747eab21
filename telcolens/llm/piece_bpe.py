"""Exact encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

No piece has a word mark after another character, so merges never cross the start of a word, and each distinct word of a block
of texts is encoded once. Short words are merged together as rows of one matrix, which loses a column with every merge.

A long word is not merged. One Aho-Corasick pass finds every vocabulary piece in it. Each beginning of the word has one last
piece: the one that stays apart from the last piece before it when the text of both is merged again.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space in pieces
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
SHORT_WORD = 64
KEPT_PAIRS = 200_000
BLOCK_BYTES = 2_000_000  # of texts whose words are encoded together
NO_MERGE = 1 << 62


def joined(strings: pa.Array, chosen: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Chosen strings put together: one string for each two neighbours in `bounds`, which count chosen ones."""
    parts = strings.take(pa.array(chosen))
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset :][bounds]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), parts.buffers()[2]])


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class PieceCodec:
    """Encoder and decoder for one .model file (identity normalisation, dummy prefix, byte fallback)."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        vocab = SentencePieceProcessor(model_file=model_file)
        size = vocab.get_piece_size()
        self.pieces = [vocab.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if vocab.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i in range(size) if vocab.is_control(i)}
        self.unknown = vocab.unk_id()
        skip = self.silent | self.byte_of.keys() | {self.unknown}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in skip}
        self.rank = {p: -vocab.get_score(i) for p, i in self.ids.items()}
        self.plain = ["" if i in self.silent else p.replace(MARK, " ") for i, p in enumerate(self.pieces)]
        self.plain[self.unknown] = " ⁇ "
        self.id_texts = [f"{i}," for i in range(size)]
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, (i, len(piece)))
        self.matcher.make_automaton()
        self.apart: dict[int, bool] = {}
        self.borders: dict[str, tuple[list[tuple[str, float, float]], list[tuple[str, float, float]]]] = {}
        self.characters = np.full(1 + max(map(ord, "".join(self.ids)), default=0), -1)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        halves = ((self.ids.get(p[:n]), self.ids.get(p[n:]), i) for p, i in self.ids.items() for n in range(1, len(p)))
        merges = np.array(sorted((a * size + b, i) for a, b, i in halves if a is not None and b is not None), np.int64).reshape(-1, 2)
        _, order = np.unique([self.rank.get(p, 0) for p in self.pieces], return_inverse=True)
        self.pairs = np.append(merges[:, 0], NO_MERGE)
        self.merged = np.append(order[merges[:, 1]] << 32 | merges[:, 1], NO_MERGE)  # rank, then id

    def merge(self, text: str, halves: list[tuple[str, str]] | None = None) -> list[str]:
        """Plain merging: join the best-ranked adjacent pair, leftmost first among equals, until none is left.

        `halves` collects the pairs in the order of their merges.
        """
        parts: list[str] = list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < len(parts) and (rank := self.rank.get(both := parts[i] + parts[right[i]])) is not None:
                heapq.heappush(queue, (rank, i, both))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            if not parts[i] or right[i] >= len(parts) or parts[i] + parts[right[i]] != both:
                continue
            gone = right[i]
            if halves is not None:
                halves.append((parts[i], parts[gone]))
            parts[i], parts[gone], right[i] = both, "", right[gone]
            if right[gone] < len(parts):
                left[right[gone]] = i
            offer(i)
            offer(left[i])
        return [p for p in parts if p]

    def edges(self, piece: str) -> tuple[list[tuple[str, float, float]], list[tuple[str, float, float]]]:
        """Parts that stand at a piece's left and right end while it is merged.

        Each comes with the rank of the merge that makes it and of the merge that takes it up.
        """
        found = self.borders.get(piece)
        if found is None:
            whole = (piece, self.rank.get(piece, -1.0) if len(piece) > 1 else -1.0, float("inf"))
            found = [whole], [whole]
            if len(piece) > 1:
                halves: list[tuple[str, str]] = []
                self.merge(piece, halves)
                for side, half in enumerate(halves[-1]):
                    inner = self.edges(half)[side]
                    found[side].extend([(half, inner[0][1], whole[1]), *inner[1:]])
            self.borders[piece] = found
        return found

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the text of two adjacent pieces gives these two pieces again.

        Re-merges along their border only: the two become one if a part at the end of the first meets a part at the
        start of the second while both stand, and their merge ranks before those that take them up. Among equal ranks
        the leftmost merge comes first.
        """
        starts = self.edges(b)[0]
        for end, made, taken in self.edges(a)[1]:
            for start, made_too, taken_too in starts:
                rank = self.rank.get(end + start)
                if rank is not None and rank < taken and rank <= taken_too and made <= taken_too and made_too < taken:
                    return False
        return True

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word; a character without a piece is -1 less its code point."""
        if word.startswith(MARK + MARK):  # runs of marks share one rank, so only merging settles their order
            return [self.ids[p] if p in self.ids else -1 - ord(p) for p in self.merge(word)]
        last = [-1] * len(word)  # last piece of each beginning of the word; -1 after a character that no piece has
        apart, pairs = self.apart, len(self.pieces)
        for end, (i, length) in self.matcher.iter(word):
            if last[end] >= 0:
                continue
            if length <= end and (before := last[end - length]) >= 0:
                fits = apart.get(before * pairs + i)
                if fits is None:
                    if len(apart) >= KEPT_PAIRS:
                        apart.clear()
                    fits = apart[before * pairs + i] = self.stay_apart(self.pieces[before], self.pieces[i])
                if not fits:
                    continue
            last[end] = i
        ids: list[int] = []
        at = len(word) - 1
        while at >= 0:
            i = last[at]
            ids.append(i if i >= 0 else -1 - ord(word[at]))
            at -= len(self.pieces[i]) if i >= 0 else 1
        ids.reverse()
        return ids

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and id of the piece that each two adjacent ones make, or NO_MERGE. Negative ids are characters without a piece."""
        pairs = np.where((left < 0) | (right < 0), -1, left * len(self.pieces) + right)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.merged[at], NO_MERGE)

    def merge_rows(self, ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge many words, given the ids of their characters one after another: numbers of words, and a row of ids for each.

        Every row merges its best-ranked pair, leftmost first among equals, so all rows stay equally long. Rows without one are done.
        """
        starts, widest = bounds_of(sizes)[:-1], int(sizes.max(initial=0))
        rows, parts, joins = np.empty(0, np.int64), np.empty((0, widest), np.int64), np.empty((0, max(0, widest - 1)), np.int64)
        for width in range(widest, 0, -1):
            added = np.flatnonzero(sizes == width)
            more = ids[starts[added][:, None] + np.arange(width)]
            rows, parts = np.concatenate([rows, added]), np.concatenate([parts, more])
            if width == 1:
                yield rows, parts
                return
            joins = np.concatenate([joins, self.merges_of(more[:, :-1], more[:, 1:])])
            best = (joins >> 32).argmin(axis=1)
            made = joins[np.arange(len(rows)), best]
            on = made < NO_MERGE
            yield rows[~on], parts[~on]
            rows, parts, joins, best, made = rows[on], parts[on], joins[on], best[on], made[on]
            parts[np.arange(len(rows)), best] = made & 0xFFFFFFFF
            parts = parts[np.arange(width) != best[:, None] + 1].reshape(len(rows), width - 1)
            joins = joins[np.arange(width - 1) != best[:, None]].reshape(len(rows), width - 2)
            for row, left in ((r := np.flatnonzero(best < width - 2), best[r]), (r := np.flatnonzero(best > 0), best[r] - 1)):
                joins[row, left] = self.merges_of(parts[row, left], parts[row, left + 1])

    def words_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids as in `word_ids` of all words one after another, and where each word begins."""
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        known = self.characters[np.minimum(codes, len(self.characters) - 1)]
        ids = np.where((codes < len(self.characters)) & (known >= 0), known, -1 - codes)
        short = np.flatnonzero(sizes <= SHORT_WORD)
        done = [(short[rows], parts) for rows, parts in self.merge_rows(ids[np.repeat(sizes <= SHORT_WORD, sizes)], sizes[short])]
        for row in np.flatnonzero(sizes > SHORT_WORD):
            done.append((np.array([row]), np.array([self.word_ids(words[int(row)].as_py())])))
        counts = np.zeros(len(words), np.int64)
        for rows, parts in done:
            counts[rows] = parts.shape[1]
        bounds = bounds_of(counts)
        out = np.empty(bounds[-1], np.int64)
        for rows, parts in done:
            out[bounds[rows][:, None] + np.arange(parts.shape[1])] = parts
        return out, bounds

    def character_ids(self, character: str) -> list[int]:
        """Ids of a character without a piece: those of its bytes, or the unknown id."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin or end ids."""
        found = (i for word in self.text_words(text) for i in self.word_ids(word))
        return [k for i in found for k in ([i] if i >= 0 else self.character_ids(chr(-1 - i)))]

    @staticmethod
    def text_words(text: str) -> list[str]:
        return WORD.findall(MARK + text.replace(" ", MARK)) if text else []

    def decode(self, ids: list[int]) -> str:
        """Text of ids; bytes that are not UTF-8 become U+FFFD, and the dummy prefix goes."""
        return self._plain(ids).removeprefix(" ")

    def _plain(self, ids: list[int]) -> str:
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.plain[i] for i in ids])
        out, run = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                run.append(self.byte_of[i])
                continue
            if run:
                out.append(run.decode(errors="replace"))
                run.clear()
            out.append(self.plain[i])
        return "".join(out) + run.decode(errors="replace")

    def round_trip(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Of each text: number of ids, the ids as text with a comma after each, and the decoded text after the dummy prefix."""
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.binary_join_element_wise(nothing, pc.replace_substring(texts.cast(pa.large_string()), MARK, " "), space)
        spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 1), nothing, spaced)  # an empty text has no prefix
        ends = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        blank = np.frombuffer(spaced.buffers()[2], np.uint8)[: ends[-1]] == ord(" ")
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.append(np.flatnonzero(begins), ends[-1])
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), spaced.buffers()[2]).dictionary_encode()
        ids, bounds = self.words_ids(pc.replace_substring(words.dictionary, " ", MARK))

        lone, place = np.unique(ids[ids < 0], return_inverse=True)  # characters without a piece come after all pieces
        ids[ids < 0] = len(self.pieces) + place
        spelled = [self.character_ids(chr(-1 - c)) for c in lone.tolist()]
        sizes = np.append(np.ones(len(self.pieces), np.int64), [len(x) for x in spelled]).astype(np.int64)
        id_texts = pa.array([*self.id_texts, *["".join([f"{i}," for i in x]) for x in spelled]], pa.large_binary())
        plain = pa.array([*self.plain, *[self._plain(x) for x in spelled]], pa.large_binary())

        order, text_bounds = words.indices.to_numpy(), np.searchsorted(starts, ends)
        counts = np.diff(bounds_of(sizes[ids])[bounds])[order]
        whole = [joined(joined(x, ids, bounds), order, text_bounds) for x in (id_texts, plain)]
        return np.diff(bounds_of(counts)[text_bounds]), *whole


_codecs: dict[str, PieceCodec] = {}


def codec_for(model_name: str) -> PieceCodec:
    """The worker's codec for a model file that `share_model` sent along."""
    if model_name not in _codecs:
        _codecs[model_name] = PieceCodec(SparkFiles.get(model_name))
    return _codecs[model_name]


def share_model(docs: DataFrame, model_file: str) -> str:
    """Send a model file (some hundred kB) to every executor; returns the name to open it by."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each whole text and decode it again: adds n_tokens, ids_sha256, decoded_sha256.

    The digests are lowercase hex: of the decimal ids joined by commas, and of the decoded text in UTF-8. A null text
    counts as empty, which has no ids. Columns of the same names are replaced; all others pass through.
    """
    name = share_model(docs, model_file)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summarise(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(name)
        for batch in texts:
            batch = batch.fill_null("")
            blocks = bounds_of(pc.binary_length(batch).to_numpy()) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(blocks[:-1])) + 1).tolist(), len(batch)]
            counts, ids_digests, text_digests = [], [], []
            for start, end in zip(cuts, cuts[1:]):
                sizes, ids, plain = codec.round_trip(batch[start:end])
                counts += sizes.tolist()
                ids_digests += [hashlib.sha256(x[:-1]).hexdigest() for x in ids.to_pylist()]
                text_digests += [hashlib.sha256(x.removeprefix(b" ")).hexdigest() for x in plain.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kept = [c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")]
    return docs.withColumn("_codes", summarise("text")).select(*kept, "_codes.*")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `token_ids` (array of int) to each row; a null or empty text gives an empty array."""
    name = share_model(docs, model_file)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(name)
        for batch in texts:
            yield pa.array([codec.encode(t.as_py() or "") for t in batch], pa.list_(pa.int32()))

    return docs.withColumn("token_ids", encode("text"))


def decode_documents(rows: DataFrame, model_file: str) -> DataFrame:
    """Replace `token_ids` by the decoded `text`; null ids give a null text."""
    name = share_model(rows, model_file)

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(name)
        for batch in ids:
            yield pa.array([None if x.as_py() is None else codec.decode(x.as_py()) for x in batch], pa.string())

    return rows.withColumn("text", decode("token_ids")).drop("token_ids")
