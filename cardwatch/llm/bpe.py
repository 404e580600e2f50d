"""Byte-pair encoding of whole tables with numpy merge rounds.

A text is cut into pieces that no merge crosses. Each task encodes every
distinct piece once: the symbols of many pieces lie in one flat array, every
round finds the lowest-ranked pair of each piece by binary search over the
sorted pair keys, and all pieces merge at the same time.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.text import Words, byte_slices

KEPT_PIECES = 400_000
_LONG_PIECE = 512
_NO_PAIR = np.iinfo(np.int64).max
_RARE_SCRIPT = re.compile("[\u0530-\u1dff\u2c00-\U0010ffff]")
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Codec:
    """One tokenizer file: how it cuts texts, its vocabulary and its merges."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        self.library = Tokenizer.from_str(file_text)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.tokens = [""] * self.size
        for token, i in vocab.items():
            self.tokens[i] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.tokens[i] = token
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + suffix] for c in letters])
        self.joins_bytes = spec["decoder"] is not None
        self.letter_byte = {c: b for b, c in enumerate(letters)}
        split = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        self.word_pattern = regex.compile(split[0]) if split else None
        self.piece_pattern = regex.compile(_BYTE_LEVEL)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        cut = len(suffix)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        made = np.array([vocab[(a[:-cut] if cut and a.endswith(suffix) else a) + b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]

    def pieces(self, text: str) -> list[str]:
        """Cut a text without special tokens where no merge can cross.

        A vocabulary of words drops white space, so its pieces lie between white space;
        a byte-level one keeps every character.
        """
        return text.split(" ") if self.word_pattern else self.piece_pattern.findall(text)

    def split(self, text: str) -> list[str]:
        """Pieces and special tokens of any text, in order."""
        if not self.special_pattern.search(text):
            return self.pieces(text)
        return [p for part in self.special_pattern.split(text) for p in ([part] if part in self.special else self.pieces(part))]

    def words(self, pieces: list[str]) -> list[list[bytes]]:
        """The words inside each piece, in which merges take place."""
        if self.word_pattern is None:
            return [[p.encode("utf-8", "replace")] for p in pieces]
        # Each letter is lowered by itself: a capital sigma never becomes the final form.
        text, find = " ".join(pieces), self.word_pattern.findall
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split(" ") if pieces else []
        out = [[p.encode()] if p.isalpha() else [w.encode() for w in find(p)] for p in plain]
        if _RARE_SCRIPT.search(text):
            out = [self._by_library(p) if _RARE_SCRIPT.search(p) else found for p, found in zip(pieces, out, strict=True)]
        return out

    def _by_library(self, piece: str) -> list[bytes]:
        """Letters that Unicode added late: what counts as one depends on the tokenizers library's own tables."""
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece))
        return [bytes(map(self.letter_byte.__getitem__, word)) for word, _ in found]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The token ids of each piece."""
        words = self.words(pieces)
        ids, cuts = self._merge([w for of in words for w in of])
        ends = np.r_[0, np.cumsum([len(of) for of in words])].astype(np.int64)
        bounds, ids = cuts[ends].tolist(), ids.tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def table(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct pieces of many texts, the number of the piece at each place, and where each text starts."""
        words = Words(texts) if self.word_pattern else None
        data = words.data.tobytes() if words else b""
        if words and not any(token.encode() in data for token in self.special):
            _, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
            bounds = zip(words.begin[at].tolist(), words.end[at].tolist(), strict=True)
            return [data[a:b].decode() for a, b in bounds], number, words.first
        split = [self.split(text or "") for text in texts.to_pylist()]
        distinct = list(set().union(*split))
        numbers = dict(zip(distinct, range(len(distinct)), strict=True))
        flat = np.fromiter((numbers[p] for pieces in split for p in pieces), np.int64)
        return distinct, flat, np.r_[0, np.cumsum([len(p) for p in split])].astype(np.int64)

    def encode(self, text: str) -> list[int]:
        pieces = self.split(text)
        found = self.encode_pieces(pieces)
        return [i for p, ids in zip(pieces, found, strict=True) for i in ([self.special[p]] if p in self.special else ids)]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids: vocabularies without a decoder give their tokens joined by one space."""
        tokens = map(self.tokens.__getitem__, ids)
        if not self.joins_bytes:
            return " ".join(tokens)
        return b"".join(t.encode() if t in self.special else bytes(self.letter_byte[c] for c in t) for t in tokens).decode("utf-8", "replace")

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands among the sorted pair keys, or -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all words end to end, and where each word's ids start."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends[lengths > 0] - 1] = self.final[data[ends[lengths > 0] - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_words = [], []
        for i in np.flatnonzero(lengths > _LONG_PIECE).tolist():
            merged = self._merge_long(symbols[ends[i] - lengths[i]:ends[i]].tolist())
            done_ids.append(np.array(merged))
            done_words.append(np.full(len(merged), i))
        short = lengths[word] <= _LONG_PIECE
        symbols, word = symbols[short], word[short]
        pair = self._pairs(symbols, word)
        while len(symbols):
            rank = np.where(pair >= 0, self.ranks[pair], _NO_PAIR)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            finished = lowest == _NO_PAIR
            if finished.any():
                done_ids.append(symbols[finished])
                done_words.append(word[finished])
                going = ~finished
                symbols, word, pair, rank, lowest = symbols[going], word[going], pair[going], rank[going], lowest[going]
            at = np.flatnonzero(rank == lowest)
            if len(at):
                # In a run such as "aaa" the pairs overlap; take every second one from the left.
                opens = np.r_[True, np.diff(at) != 1]
                nth = np.arange(len(at)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
                at = at[nth % 2 == 0]
                symbols[at] = self.made[pair[at]]
                keep = np.ones(len(symbols), bool)
                keep[at + 1] = False
                fresh = np.zeros(len(symbols), bool)
                fresh[at] = True
                symbols, word, pair, fresh = symbols[keep], word[keep], pair[keep], fresh[keep]
                stale = np.flatnonzero(fresh | np.r_[fresh[1:], False])
                pair[stale] = self._pairs(symbols, word, stale)
        ids = np.concatenate([np.empty(0, np.int64), *done_ids])
        owner = np.concatenate([np.empty(0, np.int64), *done_words])
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(words) + 1))

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The pair that starts at each position, -1 where none of the vocabulary does."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        inside = (after > at) & (word[after] == word[at])
        return np.where(inside, self._find(symbols[at], symbols[after]), -1)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges with a heap, for pieces too long to rescan in every round."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        array = np.array(symbols)
        found = self._find(array[:-1], array[1:])
        heap = [(int(self.ranks[p]), i, symbols[i], symbols[i + 1], int(self.made[p])) for i, p in enumerate(found.tolist()) if p >= 0]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, made = heapq.heappop(heap)
            j = after[i] if symbols[i] == left else len(symbols)
            if j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = made, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols):
                    p = int(self._find(np.array([symbols[a]]), np.array([symbols[b]]))[0])
                    if p >= 0:
                        heapq.heappush(heap, (int(self.ranks[p]), a, symbols[a], symbols[b], int(self.made[p])))
        return [s for s in symbols if s >= 0]


def _joined(glue: str, of_piece: list[str], number: np.ndarray, bounds: list[int]) -> list[str]:
    """One string per text: the strings of its pieces joined."""
    column = np.empty(len(of_piece), object)
    column[:] = of_piece
    placed = column[number].tolist()
    return [glue.join(placed[lo:hi]) for lo, hi in zip(bounds, bounds[1:])]


def _encoded(file_text: str, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(file_text)
        special = {token: (str(i), codec.decode([i])) for token, i in codec.special.items()}
        known = dict(special)
        digits = list(map(str, range(codec.size)))
        glues = " ", "" if codec.joins_bytes else " "
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                pieces, number, first = codec.table(batch.column(1).slice(a, b - a))
                fresh = [p for p in pieces if p not in known]
                if len(known) + len(fresh) > KEPT_PIECES:
                    known = dict(special)
                    fresh = [p for p in pieces if p not in known]
                for p, found in zip(fresh, codec.encode_pieces(fresh), strict=True):
                    known[p] = " ".join(map(digits.__getitem__, found)), codec.decode(found)
                # A piece of odd white space alone has no tokens and leaves no gap.
                some = np.array([known[p][0] != "" for p in pieces], bool)[number]
                bounds = np.r_[0, np.cumsum(some)][first].tolist()
                lines, back = (_joined(glue, [known[p][k] for p in pieces], number[some], bounds) for k, glue in enumerate(glues))
                columns = [
                    batch.column(0).slice(a, b - a),
                    pa.array([line.count(" ") + 1 if line else 0 for line in lines], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in lines], pa.string()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in back], pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.array([list(map(int, x.split())) for x in lines], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch(columns, names)
    return run


def encode_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text with the tokenizer file at path ``tokenizer``.

    Takes ``doc_id`` (any integer type) and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, n_tokens, the SHA-256 of the decimal ids joined by one
    space and of the decoded text, and with ``keep_ids`` the ids themselves. A null
    text counts as empty and has no tokens. The strings of special tokens in a text
    become those tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        run = _encoded(file.read(), keep_ids)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
