"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A text falls apart into words: letters, digits or signs with the blank before
them, contractions, and white space.  Words that a worker has not met yet are
put in order, which walks their trie depth first, and every prefix is encoded
once.  The state of a prefix is the last token of its encoding.  Of the tokens
that end a prefix exactly one can be that: the one that plain merging leaves
apart from the last token of what precedes it.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.filters import broadcast, held_by_worker

CACHED_WORDS = 800_000
CACHED_PAIRS = 1_000_000
_WORDS_BYTES = 1 << 20  # texts whose new words are encoded together
_NONE = (1 << 20) - 1
_NEVER = 1 << 60

LETTER, NUMBER, SPACE, SIGN = range(4)
_WHITE = {*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, SIGN, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    kinds[list(_WHITE)] = SPACE
    return kinds


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Places:
    """Numbers hashes in the order in which they are added; an open table with vectorised probes."""

    def __init__(self, most: int):
        self.used = 0
        self._resize(2 * most)

    def _resize(self, least: int) -> None:
        self.mask = np.uint64((1 << least.bit_length()) - 1)
        self.hashes = np.zeros(int(self.mask) + 1, np.uint64)
        self.places = np.full(int(self.mask) + 1, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        found, left, slot = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), hashes & self.mask
        while len(left):
            there, place = self.hashes[slot], self.places[slot]
            same = there == hashes[left]
            found[left[same]] = place[same]
            on = ~same & (place >= 0)
            left, slot = left[on], (slot[on] + np.uint64(1)) & self.mask
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that are not in the table."""
        if 2 * (self.used + len(hashes)) > len(self.hashes):
            if self.used:
                raise ValueError("the table is full")
            self._resize(2 * len(hashes))
        numbers = np.arange(self.used, self.used + len(hashes), dtype=np.int32)
        left, slot = np.arange(len(hashes)), hashes & self.mask
        while len(left):
            free = self.places[slot] < 0
            self.places[slot[free]] = numbers[left[free]]
            own = self.places[slot] == numbers[left]  # of several for one slot, the last has it
            self.hashes[slot[own]] = hashes[left[own]]
            left, slot = left[~own], (slot[~own] + np.uint64(1)) & self.mask
        self.used += len(hashes)


class Tokenizer:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        alphabet = _byte_alphabet()
        self.special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
        self.ids = {
            bytes(alphabet[c] for c in token): i
            for token, i in file["model"]["vocab"].items()
            if token.encode() not in self.special
        }
        self.bytes = {i: token for token, i in (self.ids | self.special).items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        # What each token is merged from, and the rank of each pair of tokens.
        self.ranks: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = (bytes(alphabet[c] for c in part) for part in pair)
            first, second = self.ids[left], self.ids[right]
            self.ranks[first << 20 | second] = rank
            self.parts.setdefault(self.ids[left + right], (first, second, rank))
        self.edges: dict[int, tuple] = {}
        self.kinds = _character_kinds()
        self.apart: dict[int, bool] = {}
        self._link_tokens()
        self._forget()

    def _forget(self) -> None:
        self.known = Places(CACHED_WORDS)
        self.flat, self.begin = np.zeros(1 << 16, np.int32), np.zeros(CACHED_WORDS + 1, np.int64)

    def _edge(self, token: int, side: int) -> tuple[list[int], list[int]]:
        """The parts at one side of a token while it is merged, and when each is merged further."""
        key = token << 1 | side
        if key not in self.edges:
            found, until = [token], [_NEVER]
            while token in self.parts:
                until.append(self.parts[token][2])
                token = self.parts[token][side]
                found.append(token)
            self.edges[key] = found[::-1], until[::-1]
        return self.edges[key]

    def _link_tokens(self) -> None:
        """For every string that begins a token: the tokens that end it, and where a next byte leads."""
        self.next: dict[int, int] = {}
        own, depth = [None], [0]
        for token, i in self.ids.items():
            node = 0
            for byte in token:
                step = node << 8 | byte
                node = self.next.get(step)
                if node is None:
                    node = self.next[step] = len(own)
                    own.append(None)
                    depth.append(depth[step >> 8] + 1)
            own[node] = (i, len(token))
        self.shorter = [0] * len(own)  # the longest proper ending that also begins a token
        self.endings = [()] * len(own)
        for step, node in sorted(self.next.items(), key=lambda link: depth[link[1]]):
            if step >> 8:
                self.shorter[node] = self._step(self.shorter[step >> 8], step & 255)
            longest = (own[node],) if own[node] else ()
            self.endings[node] = longest + self.endings[self.shorter[node]]

    def _step(self, node: int, byte: int) -> int:
        """The longest ending of a string, with one more byte, that begins a token."""
        at = node
        while (found := self.next.get(at << 8 | byte)) is None and at:
            at = self.shorter[at]
        return found or 0

    def _meet(self, left: int, right: int, before: int) -> bool:
        """Whether merging joins parts of two neighbouring tokens at a rank below ``before``.

        A pair is learned after its parts, so ranks tell the order of all merges.
        Of equal pairs the left one is merged first.
        """
        (a, a_until), (b, b_until), i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            rank = self.ranks.get(a[i] << 20 | b[j], _NEVER)
            if rank < before and rank < a_until[i] and rank <= b_until[j]:
                return True
            if a_until[i] == b_until[j] == _NEVER:
                return False
            if a_until[i] <= b_until[j]:
                i += 1
            else:
                j += 1

    def _stays_whole(self, token: int) -> bool:
        """Whether merging the bytes of a token gives the token."""
        if token not in self.parts:
            return True
        left, right, rank = self.parts[token]
        return self._stays_whole(left) and self._stays_whole(right) and not self._meet(left, right, rank)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are; no token is to the left of a word."""
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        found = self._stays_whole(right) and (left == _NONE or not self._meet(left, right, _NEVER))
        self.apart[left << 20 | right] = found
        return found

    def encode_words(self, words: list[bytes]) -> Iterator[list[int]]:
        """Token ids of each word; ``words`` are in order, so neighbours share prefixes."""
        last, sizes, nodes, before = [_NONE], [0], [0], b""
        follow, apart, endings = self.next, self.apart, self.endings
        for word in words:
            end, most = 0, min(len(before), len(word))
            while end < most and before[end] == word[end]:
                end += 1
            del last[end + 1 :], sizes[end + 1 :], nodes[end + 1 :]
            node = nodes[end]
            for byte in word[end:]:
                step = node << 8 | byte
                node = follow.get(step)
                if node is None:
                    node = follow[step] = self._step(step >> 8, byte)
                nodes.append(node)
                end += 1
                for token, size in endings[node]:
                    left = last[end - size]
                    fits = apart.get(left << 20 | token)
                    if self._stay_apart(left, token) if fits is None else fits:
                        last.append(token)
                        sizes.append(size)
                        break
                else:
                    raise ValueError(f"the vocabulary has no encoding for byte {byte}")
            before, found = word, []
            while end:
                found.append(last[end])
                end -= sizes[end]
            found.reverse()
            yield found

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """The kind of character that each byte belongs to."""
        kinds = self.kinds[data]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            more = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.int32)
            first, length = more[lead], 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0).astype(int)
            code = first & (0x7F >> length)
            for step in (1, 2, 3):
                code = np.where(length > step, (code << 6) | (more[lead + step] & 0x3F), code)
            own = self.kinds[code]
            for step in range(4):
                at = length > step
                kinds[lead[at] + step] = own[at]
        return kinds

    def split(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Starts of all words; no word reaches over one of ``cuts``."""
        n = len(data)
        kinds = self._kinds_of(data)
        cut = np.zeros(n + 1, bool)
        cut[cuts] = cut[n] = True
        new = np.concatenate(([True], kinds[1:] != kinds[:-1])) | cut[:-1]
        start = np.flatnonzero(new)
        end = np.append(start[1:], n)
        kind = kinds[start]
        # Of white space before something else, the last character stands alone or, if a blank, joins it.
        inner = (kind == SPACE) & ~cut[end]
        back = end[inner] - 1
        while len(odd := np.flatnonzero((data[back] & 0xC0) == 0x80)):
            back[odd] -= 1
        new[back] = True
        blank = back[data[back] == 0x20]
        new[blank + 1] = False
        # A contraction begins with a lone apostrophe that no blank precedes.
        quote = start[(kind == SIGN) & (end - start == 1) & (data[start] == 0x27) & ~cut[end]]
        for at in quote[new[quote]].tolist():
            tail = data[at + 1 : at + 3].tobytes()
            for ending in _CONTRACTIONS:
                stop = at + 1 + len(ending)
                if tail.startswith(ending) and not cut[at + 1 : stop].any():
                    new[at + 1] = False
                    if stop < n:
                        new[stop] = True
                    break
        return np.flatnonzero(new)

    def encode_block(self, block: spans.Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts of a block, and where each text's ids begin."""
        n, text = len(block.data), block.data.tobytes()
        if n == 0:
            return np.zeros(0, np.int32), np.zeros(len(block.offsets), np.int64)
        special = self._special_spans(text, block.offsets)
        cuts = np.unique(np.concatenate((block.offsets, np.array([x for s in special for x in s[:2]], np.int64))))
        starts = self.split(block.data, cuts)
        if special:
            inside = np.zeros(n, bool)
            for a, b, _ in special:
                inside[a + 1 : b] = True
            starts = starts[~inside[starts]]
        ends = np.append(starts[1:], n)
        hashes = spans.span_hashes(spans.prefix_hashes(block.data), starts, ends)
        which = self._lookup(text, starts, ends, hashes, {a: i for a, _, i in special})
        sizes = self.begin[which + 1] - self.begin[which]
        place = np.cumsum(sizes) - sizes
        ids = self.flat[np.repeat(self.begin[which] - place, sizes) + np.arange(sizes.sum())]
        return ids, np.append(place, sizes.sum())[np.searchsorted(starts, block.offsets)]

    def _special_spans(self, text: bytes, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        found = []
        for token, i in self.special.items():
            at = text.find(token)
            while at >= 0:
                own = np.searchsorted(offsets, at, "right")
                if at + len(token) <= offsets[own]:
                    found.append((at, at + len(token), i))
                at = text.find(token, at + len(token))
        return sorted(found)

    def _lookup(self, text: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, special: dict[int, int]) -> np.ndarray:
        """Place of each word's ids in the cache, encoding those that are new."""
        which = self.known.find(hashes)
        new = np.flatnonzero(which < 0)
        if not len(new):
            return which
        fresh, first = np.unique(hashes[new], return_index=True)
        if self.known.used + len(fresh) > CACHED_WORDS:
            self._forget()
            new = np.arange(len(hashes))
            fresh, first = np.unique(hashes, return_index=True)
        begin, end = (x[new[first]].tolist() for x in (starts, ends))
        words = [text[a:b] for a, b in zip(begin, end, strict=True)]
        order = sorted((i for i in range(len(words)) if begin[i] not in special), key=words.__getitem__)
        encoded = list(self.encode_words([words[i] for i in order]))
        others = [i for i in range(len(words)) if begin[i] in special] if special else []
        encoded += [[special[begin[i]]] for i in others]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        at, used = self.known.used, int(self.begin[self.known.used])
        if used + len(ids) > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros(len(self.flat) + len(ids), np.int32)))
        if at + len(encoded) >= len(self.begin):
            self.begin = np.concatenate((self.begin, np.zeros(len(encoded), np.int64)))
        self.flat[used : used + len(ids)] = ids
        self.begin[at + 1 : at + 1 + len(encoded)] = used + np.cumsum(list(map(len, encoded)))
        self.known.add(fresh[order + others])
        which[new] = self.known.find(hashes[new])
        return which

    def encode_batch(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First and last row, token ids and their bounds, for a few texts at a time."""
        for block in spans.blocks(texts, _WORDS_BYTES):
            yield block.first, block.last, *self.encode_block(block)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_of_worker(shared) -> Tokenizer:
    """One tokenizer for each worker process, kept from task to task with its words."""
    definition = shared.value
    return held_by_worker(("tokenizer", hash(definition)), lambda: Tokenizer(definition))


def read_definition(path: str) -> str:
    """The tokenizer file, read on the driver from its own disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoded(shared, kept: list[str], text: int, first_kept: int = 0):
    """Batches as batches of the columns from ``first_kept`` on and the tokens of column ``text``."""

    def rows(batches):
        tokenizer = tokenizer_of_worker(shared)
        for batch in batches:
            for first, last, ids, bounds in tokenizer.encode_batch(batch.column(text)):
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                rest = [c.slice(first, last - first) for c in batch.columns[first_kept:]]
                yield pa.RecordBatch.from_arrays([*rest, tokens], [*kept, "tokens"])

    return rows


def _decoded(shared, kept: list[str]):
    """Batches of the tokens (last) and further columns as batches of these columns and the text."""

    def rows(batches):
        tokenizer = tokenizer_of_worker(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [None if ids is None else tokenizer.decode(ids) for ids in part.columns[-1].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    return rows


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with its texts' token ids in the column ``tokens`` (array of int).

    Whole texts are encoded as the ``tokenizers`` library does without adding
    special tokens.  Null and empty texts give an empty array.  A column of
    ``docs`` named ``tokens`` is replaced; all others stay.
    """
    kept = [c for c in docs.columns if c != "tokens"]
    own = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*own, F.array(F.lit(0)).alias("tokens")).schema
    text = [c.lower() for c in kept].index("text")
    return docs.select(*own).mapInArrow(_encoded(broadcast(docs, definition), kept, text), schema)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the text of its ``tokens`` in the column ``text``; null tokens give null.

    The column ``tokens`` goes, and a column named ``text`` is replaced.
    """
    kept = [c for c in encoded.columns if c not in ("text", "tokens")]
    own = [F.col(f"`{c}`") for c in kept]
    schema = encoded.select(*own, F.lit("").cast("string").alias("text")).schema
    return encoded.select(*own, "tokens").mapInArrow(_decoded(broadcast(encoded, definition), kept), schema)


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{source}/documents.parquet").select("text", F.col("doc_id").cast("long").alias("doc_id"))
    shared = broadcast(docs, definition)

    def digests(batches):
        tokenizer = tokenizer_of_worker(shared)
        names = list(map(str, range(max(tokenizer.bytes) + 1)))
        for batch in _encoded(shared, ["doc_id"], 0, 1)(batches):
            rows = []
            for ids in batch.column(1):
                ids = ids.values.tolist()
                text = tokenizer.decode(ids)
                listed = ",".join(map(names.__getitem__, ids))
                rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, text))))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
