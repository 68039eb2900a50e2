"""Token ids of texts by way of a table of distinct chunks.

Where no token can reach over white space, a text's ids are those of its
chunks, one after another. Each worker process encodes a chunk when it first
meets it, and from then on joins its ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: Chunks that a worker remembers; a full table forgets those that came up in one block of text only.
MOST_CHUNKS = 400_000
#: Bytes of text that are cut into chunks at a time.
BLOCK_BYTES = 4 << 20
#: Words whose ids are Python lists at the same time.
LISTED_WORDS = 2000
#: Texts of an Arrow array that are Python strings at the same time.
UNPACKED_TEXTS = 256


class ChunkTable:
    """Distinct chunks with their token ids, which lie one after another in one array.

    cut gives the chunks of a text. If it cuts many at once, it takes an Arrow array of texts and gives one of lists.
    encode gives a list of ids for each chunk, or all ids in one array and the number of each chunk's in another.
    """

    def __init__(self, cut: Callable, encode: Callable[[list[str]], list[list[int]] | tuple[np.ndarray, np.ndarray]], many: bool = False):
        self.cut = cut if many else lambda texts: pa.array([cut(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        self.encode, self.most = encode, MOST_CHUNKS
        self.clear()

    def clear(self) -> None:
        self.slots: dict = {}
        self.ids, self.ends, self.uses = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.int32)

    def forget(self) -> None:
        """Keep the chunks of several blocks, or none if those alone fill half the table."""
        kept = np.flatnonzero(self.uses > 1)
        if not 0 < len(kept) <= self.most // 2:
            return self.clear()
        names = np.fromiter(self.slots, object, len(self.slots))[kept]
        self.ids, size = _runs(self.ids, self.ends, kept)
        self.ends = np.concatenate([[0], np.cumsum(size)])
        self.slots, self.uses = dict(zip(names, range(len(kept)), strict=True)), np.ones(len(kept), np.int32)

    def learn(self, distinct: list) -> None:
        """Encode the chunks that the table lacks."""
        if self.slots and len(self.slots) + len(distinct) > self.most:
            self.forget()
        if new := [c for c in distinct if c not in self.slots]:
            found = self.encode(new)
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new)), strict=True))
            ids, sizes = found if isinstance(found, tuple) else _joined(found)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])

    def blocks(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For a few texts at a time, the slot of every chunk and how many chunks each text has."""
        at = 0
        while at < len(texts):
            start, size = at, 0
            while at < len(texts) and size < BLOCK_BYTES:
                size += len(texts[at])
                at += 1
            lists = self.cut(pa.array(texts[start:at], pa.string()))
            chunks = lists.flatten().dictionary_encode()
            distinct = chunks.dictionary.to_pylist()
            self.learn(distinct)
            slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
            self.uses[slots] += 1
            yield slots[chunks.indices.to_numpy()], lists.value_lengths().fill_null(0).to_numpy()

    def counts(self, texts: list[str]) -> np.ndarray:
        """How many token ids each text has."""
        return np.concatenate([np.empty(0, np.int64), *(_sums((self.ends[s + 1] - self.ends[s]), n) for s, n in self.blocks(texts))])

    def token_ids(self, texts: list[str], end_id: int | None = None) -> Iterator[np.ndarray]:
        """The token ids of each text, with an end id if one is given."""
        for slots, n in self.blocks(texts):
            ids, size = _runs(self.ids, self.ends, slots)
            edges = np.cumsum(_sums(size, n))
            if end_id is not None:
                ids, edges = np.insert(ids, edges, end_id), edges + np.arange(1, len(edges) + 1)
            yield from np.split(ids, edges[:-1])

    def id_lists(self, texts: pa.Array, end_id: int, at_once: int = UNPACKED_TEXTS) -> pa.Array:
        """The token ids of an Arrow array of texts, with the end id. Few texts are unpacked at a time; null counts as empty."""
        lists = [pa.array([], pa.list_(pa.int32()))]
        for part in unpacked(texts, at_once):
            found = [*self.token_ids(part, end_id)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32)))
        return pa.concat_arrays(lists)


def unpacked(texts: pa.Array, at_once: int) -> Iterator[list[str]]:
    """An Arrow array of texts as lists of a few strings at a time; null counts as empty."""
    for at in range(0, len(texts), at_once):
        yield [t or "" for t in texts[at : at + at_once].to_pylist()]


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum()), sizes


def _runs(ids: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the chosen runs one after another, and how many each has; a run lies between two ends."""
    size = ends[chosen + 1] - ends[chosen]
    return ids[np.repeat(ends[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())], size


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over runs of the given lengths, some of which may be 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


#: Combining marks, and what special tokens begin with. Small letters could change what these mean.
_CASE_MATTERS = "[\u0300-\u037f]|<\\|"


def _words(texts: pa.Array) -> pa.ListArray:
    small = pc.if_else(pc.match_substring_regex(texts, _CASE_MATTERS), texts, pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(small)


_latin = [c for c in map(chr, range(0x250)) if c.isalpha()]


def word_encoder(tokenizer: Tokenizer, before: str = "") -> Callable[[list[str]], list[list[int]] | tuple[np.ndarray, np.ndarray]]:
    """Encodes words, each with `before` in front of it, with the same ids as the tokenizer gives.

    Latin letters and the punctuation behind them go to its model without being normalised and searched for parts. Other
    words take the tokenizer's whole way, as all do if it doesn't split letters from punctuation.
    """
    whole = lambda words: [e.ids for e in tokenizer.encode_batch_fast([before + w for w in words], add_special_tokens=False)]
    if not tokenizer.pre_tokenizer:
        return whole
    parts = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)
    alone = {c: found[0][0] for c in _latin if len(found := parts(c)) == 1}
    letters, start = str.maketrans(alone), "".join(p for p, _ in parts(before))
    word = re.compile(f"([{''.join(alone)}]+)([!-/:-@\\[-`{{-~]*)")
    tokenize, marks = tokenizer.model.tokenize, lru_cache(10_000)(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)

    def lists(words: list[str]) -> list[list[int]]:
        found = [*map(word.fullmatch, words)]
        others = iter(whole([w for w, m in zip(words, found, strict=True) if not m]))
        return [[t.id for t in tokenize(start + m[1].translate(letters))] + marks(m[2]) if m else next(others) for m in found]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [_joined(lists(words[at : at + LISTED_WORDS])) for at in range(0, len(words), LISTED_WORDS)]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    every = "".join(alone)
    samples = [w + end for w in (every, *(every[i : i + 7] for i in range(0, len(every), 7))) for end in ("", ".", "'", "?!,")] if every else []
    return encode if samples and lists(samples) == whole(samples) else whole


@lru_cache(1)
def word_table(definition: str) -> ChunkTable:
    """For a tokenizer, given as JSON, that lower-cases texts, splits them at white space and drops it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkTable(_words, word_encoder(Tokenizer.from_str(definition)), many=True)


_crossing = re.compile("[^▁]▁")


@lru_cache(1)
def piece_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _marked_words(texts: pa.Array) -> pa.ListArray:
    """Words without the space before them. Of several spaces, the others are markers that the word begins with."""
    spaced = pc.replace_substring(pc.binary_join_element_wise("", texts, " "), "▁", " ")
    runs = pc.replace_substring(pc.replace_substring(spaced, "  ", " ▁"), "▁ ", "▁▁")
    return pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, pc.utf8_slice_codeunits(runs, 1)), " ")


@lru_cache(1)
def piece_table(model: bytes) -> ChunkTable:
    """For a sentencepiece model. Its chunks are words with the white-space markers before them.

    If a piece holds a marker behind another character, or the model changes white space, each text is one chunk.
    """
    pieces = piece_processor(model)
    crossing = any(_crossing.search(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    if crossing or pieces.decode(pieces.encode("  a  b ")) != "  a  b ":
        return ChunkTable(lambda text: [text], lambda texts: pieces.encode(texts, num_threads=1))
    marker = [pieces.piece_to_id("▁")]

    def encode(chunks: list[str]) -> list[list[int]]:
        found = pieces.encode([c.replace("▁", " ") for c in chunks], num_threads=1)
        return [ids or marker for ids in found]

    return ChunkTable(_marked_words, encode, many=True)
