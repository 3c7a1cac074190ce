"""Encode and decode text with a byte-level BPE vocabulary whose words carry an end mark.

Texts are cut at white space; each distinct piece of a task is encoded once.
The merges of all new words run together: their symbols lie in one flat array,
and every round looks up all neighbouring pairs by binary search over the sorted
pair keys and merges the lowest-ranked pair of each word.  Very long words, which
would take as many rounds as they have merges, go by rank instead: every round
merges one pair wherever it stands, and only pairs beside a merge are looked up.

The vocabulary file is a ``tokenizers`` JSON file with normalizer NFC, white
space to blanks, lower case, and an end-of-word suffix.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_WORD = 256  # bytes from which a word is merged by rank
SPACE = regex.compile(r"\p{White_Space}+")
# str.split() also cuts at these four, which are no white space in Unicode.
SEPARATORS = regex.compile("[\x1c-\x1f]")


@dataclass
class Vocabulary:
    """What a vocabulary file says, ready for look-ups."""

    tokens: list[str]  # by id
    special: dict[str, int]  # token: id
    first: np.ndarray  # ids of the 256 bytes inside a word
    last: np.ndarray  # ids of the 256 bytes at the end of a word
    pairs: np.ndarray  # sorted keys left id * size + right id
    ranks: np.ndarray  # rank of the merge of each pair
    merged: np.ndarray  # id that it gives
    words: str  # pattern of the words that BPE sees

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        ids, suffix = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        tokens = [""] * size
        for token, i in (ids | special).items():
            tokens[i] = token
        # Bytes that print stand for themselves; the others take the characters from 256 on, in order.
        plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        others = [b for b in range(256) if b not in plain]
        shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        keys = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return cls(
            tokens,
            special,
            np.array([ids[shown[b]] for b in range(256)], np.int64),
            np.array([ids[shown[b] + suffix] for b in range(256)], np.int64),
            keys[order],
            order,
            np.array([ids[a + b] for a, b in merges], np.int64)[order],
            pattern,
        )


def merge_by_rank(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``merge_words``, in time that hardly grows faster than the words' length.

    Symbols are linked to their neighbours, and a queue holds the places of
    each pair by rank.  A merge only touches the pairs beside it.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    raw, n, size = np.frombuffer(b"".join(words), np.uint8), int(lengths.sum()), len(vocabulary.tokens)
    ends = np.cumsum(lengths) - 1
    symbols = np.append(vocabulary.first[raw], -size * size)  # place n stands for no neighbour
    symbols[ends] = vocabulary.last[raw[ends]]
    following, before = np.arange(1, n + 2), np.arange(-1, n)
    following[ends], before[ends - lengths + 1] = n, n
    by_rank = np.argsort(vocabulary.ranks)
    waiting: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def look_up(places: np.ndarray) -> None:
        """Queue those places that begin a known pair."""
        keys = symbols[places] * size + symbols[following[places]]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        hit = vocabulary.pairs[at] == keys
        places, ranks = places[hit], vocabulary.ranks[at[hit]]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(ranks)]):
            rank = int(ranks[start])
            if rank not in waiting:
                waiting[rank] = []
                heapq.heappush(queue, rank)
            waiting[rank].append(places[start:end])

    look_up(np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        pair = by_rank[rank]
        left = np.unique(np.concatenate(waiting.pop(rank)))
        right = following[left]
        same = symbols[left] * size + symbols[right] == vocabulary.pairs[pair]  # others have changed since
        left, right = left[same], right[same]
        # In a run such as "aaaa" pairs overlap: from the left, every second one merges.
        place = np.arange(len(left))
        overlaps = np.concatenate([[False], left[1:] == right[:-1]])[: len(left)]
        chosen = (place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0
        left, right = left[chosen], right[chosen]
        symbols[left], symbols[right] = vocabulary.merged[pair], -1
        following[left] = following[right]
        before[following[left]] = left
        beside = before[left]
        look_up(np.unique(np.concatenate([beside[beside < n], left])))
    kept = symbols[:n] >= 0
    return symbols[:n][kept].astype(np.int32), np.add.reduceat(kept, ends - lengths + 1, dtype=np.int64)


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of non-empty words: one flat array and the number of tokens of each word."""
    long = np.fromiter((len(w) >= LONG_WORD for w in words), bool, len(words))
    if not long.any():
        return merge_words(words, vocabulary)
    counts, parts = np.empty(len(words), np.int64), []
    for chosen, merge in ((~long, merge_words), (long, merge_by_rank)):
        ids, counts[chosen] = merge([words[i] for i in np.flatnonzero(chosen)], vocabulary)
        parts.append(ids)
    result = np.empty(counts.sum(), np.int32)
    of_long = np.repeat(long, counts)
    result[~of_long], result[of_long] = parts
    return result, counts


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """``encode_words`` for short words: every round merges the lowest-ranked pair of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    raw = np.frombuffer(b"".join(words), np.uint8)
    symbols, word = vocabulary.first[raw], np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths) - 1
    symbols[ends] = vocabulary.last[raw[ends]]
    size, none = len(vocabulary.tokens), len(vocabulary.pairs)
    done_symbols, done_word = [], []
    while len(symbols):
        keys = symbols[:-1] * size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), none - 1)
        ranks = np.full(len(symbols), none)
        hit = (vocabulary.pairs[at] == keys) & (word[:-1] == word[1:])
        ranks[:-1][hit] = vocabulary.ranks[at[hit]]
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        counts = np.diff(np.append(starts, len(word)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), counts)
        open_word = lowest < none
        chosen = open_word & (ranks == lowest)
        # In a run such as "aaaa" pairs overlap: from the left, every second one merges.
        place = np.arange(len(chosen))
        run_start = np.maximum.accumulate(np.where(chosen & ~np.concatenate([[False], chosen[:-1]]), place, 0))
        left = np.flatnonzero(chosen & ((place - run_start) % 2 == 0))
        symbols[left] = vocabulary.merged[at[left]]
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        finished = keep & ~open_word
        done_symbols.append(symbols[finished])
        done_word.append(word[finished])
        keep &= open_word
        symbols, word = symbols[keep], word[keep]
    if not done_word:
        return np.empty(0, np.int32), lengths
    word, symbols = np.concatenate(done_word), np.concatenate(done_symbols)
    return symbols[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))


class Places(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        place = self[key] = len(self)
        return place


class Encoder:
    """Encodes texts; remembers the tokens of the pieces between white space."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 300_000):
        self.vocabulary, self.limit = vocabulary, limit
        self.words = regex.compile(vocabulary.words)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.places = Places()
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)
        for token, i in self.vocabulary.special.items():
            self.places[token]
            self.ids, self.starts = np.append(self.ids, np.int32(i)), np.append(self.starts, len(self.ids) + 1)

    def pieces(self, text: str) -> list[str]:
        """The parts of a text between white space; special tokens stand alone."""
        split = SPACE.split if SEPARATORS.search(text) else str.split
        if self.cut and any(token in text for token in self.vocabulary.special):
            parts = self.cut.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else split(part)) if p]
        return [p for p in split(text) if p] if split is not str.split else split(text)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that were not seen before, all at once."""
        words, counts = [], []
        for piece in pieces:
            # Characters are lowered one by one, so a final sigma stays a plain one.
            lower = normalize("NFC", piece).replace("Σ", "σ").lower()
            found = self.words.findall(lower)
            words += [w.encode("utf-8", "replace") for w in found]
            counts.append(len(found))
        ids, lengths = encode_words(words, self.vocabulary)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids of all texts, and where each text starts (and the last ends)."""
        if len(self.places) > self.limit:
            self.forget()
        known, places, used = len(self.places), self.places, []
        for text in texts:
            pieces = self.pieces(text)
            used.append(np.fromiter(map(places.__getitem__, pieces), np.int64, len(pieces)))
        if len(places) > known:
            self.learn(list(places)[known:])
        ids, ends = [np.empty(0, np.int32)], [0]
        for at in used:
            lengths = self.starts[at + 1] - self.starts[at]
            total = int(lengths.sum())
            shift = np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths)
            ids.append(self.ids[shift + np.arange(total)])
            ends.append(ends[-1] + total)
        return np.concatenate(ids), np.array(ends)


def vocabulary_path(folder: str | None = None) -> str:
    """The lower-case word vocabulary in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and the token ids of the whole text of every row; NULL and empty texts have none."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for i in range(0, len(batch), 250):
                part = batch.slice(i, 250)
                ids, ends = encoder.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the text of its ``ids``: their tokens joined by blanks, as the vocabulary has no decoder."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.value.tokens
        for batch in batches:
            texts = [" ".join(map(tokens.__getitem__, ids or [])) for ids in (x.as_py() for x in batch["ids"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
