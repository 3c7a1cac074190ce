"""Score texts with a probabilistic suffix tree over words.

The symbols are words and the end of a text.  A state of the tree is a context
of one to three words.  It is kept if the words that follow it differ clearly
from those after its own suffix (a likelihood-ratio test).  Each state's
next-word distribution is smoothed with that of the next shorter state, down to
the root, which knows every word of the training texts and one unknown word.

A sequence belongs to the tree from a fixed count on, so the tree grows with the
texts and no task holds all of it.  Words are 64-bit hashes; those of longer
sequences have as many bits as keep collisions equally rare at every size.  Each
block of documents lists those it has; they are summed in ranges of hashes, and
each block gets back the counts and states of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from taglab.llm.common import as_bytes, lower_words, written

END = b"\n"  # the end of a text; no word has white space
BLOCK_TOKENS = 2_000_000  # larger blocks repeat fewer sequences, smaller ones take less memory
LEAST_COUNT = 4  # of a sequence of two words or more in the tree
CONTEXT = 3  # longest context in words
DIVERGENCE = 12.0  # log-likelihood that a state must gain over its suffix
DISCOUNT = 0.5
SPARE_BITS = 16  # a sequence shares its hash with another one with a chance of at most 1 in 2^16
LEAST_RANGES = 24
_SUMS = ("total", "listed", "entries", "gain", "share")


def planes(values: np.ndarray) -> bytes:
    """Numbers compressed with all their first bytes first, which suits small ones."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def from_planes(data: bytes, kind: type) -> np.ndarray:
    planed = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planed.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts])


def pieces(keys: np.ndarray, order: int, ranges: int) -> Iterator[tuple[int, slice]]:
    """The parts that sorted keys of ``order`` + 1 words fall into: ``ranges`` ranges of hashes for each order."""
    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield order * ranges + int(part[a]), slice(a, b)


def encoded_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Blocks of documents as places in a list of the block's distinct words, which are hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[bytes, int] = {}
        ids, learns, parts, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            lengths = np.array([len(p) for p in parts])
            words = np.fromiter(map(xxh3_64_intdigest, places), np.uint64, len(places))
            row = {"ids": ids, "learn": learns, "ends": np.cumsum(lengths).tolist(), "tokens": planes(np.concatenate(parts)), "words": words.tobytes(), "learned": int(lengths[learns].sum())}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for i, learn, text in zip(batch["doc_id"].to_pylist(), batch["learn"].to_pylist(), as_bytes(batch["text"])):
                words = [*lower_words(text), END]
                for word in words:
                    if word not in places:
                        places[word] = len(places)
                parts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                ids.append(i)
                learns.append(bool(learn))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield block()
                    places, ids, learns, parts, size = {}, [], [], [], 0
        if parts:
            yield block()

    schema = pa.schema({"ids": pa.list_(pa.int64()), "learn": pa.list_(pa.bool_()), "ends": pa.list_(pa.int32()), "tokens": pa.binary(), "words": pa.binary(), "learned": pa.int64()})
    rows = docs.select(F.col("doc_id").cast("long"), learn.alias("learn"), "text")
    blocks = rows.mapInArrow(run, "ids array<long>, learn array<boolean>, ends array<int>, tokens binary, words binary, learned long")
    return written(blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks")


def hash_bits(tokens: int) -> int:
    """Length of the hashes of all sequences of two words or more in texts of so many tokens."""
    return min(64, (CONTEXT * max(tokens, 1)).bit_length() + SPARE_BITS)


def sequence_keys(row: dict, bits: int) -> Iterator[np.ndarray]:
    """Hashes of the last 1, 2, ... CONTEXT + 1 words up to each token of a block; 0 where the text has fewer.

    Those of two words or more keep their first ``bits`` bits.
    """
    words = np.frombuffer(row["words"], np.uint64)[from_planes(row["tokens"], np.int32)]
    rest = np.uint64(64 - bits)
    lengths = np.diff(row["ends"], prepend=0)
    place = np.arange(len(words)) - np.repeat(np.array(row["ends"]) - lengths, lengths)
    key = words
    yield key
    for n in range(1, CONTEXT + 1):
        before = np.concatenate([np.zeros(1, np.uint64), key[:-1]])
        mixed = (before ^ before >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + words
        key = np.where(place >= n, (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0))
        yield key >> rest << rest


def sequence_counts(blocks: DataFrame, ranges: int, bits: int) -> DataFrame:
    """For each block, its words and frequent sequences with their counts in all texts to learn from.

    ``first`` marks one block for each sequence; ``known`` and ``once`` count the
    words of a part that were seen at all and once.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                use = np.repeat(np.array(row["learn"]), np.diff(row["ends"], prepend=0))
                for order, key in enumerate(sequence_keys(row, bits)):
                    keys = np.unique(key[key > 0])
                    own, n = np.unique(key[use & (key > 0)], return_counts=True)
                    counts = np.zeros(len(keys), np.int64)
                    counts[np.searchsorted(keys, own)] = n
                    found = [(part, row["block"], packed(keys[at]), planes(counts[at])) for part, at in pieces(keys, order, ranges)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [pa.int32(), pa.int64(), pa.binary(), pa.binary()])], ["part", "block", "keys", "n"])

    def summed(table: pa.Table) -> pa.Table:
        part, keys = table["part"][0].as_py(), [unpacked(k) for k in table["keys"].to_pylist()]
        distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = np.bincount(at, np.concatenate([from_planes(n, np.int64) for n in table["n"].to_pylist()])).astype(np.int64)
        is_first = np.zeros(len(at), bool)
        is_first[first] = True
        single, rows, start = part < ranges, [], 0
        for block, own in zip(table["block"].to_pylist(), keys):
            here = slice(start, start := start + len(own))
            n = sums[at[here]]
            kept = n >= (1 if single else LEAST_COUNT)
            new = n[is_first[here]] if single else n[:0]
            rows.append((part, block, packed(own[kept]), planes(n[kept]), is_first[here][kept].tobytes(), int((new > 0).sum()), int((new == 1).sum())))
        kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["part", "block", "keys", "n", "first", "known", "once"])

    rows = blocks.mapInArrow(listed, "part int, block long, keys binary, n binary")
    return written(rows.groupBy("part").applyInArrow(summed, "part int, block long, keys binary, n binary, first binary, known long, once long"), "sequence-counts")


def looked_up(row: dict, counted: pa.Table, ranges: int, bits: int, column: str, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: the tokens' keys, their places in the block's counted sequences (-1 if not there), their counts and ``column``."""
    found = sorted(counted.select(["part", "keys", "n", column]).to_pylist(), key=lambda r: r["part"])
    for order, key in enumerate(sequence_keys(row, bits)):
        own = [r for r in found if r["part"] // ranges == order]
        keys = joined([unpacked(r["keys"]) for r in own], np.uint64)
        if not len(keys):
            yield key, np.full(len(key), -1), np.zeros(len(key), np.int64), np.zeros(len(key), kind)
            continue
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        hit = keys[at] == key
        n, more = joined([from_planes(r["n"], np.int64) for r in own], np.int64), joined([np.frombuffer(r[column], kind) for r in own], kind)
        yield key, np.where(hit, at, -1), np.where(hit, n[at], 0), np.where(hit, more[at], kind(0))


def tested(total: np.ndarray, listed: np.ndarray, entries: np.ndarray, gain: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the words after each context diverge from those after its suffix, and the share of its mass that goes to the next shorter state.

    ``listed`` is the count of its ``entries`` frequent followers, ``share`` their
    probability after the suffix and ``gain`` what they add to the log-likelihood.
    """
    rest, rest_share = np.maximum(total - listed, 0), np.maximum(1 - share, 1e-12)
    gain = gain + np.where(rest > 0, rest * np.log(np.maximum(rest, 1e-12) / total / rest_share), 0)
    return gain >= DIVERGENCE, np.clip((rest + DISCOUNT * entries) / total, 1e-9, 1)


def grow_tree(blocks: DataFrame, counts: DataFrame, tokens: int, ranges: int, bits: int) -> DataFrame:
    """The counted sequences of each block with ``backoff``, which is 0 for those that are no states.

    States are the contexts whose next words diverge from those of the next
    shorter context, and all suffixes of such a context.
    """

    def followers(block: pa.Table, counted: pa.Table) -> pa.Table:
        rows, seen = [], []
        for order, (key, at, n, first) in enumerate(looked_up(block.to_pylist()[0], counted, ranges, bits, "first", np.bool_)):
            if order:
                one = np.full(at.max(initial=-1) + 1, -1)
                own = np.flatnonzero(first)
                one[at[own]] = own
                one = one[one >= 0]  # a token for each sequence that this block stands for
                total, before = seen[-1][1][one - 1], seen[-2][1][one - 1] if order > 1 else tokens
                share = seen[-1][1][one] / before
                keys, some, of = np.unique(seen[-1][0][one - 1], return_index=True, return_inverse=True)
                add = lambda x: np.bincount(of, x, len(keys))
                sums = [total[some].astype(np.float64), add(n[one]), add(np.ones(len(one))), add(n[one] * np.log(n[one] / total / share)), add(share)]
                shorter = [s[0][one - 1][some] for s in seen[:-1]]
                for part, here in pieces(keys, order - 1, ranges):
                    rows.append({"part": part, "keys": packed(keys[here]), "shorter": [planes(s[here]) for s in shorter]} | {k: planes(s[here].astype(np.int64)) if k in _SUMS[:3] else s[here].tobytes() for k, s in zip(_SUMS, sums)})
            seen.append((key, n))
        return pa.Table.from_pylist(rows, pa.schema({"part": pa.int32(), "keys": pa.binary(), "shorter": pa.list_(pa.binary())} | {k: pa.binary() for k in _SUMS}))

    def diverging(table: pa.Table) -> pa.Table:
        found = table.to_pylist()
        keys, some, of = np.unique(np.concatenate([unpacked(r["keys"]) for r in found]), return_index=True, return_inverse=True)
        values = [np.concatenate([from_planes(r[k], np.int64) if k in _SUMS[:3] else np.frombuffer(r[k]) for r in found]) for k in _SUMS]
        kept, backoff = tested(values[0][some], *(np.bincount(of, v) for v in values[1:]))
        rows = [{"part": found[0]["part"], "keys": packed(keys), "backoff": backoff.astype(np.float32).tobytes()}]
        order = found[0]["part"] // ranges
        for n, needed in enumerate([*(np.concatenate([from_planes(r["shorter"][k], np.uint64) for r in found])[some] for k in range(order)), keys]):
            needed = np.unique(needed[kept])
            rows += [{"part": part, "keys": packed(needed[here]), "backoff": None} for part, here in pieces(needed, n, ranges)]
        return pa.Table.from_pylist(rows, pa.schema({"part": pa.int32(), "keys": pa.binary(), "backoff": pa.binary()}))

    def marked(counted: pa.Table, contexts: pa.Table) -> pa.Table:
        found = contexts.to_pylist()
        states = np.unique(joined([unpacked(r["keys"]) for r in found if r["backoff"] is None], np.uint64))
        backoff = np.zeros(len(states), np.float32)
        for r in found:
            if r["backoff"] is not None:
                keys = unpacked(r["keys"])
                backoff = np.frombuffer(r["backoff"], np.float32)[np.searchsorted(keys, states)]
        result = []
        for data in counted["keys"].to_pylist():
            own = unpacked(data)
            value = np.zeros(len(own), np.float32)
            if len(states):
                at = np.minimum(np.searchsorted(states, own), len(states) - 1)
                value = np.where(states[at] == own, backoff[at], np.float32(0))
            result.append(value.tobytes())
        return counted.select(["part", "block", "keys", "n"]).append_column("backoff", pa.array(result, pa.binary()))

    sums = blocks.groupBy("block").cogroup(counts.select("block", "part", "keys", "n", "first").groupBy("block"))
    contexts = sums.applyInArrow(followers, "part int, keys binary, shorter array<binary>, " + ", ".join(f"{k} binary" for k in _SUMS))
    contexts = contexts.groupBy("part").applyInArrow(diverging, "part int, keys binary, backoff binary")
    both = counts.select("part", "block", "keys", "n").groupBy("part").cogroup(contexts.groupBy("part"))
    return both.applyInArrow(marked, "part int, block long, keys binary, n binary, backoff binary")


def after_state(p: np.ndarray, n: np.ndarray, total: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Probability of words seen ``n`` times after a state (0 if rarely), given that after the next shorter one; without a state (backoff 0) it stays."""
    return np.where(backoff > 0, np.where(n > 0, n - DISCOUNT, 0) / np.maximum(total, 1) + backoff * p, p)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of all texts (doc_id, text), with a tree learned from the rows where ``learn`` is true.

    Returns doc_id, learned, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (add-one smoothed single words) and
    score.  NULL and empty texts consist of their end.  Both models know one
    unknown word beside those of the training texts.
    """
    blocks = encoded_blocks(docs, learn)
    total, tokens = (x or 0 for x in blocks.agg(F.sum("learned"), F.sum(F.element_at("ends", -1))).first())
    ranges, bits = max(LEAST_RANGES, total // BLOCK_TOKENS), hash_bits(tokens)
    counts = sequence_counts(blocks, ranges, bits)
    known, once = (x or 0 for x in counts.agg(F.sum("known"), F.sum("once")).first())
    tree = grow_tree(blocks, counts, total, ranges, bits)
    # Words seen once tell how often a new one comes; that mass is taken evenly from all known words.
    discount = 0.9 * max(once, 1) / max(known, 1)

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        lengths = np.diff(row["ends"], prepend=0)
        starts = np.array(row["ends"]) - lengths
        for order, (key, _, n, backoff) in enumerate(looked_up(row, counted, ranges, bits, "backoff", np.float32)):
            if order == 0:
                seen, base = n > 0, np.log10((n + 1) / (total + known + 1))
                p = np.where(seen, (n - discount) / max(total, 1), discount * known / total if total else 1.0)
            else:
                p = after_state(p, n, np.roll(last[0], 1), np.where(key > 0, np.roll(last[1], 1), 0))
            last = n, backoff
        sums = [np.add.reduceat(x, starts) for x in (seen.astype(np.int64), base, np.log10(p))]
        return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "learned": row["learn"], "n_tokens": lengths, "n_known": sums[0], "base_score": sums[1], "score": sums[2]})

    scored = blocks.groupBy("block").cogroup(tree.groupBy("block"))
    result = scored.applyInArrow(score, "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return result.withColumn("train_tokens", F.lit(total).cast("long"))
