"""Byte-level BPE as a finite-state transducer, and a streaming decoder."""

from __future__ import annotations

import base64
import gc
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bootlane.llm.common import read_bytes

#: Unicode's white space, spelled out because libraries differ on the separators U+001C to U+001F.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the rank files: contractions, words, numbers, other signs, white space.
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Steps of the transducer after which it starts afresh.
STEPS = 400_000
#: Bytes from which a match is encoded on its own.
LONG = 64
#: Bytes after which an encoding looks for a border that no token under way crosses, to emit what it has.
WINDOW = 4096
#: Bytes of text that are encoded together.
PIECE_BYTES = 1_000_000
#: Ids that a decoder gets at a time.
FED = 65_536


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: lines of base64 token, space, rank."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in data.splitlines() if line)}


class Steps(dict):
    """Which state each byte leads to, by the state's number plus the byte; steps are made when first taken."""

    def __init__(self, make: Callable[[int], int]):
        super().__init__()
        self.make = make

    def __missing__(self, key: int) -> int:
        self[key] = after = self.make(key)
        return after


class MergeTransducer:
    """Turns the bytes of one match of the pattern into token ids.

    A sequence of tokens is the BPE encoding of its bytes exactly if every two
    neighbours are the encoding of theirs. So each prefix has one last token,
    and all that later bytes depend on is which tokens could be under way and
    what stands before each. Such a set is a state: a flat tuple with the token
    before each one under way and its bytes so far. It ends with the last token
    read, after which the next may begin. States have the numbers 0, 256, 512 ...
    so that steps take little memory. Both are made when first met. Which tokens
    the ends of prefixes stand for is settled as soon as no token under way began
    before them, at the latest after the longest token's length; then they are
    emitted.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.lengths = {r: len(t) for t, r in ranks.items()}
        self.starts = {(start := t[:n]): start for t in ranks for n in range(1, len(t))}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.steps, self.span = Steps(self.step), max(self.tokens, default=0) + 1
        self.forget()

    def forget(self) -> None:
        """Start afresh with the one state before any byte."""
        self.steps.clear()
        self.under_way: list[tuple] = [(-1, b"")]
        self.states = {self.under_way[0]: 0}
        self.last = array("i", [-1])  # the last token read in each state
        self.fits: dict[int, bool] = {}  # by last * span + token

    def halves(self, data: bytes) -> list[bytes]:
        """The parts of a token just before its last merge; a token that merging never makes has more than two."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of a token while it is merged, each with the rank that ends it.

        Empty for a token that merging never makes.
        """
        known = self.edges.get((token, right))
        if known is None:
            part, known = self.tokens[token], [(self.tokens[token], float("inf"))]
            while len(part) > 1:
                halves = self.halves(part)
                if len(halves) != 2:
                    known = []
                    break
                end, part = self.ranks[part], halves[right]
                known.append((part, end))
            self.edges[token, right] = known
        return known

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can stand after ``last`` (-1: at the start).

        It can unless a merge across the border comes before both parts there
        are merged away from it; of equal ranks the merge further left is first.
        """
        known = self.fits.get(last * self.span + token)
        if known is None:
            after = self.edge(token, False)
            known = bool(after) and (last < 0 or not any(
                (rank := self.ranks.get(a + b)) is not None and rank < a_end and rank <= b_end
                for a, a_end in self.edge(last, True) for b, b_end in after
            ))
            self.fits[last * self.span + token] = known
        return known

    def step(self, key: int) -> int:
        """The number of the state to which a state's number plus a byte leads."""
        alive, token, added = [], -1, bytes((key & 255,))
        starts, rank_of, fits, span = self.starts.get, self.ranks.get, self.fits.get, self.span
        parts = iter(self.under_way[key >> 8])
        for last, part in zip(parts, parts):
            part += added
            if (start := starts(part)) is not None:
                alive += last, start  # the one copy of these bytes that all states share
            if token < 0 and (t := rank_of(part)) is not None:
                if (fit := fits(last * span + t)) is None:
                    fit = self.follows(last, t)
                if fit:
                    token = t
        after = (*alive, token, b"")
        if (state := self.states.get(after)) is None:
            state = self.states[after] = len(self.under_way) << 8
            self.under_way.append(after)
            self.last.append(token)
        return state

    def encode(self, data: bytes) -> tuple[int, ...]:
        if (whole := self.ranks.get(data)) is not None:
            return (whole,)
        if len(self.steps) > STEPS:
            self.forget()
        state, steps = 0, self.steps
        if len(data) <= WINDOW:
            return self.path([state := steps[state + byte] for byte in data])
        out: list[int] = []
        met: list[int] = []
        for start in range(0, len(data), WINDOW):
            met += [state := steps[state + byte] for byte in data[start:start + WINDOW]]
            if len(self.under_way[state >> 8]) == 2:
                out += self.path(met)
                met.clear()
        return (*out, *self.path(met))

    def path(self, met: list[int]) -> tuple[int, ...]:
        """The tokens up to the last of the states ``met``, one for each byte."""
        at, back, length, last = len(met), [], self.lengths, self.last
        while at > 0:
            back.append(token := last[met[at - 1] >> 8])
            at -= length[token]
        return tuple(back[::-1])

    def encode_all(self, matches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many matches, none empty, one after another, and how many each has.

        The matches take their steps side by side: all first bytes, then all second ones, and so on.
        """
        if len(self.steps) > STEPS:
            self.forget()
        sizes = np.fromiter(map(len, matches), np.int64, len(matches))
        data, starts = np.frombuffer(b"".join(matches), np.uint8), np.cumsum(sizes) - sizes
        length = np.fromiter(map(self.lengths.get, range(self.span), repeat(0)), np.int64, self.span)
        ids = np.full(len(data), -1, np.int32)  # each at its token's last byte
        ids[starts + sizes - 1] = whole = np.fromiter(map(self.ranks.get, matches, repeat(-1)), np.int32, len(matches))
        for i in np.flatnonzero((whole < 0) & (sizes > LONG)).tolist():
            own = np.array(self.encode(matches[i]))
            ids[starts[i] + np.cumsum(length[own]) - 1] = own
        rest = np.flatnonzero((whole < 0) & (sizes <= LONG))
        rest = rest[np.argsort(-sizes[rest], kind="stable")]
        first, state, met = starts[rest], np.zeros(len(rest), np.int64), np.zeros(len(data), np.int32)
        for i in range(sizes[rest].max(initial=0)):
            at = first[:np.searchsorted(-sizes[rest], -i)] + i
            keys, which = np.unique(state[:len(at)] + data[at], return_inverse=True)
            state = np.fromiter(map(self.steps.__getitem__, keys.tolist()), np.int64, len(keys))[which]
            met[at] = state >> 8
        last, at = np.array(self.last)[met], first + sizes[rest] - 1
        while len(at):
            ids[at] = last[at]
            at = at - length[last[at]]
            first, at = first[at >= first], at[at >= first]
        found = ids >= 0
        return ids[found], np.add.reduceat(found, starts, dtype=np.int64) if len(starts) else sizes


def taken(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` in the order that ``which`` names them, joined, and their sizes; run i has ``sizes[i]`` values."""
    own = sizes[which]
    shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(own) - own)
    return values[np.repeat(shift, own) + np.arange(own.sum())], own


class Encoder:
    """Encodes whole texts. It splits each distinct word once, and encodes each distinct match once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer, self.split = MergeTransducer(ranks), regex.compile(PATTERN).findall
        self.space = re.compile(rf"[{SPACE}]").match

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's end."""
        words = pc.split_pattern(texts, " ")
        coded, offsets = words.flatten().dictionary_encode(), words.offsets.to_numpy()
        distinct, starts = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), offsets[:-1]
        split, which = self.split, coded.indices.to_numpy().astype(np.int64)
        found = [[" " + word] if word.isalpha() else split(" " + word) for word in distinct]
        # A space starts a match unless white space or the end follows; texts with such a space are split as a whole.
        odd = np.array([not word or self.space(word) is not None for word in distinct], bool)[which]
        odd[starts] = False
        whole = np.logical_or.reduceat(odd, starts)
        # Texts start without a space, so their first words have entries of their own.
        firsts = [split(texts[i].as_py() if all_of_it else distinct[which[at]]) for i, (all_of_it, at) in enumerate(zip(whole.tolist(), starts.tolist()))]
        which[np.repeat(whole, np.diff(offsets))] = len(found)
        which[starts] = len(found) + 1 + np.arange(len(texts))
        found += [[], *firsts]
        matches = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        ids, sizes = self.transducer.encode_all(matches.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        matches, counts = taken(matches.indices.to_numpy(), np.fromiter(map(len, found), np.int64, len(found)), which)
        ids, sizes = taken(ids, sizes, matches)
        return ids, np.r_[0, np.cumsum(sizes)][np.add.reduceat(counts, starts).cumsum()]


class StreamingDecoder:
    """Decodes ids as they come, holding back the bytes of an unfinished character.

    The state is what the last bytes still wait for: after a lead byte one to
    three continuation bytes, else none.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes_of, self.rest = tokens.__getitem__, b""

    def feed(self, ids: Iterable[int]) -> str:
        data = self.rest + b"".join(map(self.bytes_of, ids))
        end = len(data)
        for back in range(1, min(3, end) + 1):
            byte = data[end - back]
            if byte >= 0xC0:
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    end -= back
                break
            if byte < 0x80:
                break
        self.rest = data[end:]
        return data[:end].decode("utf-8", "replace")

    def finish(self) -> str:
        """What remains at the end of the ids; an unfinished character becomes U+FFFD."""
        rest, self.rest = self.rest, b""
        return rest.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> Encoder:
    """One encoder for each worker process and rank file; its caches outlive the tasks."""
    return Encoder(read_ranks(data))


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in stretches of a bounded size; a longer text is alone."""
    first, held = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + size > PIECE_BYTES:
            yield texts[first:i]
            first, held = i, 0
        held += size
    if len(texts):
        yield texts[first:]


@contextmanager
def collection_paused() -> Iterator[None]:
    """No garbage collection for a while, which would walk through all states again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def round_trip(spark: SparkSession, path: str):
    """A column function for a rank file: the ``ids`` of a whole text, and the text ``decoded`` from them.

    The file, of a vocabulary's size, goes to the executors as a broadcast. A
    null text counts as an empty one. Texts of any length take memory in
    proportion to themselves, and the states kept are bounded.
    """
    file = spark.sparkContext.broadcast(read_bytes(spark, path))

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def coded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(file.value)
        with collection_paused():
            for batch in texts:
                for piece in pieces(batch):
                    ids, ends = encoder.encode_all(pc.fill_null(piece, ""))
                    decoded = []
                    for own in np.split(ids, ends[:-1]):
                        decoder = StreamingDecoder(encoder.transducer.tokens)
                        parts = [decoder.feed(own[i:i + FED].tolist()) for i in range(0, len(own), FED)]
                        decoded.append("".join([*parts, decoder.finish()]))
                    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))
                    yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])
                pa.default_memory_pool().release_unused()  # workers outlive their tasks

    return coded


def ids_digest(ids: Column) -> Column:
    """SHA-256 (lowercase hex) of decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
