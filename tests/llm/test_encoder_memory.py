"""The encoder's transducer keeps little for each of its many steps, and takes those of many words side by side."""

from __future__ import annotations

import random
import tracemalloc

from bootlane.llm.bpe import MergeTransducer


def test_steps_take_little_memory():
    pick = random.Random(5)
    letters = b"abcdefgh"
    # Made-up ranks: all bytes, then every run of two or three of a few letters.
    runs = [bytes((a, b)) for a in letters for b in letters]
    runs += [bytes((a, b, c)) for a in letters for b in letters for c in letters]
    tokens = [bytes((i,)) for i in range(256)] + runs
    transducer = MergeTransducer({t: i for i, t in enumerate(tokens)})
    words = [bytes(pick.choices(letters, k=12)) for _ in range(3000)]
    tracemalloc.start()
    coded = [transducer.encode(w) for w in words]
    del coded[100:]
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert all(b"".join(map(transducer.tokens.get, ids)) == w for ids, w in zip(coded, words))
    assert taken < 700 * len(transducer.states)


def test_words_side_by_side_are_encoded_as_alone():
    pick = random.Random(7)
    # Made-up ranks: all bytes, then runs of a few letters.
    tokens = [bytes((i,)) for i in range(256)] + [b"ab", b"ba", b"abc", b"cab", b"abab", b"bca"]
    transducer = MergeTransducer({t: i for i, t in enumerate(tokens)})
    words = [bytes(pick.choices(b"abc", k=pick.choice((1, 2, 9, 63, 64, 65, 5000)))) for _ in range(300)]
    ids, sizes = transducer.encode_all(words)
    ends = sizes.cumsum().tolist()
    assert [tuple(ids[end - n:end].tolist()) for end, n in zip(ends, sizes.tolist())] == [transducer.encode(w) for w in words]
    assert [x.tolist() for x in transducer.encode_all([])] == [[], []]
