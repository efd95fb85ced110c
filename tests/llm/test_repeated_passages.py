import random

import numpy as np

from stratus.llm import repeated_passages

from .helpers import ODD_TEXTS, text_table


def expected(texts):
    """What is left, string by string."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        starts = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), starts, bytes(c for c, g in zip(data, gone) if not g)))
    return out


def check(spark, texts):
    rows = repeated_passages.without_repeats(text_table(spark, texts).repartition(3)).collect()
    wanted = expected(texts)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == wanted[r.doc_id], texts[r.doc_id]


def test_passages_of_every_length_and_place(spark):
    random_ = random.Random(2)
    source = "".join(random_.choices("abcdé fgh\n", k=4000))
    texts = list(ODD_TEXTS) * 2
    for _ in range(150):
        at, size = random_.randrange(3800), random_.randrange(30, 200)
        own = ["".join(random_.choices("klmnop ", k=random_.randrange(40))) for _ in range(2)]
        texts.append(own[0] + source[at : at + size] + own[1])
    check(spark, texts)


def test_texts_longer_than_a_piece(spark, monkeypatch):
    random_ = random.Random(4)
    long = "".join(random_.choices("abcdefgh ", k=repeated_passages.PIECE + 5000))
    middle = repeated_passages.PIECE
    check(spark, [long[middle - 100 : middle + 100], long, long[-3000:], long[: 60]])


def test_empty_table(spark):
    assert repeated_passages.without_repeats(text_table(spark, [])).count() == 0


def test_suffixes_are_equal_only_if_all_their_bytes_are():
    # Strings that differ in a single byte, at each place, and copies of some of them.
    base = bytes(range(50))
    strings = [base[:i] + b"\xff" + base[i + 1 :] for i in range(50)] + [base, base, base[:49] + b"\xff"]
    data = np.frombuffer(b"".join(strings), np.uint8)
    tied, group = repeated_passages.repeated_strings(data, np.arange(len(strings)) * 50)
    assert sorted(map(sorted, (tied[group == g].tolist() for g in set(group)))) == [[49, 52], [50, 51]]
