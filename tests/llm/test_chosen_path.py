import random
import re

from stratus.llm import chosen_path

from .helpers import text_table

LOWER = str.maketrans(chosen_path.UPPER, chosen_path.LOWER)


def expected(texts, size):
    """Components from comparing every pair."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(texts)))
    for b, two in enumerate(sets):
        for a in range(b):
            if two and sets[a] and 100 * len(sets[a] & two) >= 80 * len(sets[a] | two) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def edited(words, changes, random_):
    words = list(words)
    for at in random_.sample(range(len(words)), changes):
        words[at] = f"new{random_.random()}"
    return " ".join(words)


def test_groups_equal_comparing_every_pair(spark):
    # Made-up texts: groups of near copies around the threshold, exact copies, odd rows.
    random_ = random.Random(5)
    texts = [None, "", "one", "ONE", "two", " \n", "one two", "One  two"]
    for group in range(25):
        base = [f"w{random_.randrange(3000)}" for _ in range(150)]
        texts += [edited(base, random_.randrange(0, 12), random_) for _ in range(8)] + [" ".join(base)] * 2
    random_.shuffle(texts)
    sizes, groups = expected(texts, 2)
    rows = chosen_path.near_duplicates(text_table(spark, texts), words=2).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_shingles, row.component_id) == (sizes[row.doc_id], groups[row.doc_id]), texts[row.doc_id]
        assert row.kept == (row.component_id == row.doc_id)


def test_comparing_by_rare_shingles_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "NODE_WORK", 20)
    random_ = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    texts = [edited(base, random_.randrange(5, 25), random_) for _ in range(40)]
    _, groups = expected(texts, 2)
    rows = chosen_path.near_duplicates(text_table(spark, texts), words=2).collect()
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == groups


def test_separate_pairs_on_a_common_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "NODE_WORK", 0)
    # Made-up texts: both of a pair share 160 of 200 words, texts of different pairs 148 of 212.
    template = [f"t{i}" for i in range(148)]
    texts = [
        " ".join(template + [f"p{pair}-{i}" for i in range(12)] + [f"o{pair}-{one}-{i}" for i in range(20)])
        for pair in range(150) for one in range(2)
    ]
    rows = chosen_path.near_duplicates(text_table(spark, texts), words=1).collect()
    assert [r.doc_id for r in rows if r.component_id != r.doc_id // 2 * 2] == []


def test_empty_table(spark):
    assert chosen_path.near_duplicates(text_table(spark, [])).count() == 0


def test_a_large_group_of_distant_copies_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "NODE_WORK", 0)
    # Made-up texts: copies of one text with changes of their own, of which only some are close enough.
    random_ = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    texts = [edited(base[: 150 - i % 20], random_.randrange(3, 12), random_) for i in range(250)]
    _, groups = expected(texts, 2)
    rows = chosen_path.near_duplicates(text_table(spark, texts), words=2).collect()
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == groups
    assert 10 < len(set(groups)) < 250
