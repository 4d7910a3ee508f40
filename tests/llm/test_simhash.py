import itertools
import random

import pytest
import xxhash
from odd_rows import ODD_ROWS

from courtline.llm import simhash


def plain_fingerprint(text, shingle_words=4):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                label[a], changed = label[b], True
    return label


def test_groups_match_comparing_all_pairs(make_documents):
    random.seed(5)
    words = [f"w{i}" for i in range(50)]
    rows = list(ODD_ROWS)
    for base in range(10):
        text = [random.choice(words) for _ in range(300)]
        for copy in range(6):
            rows.append((100 + 10 * base + copy, " ".join(text)))
            text[random.randrange(300)] = "changed"
    got = simhash.near_duplicate_groups(make_documents(rows)).collect()
    prints = {i: plain_fingerprint(text or "") for i, text in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    expected = components(prints, 4)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(rows) - 12  # the edited copies do link


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_range_join_finds_every_pair(spark, max_bits):
    random.seed(max_bits)
    prints = {random.getrandbits(64) - (1 << 63) for _ in range(40)} | {0, -1}
    for fp in list(prints):
        for bits in range(8):
            mask = sum(1 << b for b in random.sample(range(64), bits))
            prints.add((fp & (1 << 64) - 1 ^ mask) - (1 << 64) * ((fp & (1 << 64) - 1 ^ mask) >> 63))
    got = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), max_bits).collect()
    expected = {(a, b) for a, b in itertools.combinations(sorted(prints), 2)
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_empty_table_gives_no_groups(make_documents):
    assert simhash.near_duplicate_groups(make_documents([])).count() == 0
