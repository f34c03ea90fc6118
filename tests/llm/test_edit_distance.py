from random import Random

import pyarrow as pa

from ledgerlake.llm.edit_distance import within_edits


def edits(left, right):
    row = list(range(len(right) + 1))
    for i, x in enumerate(left, 1):
        new = [i]
        for j, y in enumerate(right, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(rng, text, n):
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é"]) + text[at + rng.randint(0, 1):]
    return text


def test_verdicts_match_a_plain_computation():
    rng = Random(1)
    left = ["".join(rng.choices("abcé𝔘", k=n)) for n in [*range(40)] * 6 + [90] * 30 + [200] * 6]
    right = [changed(rng, x, rng.randint(0, len(x) // 7 + 1)) for x in left]
    want = [10 * edits(a, b) <= max(len(a), len(b)) for a, b in zip(left, right)]
    assert 50 < sum(want) < len(want) - 50
    assert within_edits(pa.array(left), pa.array(right), 10).tolist() == want
    assert within_edits(pa.array([], pa.string()), pa.array([], pa.string()), 10).tolist() == []

