"""Near-duplicate groups and repeated strings against brute force over small invented texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from quayside.llm import components, near_duplicates
from quayside.llm.near_duplicates import similar_groups
from quayside.llm.repeats import SPAN, repeated_bytes_cut

SCHEMA = "doc_id long, text string, n long, bits string, root string, work string"


def frame(spark, texts: dict[int, str | None]):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in texts.items()], SCHEMA)


def invented(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words)]


def shingles(text: str | None, size: int) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    if len(words) < size:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def brute_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    home = {i: i for i in texts}

    def find(i):
        while home[i] != i:
            i = home[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                home[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("size,percent,block", [(4, 85, 128), (5, 80, 128), (4, 85, 7)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(size)
    base, line = invented(rng, 150), " ".join(invented(rng, 40))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "One", 4: "one", 5: "ONE two", 6: "É é", 7: "é é"}
    for i in range(10, 130):  # a large group around the threshold
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    for i in range(130, 190):  # unlike texts with a long passage in common
        texts[i] = " ".join(invented(rng, rng.choice([5, 30, 200]))) + " " + line
    for i in range(190, 230):  # few words, where one word decides
        texts[i] = " ".join(["a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k", "l"][:rng.randint(5, 12)])
    texts[400] = texts[10]
    rows = similar_groups(frame(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts, size, percent)
    assert len(rows) == len(texts)


def test_no_documents_give_no_groups(spark):
    assert similar_groups(frame(spark, {0: ""}).where("doc_id < 0")).count() == 0


def brute_cut(texts: dict[int, str | None]) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for b in data.values():
        for at in range(len(b) - SPAN + 1):
            seen[b[at:at + SPAN]] = seen.get(b[at:at + SPAN], 0) + 1
    out = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for at in range(len(b) - SPAN + 1):
            if seen[b[at:at + SPAN]] > 1:
                gone[at:at + SPAN] = b"\x01" * SPAN
        runs = sum(1 for at, x in enumerate(gone) if x and (at == 0 or not gone[at - 1]))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_cut_bytes_equal_brute_force(spark):
    rng = random.Random(3)
    passage = " ".join(invented(rng, 80))
    texts: dict[int, str | None] = {0: None, 1: "", 2: "é" * 300, 3: "short", 4: passage[:199], 5: passage[:200], 6: "ab" * 400}
    for i in range(10, 50):
        a, b = sorted(rng.sample(range(len(passage)), 2))
        texts[i] = " ".join(invented(rng, rng.randint(0, 60))) + passage[a:b] + " ".join(invented(rng, rng.randint(0, 60)))
    long = " ".join(invented(rng, 300))
    for i in range(50, 70):  # copies with one letter changed
        at = rng.randrange(len(long))
        texts[i] = long[:at] + "#" + long[at + 1:]
    texts[80] = texts[81] = long
    rows = repeated_bytes_cut(frame(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == brute_cut(texts)


def test_a_text_longer_than_a_segment_is_searched_whole(spark, monkeypatch):
    import numpy as np

    from quayside.llm import repeats

    rng = random.Random(4)
    data = np.frombuffer(" ".join(invented(rng, 2000)).encode(), np.uint8)
    starts = np.array([0, len(data)])
    monkeypatch.setattr(repeats, "SEGMENT", 1000)
    covered = set()
    for _, edges, offset in repeats._segments(starts):
        _, _, _, at, near, far = repeats.anchors(data[edges[0]:edges[-1]], edges - edges[0])
        for place, low, high in zip(at + offset, near, far):
            covered |= set(range(place - high, place - low + 1))
    assert covered == set(range(len(data) - SPAN + 1))


@pytest.mark.parametrize("at_once", [0, 40, 10_000])
def test_components_are_the_same_in_one_task_and_in_rounds(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS_PER_TASK", at_once)
    rng = random.Random(5)
    links = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)] + [(200, 200), (100, 101)]
    root = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(root) and {r.node: r.root for r in got} == root
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
