"""Best-fit packing: every token once, whole documents, little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quillstone.llm.best_fit import OpenBins, pack_best_fit

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, piece int, open boolean, sequence_id long"


def packed(docs, sequence, open_bins):
    rows = pack_best_fit(docs, TOKENIZER, end_id=0, sequence=sequence, open_bins=open_bins).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == list(np.cumsum([0, *(n for _, n in places)])[:-1])
        assert sum(n for _, n in places) <= sequence
    return rows, len(sequences)


def test_every_document_is_packed_whole(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["stone", "river", "green", "Häuser", "語"]) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    texts += [None, "", "long text " * 3000, "an end <|endoftext|> inside", texts[3]]
    docs = spark.createDataFrame([(k, t, 1, True, 2) for k, t in enumerate(texts)], SCHEMA).repartition(5)
    rows, count = packed(docs, 128, 16)
    tokenizer, pieces, total = Tokenizer.from_file(TOKENIZER), defaultdict(list), 0
    for r in rows:
        pieces[r.doc_id].append(r)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[k], key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert [r.length for r in own] == [len(ids) % 128 or 128, *[128] * (len(own) - 1)]
        assert [(r.piece, r.start) for r in own] == [(i, sum(r.length for r in own[:i])) for i in range(len(own))]
        total += len(ids)
    assert count <= 1.1 * total / 128 + 1
    assert packed(docs.limit(0), 128, 16) == ([], 0)


def test_an_item_goes_where_it_leaves_least_space():
    bins = OpenBins(size=10, limit=2)
    assert list(bins.add("a", 6)) == [] and list(bins.add("b", 7)) == []
    assert list(bins.add("c", 3)) == [["b", "c"]]
    assert list(bins.add("d", 8)) == []
    # Nothing has room for nine, so the fullest one closes.
    assert list(bins.add("e", 9)) == [["d"]]
    assert list(bins.rest()) == [["e"], ["a"]] and bins.count == 0


def test_few_open_bins_come_close_to_the_bound():
    rng = random.Random(4)
    sizes = [min(2048, int(rng.lognormvariate(5.5, 1))) or 1 for _ in range(30_000)]
    bins = OpenBins(2048, 256)
    closed = sum(len(list(bins.add(k, size))) for k, size in enumerate(sizes))
    assert closed + len(list(bins.rest())) < 1.005 * sum(sizes) / 2048 + 1
