"""Corpus operators against plain Python, over small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quillstone.llm import (
    backoff_model,
    chat_format,
    decontamination,
    exact_duplicates,
    language_id,
    near_duplicates,
    packing,
    token_files,
    toxicity,
    web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score long, start long, row long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
VOCABULARY = {"en": "the of and river stone house green walk morning light winter paper".split(),
              "de": "der und das Fluß Stein Häuser grün gehen Morgen Licht Papier über".split()}


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_rows():
    """Made-up texts with near and exact copies, odd white space, nulls and a long text."""
    rng = random.Random(3)
    rows = []
    for k in range(60):
        lang = "de" if k % 3 == 0 else "en"
        words = [rng.choice(VOCABULARY[lang]) + rng.choice(["", "", ",", "er", str(k)]) for _ in range(rng.randint(8, 90))]
        rows.append((k, " ".join(words), lang, "large" if k % 2 else f"s{k % 5}"))
    rows += [(100 + k, rows[k][1].replace(" ", rng.choice(["  ", "\n", " \t"])), "en", "large") for k in range(8)]
    rows += [(200 + k, rows[k + 20][1] + " added", "en", None) for k in range(8)]
    rows += [(300, None, None, None), (301, "", "en", "s1"), (302, " \n ", "en", "s1"), (303, "?! 12", "en", "s1"),
             (304, "word", "en", "s1"), (305, "long text " * 20_000, "en", "s1"), (306, "a\n\n b  c\r\n'tis it's <|endoftext|>", None, "s1")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns are named like results, which they must not disturb.
    rows = [(*r, "x", 1, 2, 3) for r in made_up_rows()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(rows, name="doc_id"):
    found = {r[name]: r for r in rows}
    assert len(found) == len(rows)
    return found


def expected_ids(text, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for k, text, *_ in made_up_rows():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), k))
    rows = by_id(exact_duplicates.exact_duplicates(docs).collect())
    assert len(rows) == len(made_up_rows())
    for text, members in groups.items():
        for _, k in members:
            keep = min(members)[1]
            assert tuple(rows[k]) == (k, keep, len(members), k == keep, hashlib.sha256(text.encode()).hexdigest())


def test_exact_duplicates_compare_every_block(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BLOCK", 4)
    monkeypatch.setattr(exact_duplicates, "HEAD", 2)
    texts = ["abcdefghijklmnop", "abcdefghijklmnoq", "abcdefghijklmnop", "abcdXfghijklmnop", "ab", None, ""]
    rows = exact_duplicates.exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.keep_id for r in rows.collect()} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    sets = {}
    for k, text, *_ in made_up_rows():
        words = WORD.findall(ascii_lower(text or ""))
        runs = set(zip(*(words[i:] for i in range(size))))
        sets[k] = runs or ({tuple(words)} if words else set())
    component = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if c == high else c for k, c in component.items()}
    rows = by_id(near_duplicates.near_duplicates(docs, size).collect())
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in rows.items()} == {
        k: (len(sets[k]), c, c == k) for k, c in component.items()}


def test_every_coordinate_of_a_sketch_fills():
    shingles = np.array([5, 7, 9], np.uint64)
    sketch = near_duplicates.sketches(shingles, np.array([0, 1, 1, 3]))
    assert (sketch[[0, 2]] > 0).all() and (sketch[1] == 0).all()


def test_token_files_round_trip_and_short_access(spark, docs):
    folder = token_files.write_token_files(docs, TOKENIZER, end_id=2)
    rows = by_id(token_files.read_token_files(spark, folder).collect())
    start = 0
    for k, text, *_ in sorted(made_up_rows(), key=lambda r: r[0]):
        ids = expected_ids(text, 2)
        assert (rows[k].start, rows[k].n_tokens, bytes(rows[k].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    name = spark.read.parquet(f"{folder}/shards").first().file
    shard = token_files.TokenShard(folder, name, token_files.read_dictionary(spark, folder))
    last = len(shard.index) - 1
    assert shard[last].tobytes() == bytes(rows[shard.index.column("doc_id")[last].as_py()].ids)
    with pytest.raises(ValueError):
        token_files.TokenShard(folder, name, b"another dictionary")


@pytest.mark.parametrize("weights", [None, {"large": 1.0, "s0": 3.0}])
def test_packing_keeps_every_token_once(docs, weights):
    rows = packing.pack(docs, TOKENIZER, end_id=1, sequence=128, grain=16, weights=weights).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text, *_ in made_up_rows():
        own = sorted(pieces[k], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == expected_ids(text, 1).tobytes()
        assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
    for number, places in sequences.items():
        places.sort()
        assert [p for p, _ in places] == list(np.cumsum([0, *(n for _, n in places)])[:-1])
        assert sum(n for _, n in places) == 128 or number == max(sequences)


def test_windows_hold_the_target_mixture():
    totals = [60_000, 30_000, 10_000]
    layout = packing.Layout(packing.mixture_phases(totals, None), grain=64, stretch=1 << 14)
    share = np.zeros((49, 3))
    for source, total in enumerate(totals):
        for place, _, size in layout.pieces(source, 0, total, 2048):
            share[place // 2048, source] += size
    assert np.abs(share[:48] / 2048 - [0.6, 0.3, 0.1]).max() < 2.5 * 64 / 2048


def test_languages(docs):
    rows = by_id(language_id.identify(docs.select("doc_id", "text"), language_id.language_vectors(docs)).collect())
    right = [rows[k].lang_pred == lang for k, _, lang, _ in made_up_rows()[:60]]
    assert np.mean(right) > 0.95
    assert {rows[k].lang_pred for k in (300, 301, 302, 303)} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_short_texts_have_a_language_and_others_are_told_apart(spark, docs):
    languages = language_id.language_vectors(docs)
    usual = language_id.usual_matches(docs, languages)
    rng = random.Random(8)
    odd_words = " ".join("".join(rng.choices("zqxkjwvpy", k=6)) for _ in range(500))
    texts = ["a", "I", "я", "我", "A.", " .b", "the green stone house", odd_words]
    rows = language_id.identify(spark.createDataFrame(list(enumerate(texts)), "score long, text string"), languages)
    assert rows.columns == ["text", "lang_pred", "score", "match", "evidence"]
    found = rows.withColumn("unlike", language_id.unlike_known_languages(usual)).collect()
    assert all(r.lang_pred in languages for r in found)
    assert [r.text for r in found if r.unlike] == texts[-1:]


def test_many_different_runs_are_added_up_in_groups(monkeypatch):
    texts = pa.array(["".join(map(chr, range(0x4E00, 0x5800))), "abc", None, "", "ab " * 50])
    letters = language_id.Letters()
    runs, owner = letters.runs(texts)
    whole = letters.sums(runs, owner, 5)
    monkeypatch.setattr(language_id, "GROUP", 100)
    assert np.allclose(letters.sums(runs, owner, 5), whole) and not whole[2:4].any()


def test_benchmark_passages(spark, docs):
    texts = {k: text for k, text, *_ in made_up_rows()}
    passage = " ".join(texts[7].split()[2:40])
    items = [(1, passage), (2, "nothing like this stands in any of the texts above"), (3, None), (4, "")]
    holder = spark.createDataFrame([(900, texts[9] + "\n" + passage.upper() + " " + texts[10])], "doc_id long, text string")
    rows = decontamination.find_items(docs.select("doc_id", "text").union(holder), spark.createDataFrame(
        items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(7, 1), (900, 1)} | ({(107, 1)} if 107 in texts else set())
    assert all(r.similarity == 1 for r in rows if r.doc_id == 7)


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; "blarg" stands for an insult.
    rng = random.Random(1)
    rows = []
    for k in range(900):
        words = [rng.choice(VOCABULARY["en"]) + str(rng.randint(0, 9)) for _ in range(rng.randint(5, 60))]
        if k % 4 == 0:
            words[rng.randrange(len(words))] = "blarg"
        rows.append((k, " ".join(words), "en", int(k % 4 == 0)))
    frame = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", None, None)],
                                  "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text", "lang"), frame.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    scores = by_id(toxicity.score_documents(frame, model).collect())
    held = [(scores[k].score >= 0.7) == bool(toxic) for k, _, _, toxic in rows if k % 3 == 1]
    assert np.mean(held) > 0.95 and all(0 <= r.score <= 1 for r in scores.values())
    assert set(model.thresholds) == {"en"}


def test_words_that_only_begin_alike_differ(spark):
    # Made-up texts: "pathetic" marks toxic ones, "pathway", "path" and "sympathetic" clean ones.
    rng = random.Random(12)
    rows = []
    for k in range(600):
        words = [rng.choice(VOCABULARY["en"]) for _ in range(15)]
        words[rng.randrange(15)] = "pathetic" if k % 3 == 0 else rng.choice(["pathway", "path", "sympathetic"])
        rows.append((k, " ".join(words), "en", int(k % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(frame, frame.select("doc_id", "toxic"))
    asked = ["a pathetic house", "Pathetic", "the path of stone", "pathway", "patio paths", "石の家は白い", "語" * 5000]
    scores = model.scores(toxicity.hashed_words(pa.array(asked)))
    assert (scores[:2] >= 0.7).all() and (scores[2:] < 0.7).all()
    known = toxicity.labelled_texts(frame, frame.select("doc_id", "toxic")).collect()
    assert Counter((r.text, r.toxic) for r in known) == Counter((text, bool(toxic)) for _, text, _, toxic in rows)


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    # Made-up texts, each a word of its own.
    frame = spark.range(9000).selectExpr("id AS doc_id", "concat('word', id) AS text", "'en' AS lang", "int(id % 9 = 0) AS toxic")
    read = Counter()

    def noted(texts, state, times, parts):
        for slice_, number in texts.groupBy("slice").count().collect():
            read[slice_] += number * (times[slice_] > 0)
        return state

    monkeypatch.setattr(toxicity, "train_in_parts", noted)
    toxicity.fit(frame, frame.select("doc_id", "toxic"), shown=1)
    assert len(read) == toxicity.SLICES and sum(read.values()) >= 9000 and all(read.values())


def test_toxicity_learned_in_parts(spark, monkeypatch):
    # Made-up texts; "blarg" stands for an insult.
    monkeypatch.setattr(toxicity, "PART_TEXTS", 200)
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(VOCABULARY["en"], k=20) + ["blarg"] * (k % 4 == 0)), "en", int(k % 4 == 0))
            for k in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(frame, frame.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    scores = by_id(toxicity.score_documents(frame, model).collect())
    assert np.mean([(scores[k].score >= 0.7) == bool(toxic) for k, _, _, toxic in rows if k % 3 == 1]) > 0.95


def plain_backoff_model(texts):
    """A function giving the probability of a word after another, and all words that were seen."""
    tokens = [[None, *WORD.findall(ascii_lower(t)), None] for t in texts]
    words = Counter(w for t in tokens for w in t[1:])
    total = sum(words.values())

    def kept(counts):
        having = Counter(counts.values())
        rest = 6 * having[6] / max(having[1], 1)

        def share(n):
            if n > 5:
                return 1
            value = ((n + 1) * having[n + 1] / (n * having[n]) - rest) / (1 - rest) if rest < 1 else 1
            return value if 0 < value < 1 else 1 - 0.5 / n
        return {k: share(n) * n for k, n in counts.items()}

    own = {w: n / total for w, n in kept(words).items()}
    unknown = 1 - sum(own.values())
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
    counts, contexts, followers = kept(pairs), Counter(), defaultdict(list)
    for (a, b), n in pairs.items():
        contexts[a] += n
        followers[a].append(b)

    def probability(context, word):
        if context not in followers:
            return own.get(word, unknown)
        seen = sum(counts[context, w] for w in followers[context])
        size = contexts[context] if seen < contexts[context] else contexts[context] + 1
        if (context, word) in counts:
            return counts[context, word] / size
        return (1 - seen / size) / (1 - sum(own[w] for w in followers[context])) * own.get(word, unknown)
    return probability, list(words)


@pytest.mark.parametrize("block", [16 << 20, 2000])
def test_backoff_model_equals_a_plain_one(docs, monkeypatch, block):
    monkeypatch.setattr(backoff_model, "COUNTED_BYTES", block)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    learned = docs.where("doc_id % 4 > 0 AND doc_id <> 305")
    probability, words = plain_backoff_model([t for k, t in texts.items() if k % 4 and k != 305])
    for context in [None, "of", words[-1], "never seen"]:
        assert sum(probability(context, w) for w in [*words, "unknown"]) == pytest.approx(1)
    rows = by_id(scored(docs, learned).collect())
    held_out = F.col("doc_id") % 4 == 0
    blocks = backoff_model.numbered(docs, ~held_out & (F.col("doc_id") != 305))
    again = by_id(backoff_model.score(blocks, backoff_model.fit(blocks)).collect())
    assert {k: r.score for k, r in again.items()} == pytest.approx({k: r.score for k, r in rows.items()})
    assert rows.keys() == texts.keys()
    for k, text in texts.items():
        if k != 305:
            tokens = [None, *WORD.findall(ascii_lower(text)), None]
            assert rows[k].n_tokens == len(tokens) - 1
            assert rows[k].n_known == sum(w in set(words) for w in tokens[1:])
            assert rows[k].score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(tokens, tokens[1:])))
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def scored(docs, learned):
    """Scores of ``docs`` under a model of other rows."""
    model = backoff_model.fit(backoff_model.numbered(learned, F.lit(True)))
    return backoff_model.score(backoff_model.numbered(docs, F.lit(False)), model)


def test_rare_words_have_pairs_of_their_own(spark):
    # Made-up texts: "stone" always follows "rare", in a corpus of over 2 ** 21 tokens.
    texts = ["common " * 300_000] * 8 + ["rare stone", "house"] + [f"other{k} thing{k}" for k in range(50)]
    learned = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "rare stone"), (2, "rare house")], "doc_id long, text string")
    rows = by_id(scored(asked, learned).collect())
    assert rows[1].score > rows[2].score + 2


def test_backoff_model_without_texts(docs):
    assert scored(docs.limit(0), docs.limit(0)).count() == 0
    rows = by_id(scored(docs, docs.limit(0)).collect())
    assert all(r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in rows.values())


def test_archive_round_trip(spark):
    # Made-up pages; one URL is captured often, one payload repeats.
    page = "<p>Grüße</p>" * 20
    pages = [(k, f"http://www.example.com/{k % 7}?q=a b#top", page if k % 3 else f"{page}{k}") for k in range(60)]
    pages += [(70, None, None), (71, "", ""), (72, "http://[broken", "short"), (73, "https://a.org", "short")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = by_id(web_archive.read_archive(frame, web_archive.write_archive(frame)).collect(), "page_id")
    assert len(rows) == len(pages)
    for k, _, html in pages:
        payload = (html or "").encode()
        revisit = html == page and k != 1
        assert (rows[k].payload_bytes, rows[k].payload_digest, rows[k].record_type, rows[k].refers_to) == (
            len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None)
        assert revisit or bytes(rows[k].payload) == payload


def test_captures_of_one_key_come_in_bounded_batches():
    endless = itertools.repeat(["file", 0, 1])
    assert next(web_archive.capture_batches(endless)).num_rows == web_archive.CAPTURES


def test_pipeline_removes_rows_not_ids(spark, tmp_path):
    # Made-up texts under repeated and missing ids.
    one, two, three, passage = (" ".join(f"{w}{k}" for k in range(40)) for w in ("stone", "river", "paper", "bench"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, one), (None, three), (5, passage), (5, "clean words"),
            (None, passage), (None, "other words")]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, docs):
        return Counter((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect())

    expected = Counter([(1, one), (2, two), (3, three), (5, passage), (5, "clean words"), (None, "other words")])
    assert left(corpus_pipeline.drop_exact_duplicates, docs) == expected
    assert left(corpus_pipeline.drop_near_duplicates, docs) == expected
    assert left(corpus_pipeline.drop_benchmark_passages, docs) == Counter(r for r in rows if r[1] != passage)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert token_files.read_token_files(spark, token_files.write_token_files(docs, TOKENIZER, 2)).isEmpty()
    for frame in (exact_duplicates.exact_duplicates(docs), near_duplicates.near_duplicates(docs),
                  packing.pack(docs, TOKENIZER, 1), language_id.identify(docs, language_id.language_vectors(docs)),
                  decontamination.find_items(docs, items), toxicity.score_documents(docs, model),
                  scored(docs, docs),
                  web_archive.read_archive(pages, web_archive.write_archive(pages)),
                  chat_format.format_conversations(turns, TOKENIZER).turns):
        assert frame.isEmpty()
