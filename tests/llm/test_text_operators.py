"""Text operators against brute-force versions on small rows built here.

All texts, including those that look like credentials or insults, are made up
for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatekit.llm import (decontaminate, jaccard, katz, line_dedup, packing, quality_rules,
                           records, secrets, suffix_dedup, toxicity)
from estatekit.llm.text import LOWER, slices, words
from estatekit.llm.tokenizer import Encoder, default_tokenizer
from estatekit.llm.work import shared_folder, staged, told_apart

SCHEMA = "doc_id long, text string, source string, row int, part int, hash string, n int, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def sample_texts() -> list[str | None]:
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (40, 60, 80, 120, 200, 30)]
    passage = sentence(rng, 110)
    texts: list[str | None] = [None, "", " ", "one", "two words", "\n\n", "é ü 中文 words", *base]
    for text in base:
        w = text.split()
        for at in (3, len(w) // 2):
            texts.append(" ".join([*w[:at], "changed", *w[at + 1:]]))
    texts += [sentence(rng, 20) + "\n" + passage + "\n" + sentence(rng, 25) for _ in range(3)]
    texts += [base[0], base[0].upper(), passage + " " + passage, sentence(rng, 3000)]
    return texts


TEXTS = sample_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "host" if k % 3 else None, 1, 2, "x", 3, None) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    rows = [(None, "some text here", "a", 1, 1, "", 1, ""), (7, "some text here", "a", 1, 1, "", 1, ""),
            (7, "some text here", "a", 1, 1, "", 1, ""), (7, None, None, 1, 1, "", 1, "")]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text: str | None) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else frozenset([tuple(w)] if w else [])


def test_words_of_a_slice():
    column = pa.array(TEXTS)
    counted = [n for part in slices(column, 500) for n in np.diff(words(part, LOWER).bounds)]
    assert counted == [len(WORD.findall(t or "")) for t in TEXTS]


def test_similar_documents(documents):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a, r in enumerate(sets):
            for b, s in enumerate(sets):
                if r and s and 100 * len(r & s) >= 80 * len(r | s):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("size", [1, 5, 9, 17, 40, 130, 900])
def test_similar_sets_always_share_a_segment(size):
    rng = np.random.default_rng(size)
    for _ in range(30):
        one = np.unique(rng.integers(0, 1 << 52, size, dtype=np.uint64))
        gone = int(rng.integers(0, size // 5 + 1))  # a subset with at least 0.8 of the tokens
        sets = [one, one[rng.permutation(len(one))[gone:]]]
        bounds = np.array([0, len(one), len(one) + len(sets[1])])
        hashes, rows, needed = jaccard.signatures(np.concatenate([np.sort(s) for s in sets]), bounds)
        agreeing = len(np.intersect1d(hashes[rows == 0], hashes[rows == 1]))
        assert agreeing >= max(1, needed.max())


def test_frequent_phrases_bring_only_similar_sets_together():
    rng = np.random.default_rng(3)
    phrase, *own = (np.unique(rng.integers(0, 1 << 52, n, dtype=np.uint64)) for n in (40, *[160] * 50))
    sets = [np.union1d(phrase, x) for x in own] + [np.union1d(phrase, own[0][20:])]
    bounds = np.cumsum([0, *map(len, sets)])
    hashes, rows, needed = jaccard.signatures(np.concatenate(sets), bounds, phrase)
    shared = np.unique(hashes, return_counts=True)
    assert shared[1].max() == 2
    both = hashes[np.isin(hashes, shared[0][shared[1] == 2])]
    assert set(rows[np.isin(hashes, both)]) == {0, 50} and len(both) >= 2 * needed.max()


def test_segments_link_only_where_forty_bits_agree():
    same, other = 0x1234567890ABCDEF, 0x1234567891ABCDEF
    for second, found in ((same, 2), (other, 0)):
        packed = jaccard._pack(np.array([same, second], np.uint64), np.array([7, 9], np.uint64), np.ones(2, np.int64), 1)
        assert sum(len(b) for b in jaccard._collide(iter([packed]))) == found


def test_long_texts_reach_workers_in_small_batches(spark):
    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = staged(spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text")), "long-texts")
    sizes = [r.size for r in texts.coalesce(1).mapInArrow(size, "size long").collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 8_000_000


def test_few_rows_are_left_for_a_join(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    maybe, never = (part.select("id").collect() for part in told_apart(rows, F.col("id"), rows.filter("id IS NULL OR id % 100 = 0")))
    asked = {None, *range(100, 20_000, 100)}
    assert asked <= {r.id for r in maybe} and len(maybe) < 300
    assert len(maybe) + len(never) == 20_000


def test_written_steps_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffle_files()
    assert staged(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count(), "counts").count() == 100
    left = shuffle_files() - before
    # Counting the written rows makes one small shuffle of its own.
    assert len({name.split("shuffle_")[1].split("_")[0] for name in left}) <= 1


def test_language_model(documents):
    learn = documents["doc_id"] % 4 != 0
    got = {r.doc_id: r for r in katz.score_texts(documents, learn).collect()}
    tokens = [[*WORD.findall((t or "").lower()), None] for t in TEXTS]
    counts = collections.Counter(w for k, t in enumerate(tokens) if k % 4 for w in t)
    total = sum(counts.values())
    for k, t in enumerate(tokens):
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert got[k].base_score == pytest.approx(base) and -np.inf < got[k].score < 0


def katz_probabilities(texts: list[list], held: list[bool]):
    """log10 of the back-off model of the texts not held out, written from its formulas with plain counters."""
    words, pairs = collections.Counter(), collections.Counter()
    for tokens, out in zip(texts, held):
        if not out:
            words.update(tokens)
    for tokens, out in zip(texts, held):
        if not out:
            pairs.update(p for p in zip([None, *tokens], tokens))
    total = words.total()
    limit = katz.DISCOUNTED

    def factor(counts: collections.Counter):
        n = collections.Counter(counts.values())
        tail = (limit + 1) * n[limit + 1] / n[1] if n[1] else None
        out = {}
        for r in range(1, limit + 1):
            d = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail is not None and tail != 1 else 0
            out[r] = d if 0 < d < 1 else (r - 0.5) / r
        return lambda c: out.get(c, 1.0)

    of_word, of_pair = factor(words), factor(pairs)
    unknown = sum((1 - of_word(c)) * c for c in words.values()) / total
    single = lambda w: of_word(words[w]) * words[w] / total if words[w] else unknown
    after = collections.defaultdict(list)
    for (before, word), c in pairs.items():
        after[before].append((word, c))

    def chance(before, word) -> float:
        seen = after.get(before, [])
        mass = sum(of_pair(c) * c for _, c in seen) / max(words[before], 1)
        most = 1 - 0.5 / (max(words[before], 1) + 1)
        scale = most / mass if mass > most else 1.0
        if pairs[before, word]:
            return scale * of_pair(pairs[before, word]) * pairs[before, word] / words[before]
        return (1 - mass * scale) / (1 - sum(single(w) for w, _ in seen)) * single(word)

    return [sum(np.log10(chance(b, w)) for b, w in zip([None, *tokens], tokens)) for tokens in texts]


def test_language_model_does_not_depend_on_file_splits(spark, scratch, monkeypatch):
    """The split size changes between the scans, as when executors come or go."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * rng.choice([1, 1, 2]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts = [f"{t} rare{int(rng.random() ** 2 * 200)}" for t in texts]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6).write.parquet(f"{scratch}/texts")
    documents = spark.read.parquet(f"{scratch}/texts")
    stored, sizes = katz._stored, iter(["2000", "700b"])

    def changes(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        return stored(*args)

    monkeypatch.setattr(katz, "_stored", changes)
    try:
        got = {r.doc_id: r.score for r in katz.score_texts(documents, documents["doc_id"] % 7 != 0).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # An end is also the context of the next text's first word.
    want = katz_probabilities([[*t.split(), None] for t in texts], [k % 7 == 0 for k in range(len(texts))])
    assert [got[k] for k in range(len(texts))] == pytest.approx(want)


@pytest.mark.parametrize("part_tokens", [1 << 30, 40])
def test_rare_pairs_are_learned(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(katz, "PART_TOKENS", part_tokens)  # 40 spreads the pairs over more partitions than the words
    rng = random.Random(9)
    learned = [sentence(rng, 30) for _ in range(30)]
    rows = [(k, t, True) for k, t in enumerate(learned)] + [(100 + k, t, False) for k, t in enumerate(learned)]
    rows += [(200 + k, " ".join(reversed(t.split())), False) for k, t in enumerate(learned)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score for r in katz.score_texts(docs, docs["learn"]).collect()}
    assert all(got[k] == pytest.approx(got[100 + k]) and got[100 + k] > got[200 + k] + 10 for k in range(30))


def test_word_probabilities_sum_to_one():
    counts = np.array([1] * 50 + [2] * 20 + [3] * 9 + [4] * 5 + [5] * 3 + [6] * 2 + [90])
    model = katz.Unigrams.of(np.array(katz._histogram(counts)), int(counts.sum()), len(counts))
    assert model.probability(counts).sum() + model.unknown == pytest.approx(1)


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, rng.choice((1, 2, 4))) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("part_rows", [1, 2000])
def test_repeated_bytes(documents, monkeypatch, part_rows):
    monkeypatch.setattr(suffix_dedup, "PART_ROWS", part_rows)  # 1 splits every shared part over tasks
    bodies = [(t or "").encode() for t in TEXTS]
    times = collections.Counter(b[i:i + 400] for b in bodies for i in range(len(b) - 399))
    for row in suffix_dedup.remove_repeats(documents).collect():
        body = bodies[row.doc_id]
        covered = {i + k for i in range(len(body) - 399) if times[body[i:i + 400]] > 1 for k in range(400)}
        kept = bytes(b for i, b in enumerate(body) if i not in covered)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(body), len(covered), sum(i - 1 not in covered for i in covered))
        assert bytes(row.kept) == kept and row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_lines(spark):
    rng = random.Random(2)
    shared = "\n".join(sentence(rng, 8) for _ in range(12))
    texts = [f"{sentence(rng, 9)}\n{shared}\n{sentence(rng, 7)}" for _ in range(4)] + [None, "", "x\ny"]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0].text == texts[0] and [rows[k].text for k in (4, 5, 6)] == texts[4:]
    for k in (1, 2, 3):
        own = texts[k].split("\n")
        assert rows[k].n_removed == 1 and rows[k].text == f"{own[0]}\n{own[-1]}"
    copies = line_dedup.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), copies_whole=True)
    assert {r.doc_id: r.text for r in copies.collect()} == {k: r.text if k else texts[0] for k, r in rows.items()}


def test_only_near_copies_stay_whole(spark):
    rng = random.Random(8)
    one, two = ([sentence(rng, 12) for _ in range(20)] for _ in range(2))
    own = [sentence(rng, 12) for _ in range(4)]
    texts = [one, two, [*one[:19], own[0]],  # a near copy
             [*one[3:9], *own],  # mostly a passage of a longer text
             [*one[:10], *two[:10]]]  # put together from two texts
    rows = [(k, "\n".join(t)) for k, t in enumerate(texts)]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), copies_whole=True)
    assert [r.text for r in got.orderBy("doc_id").collect()] == [*(t for _, t in rows[:3]), "\n".join(own), ""]


@pytest.mark.parametrize("lines", [2, 3, 5, 12])
def test_short_passages_go_whole(spark, lines):
    rng = random.Random(lines)
    texts, left = [], []
    for _ in range(20):
        passage = [sentence(rng, 8) for _ in range(lines)]
        for again in (False, True):
            before, after = ([sentence(rng, 6) for _ in range(rng.randint(1, 4))] for _ in range(2))
            texts.append("\n".join([*before, *passage, *after]))
            left.append("\n".join([*before, *([] if again else passage), *after]))
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == left


def test_a_run_of_equal_lines_keeps_its_first_pair(spark):
    rows = [(1, "x\nx\nx\nx\nx"), (2, "own\nx\nx\nx"), (3, "x\nother")]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id")
    assert [r.text for r in got.collect()] == ["x\nx\n", "own\n", "x\nother"]


def test_toxicity_of_unseen_endings():
    rng = random.Random(3)
    def row(toxic: bool) -> str:
        w = sentence(rng, 30).split()
        return " ".join([*w, "zorkq" + sentence(rng, 1)] if toxic else w)
    labels = np.array([k % 2 for k in range(800)])
    model = toxicity.train(pa.array([row(bool(k)) for k in labels]), labels)
    new = np.array([k % 2 for k in range(300)])
    scores = np.concatenate([model.scores(p) for p in slices(pa.array([row(bool(k)) for k in new]))])
    assert ((scores >= 0.5) == new).mean() > 0.95
    assert toxicity.train(pa.array([], pa.string()), np.zeros(0, np.int64)).scores(next(slices(pa.array(["a"]))))[0] < 1e-6


def test_boilerplate_lines(spark):
    rng = random.Random(4)
    menu = sentence(rng, 30)
    rows = [(k, menu + "\n" + sentence(rng, 3 if k < 20 else 60), "site") for k in range(40)]
    copy = sentence(rng, 60)
    rows += [(100 + k, copy, "site") for k in range(30)] + [(200, None, None)]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[k].kept for k in range(20)) and all(got[k].kept for k in range(20, 40))
    assert all(got[100 + k].kept for k in range(30)) and got[200].base_failed


def test_boilerplate_lines_are_removed(spark):
    rng = random.Random(10)
    menu, footer = sentence(rng, 15), sentence(rng, 15)
    own = [sentence(rng, 60) for _ in range(200)]
    rows = [(k, f"{menu} {100 + k}\n \n{t}\n\n{footer}", "site") for k, t in enumerate(own)] + [(500, f"{menu} 100\n{own[0]}", "other")]
    left = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in left.collect()} == {k: f" \n{t}\n" for k, t in enumerate(own)} | {500: rows[-1][1]}


def test_documents_with_a_large_common_block_are_no_copies(spark):
    rng = random.Random(11)
    rows = []
    for site in range(10):
        block = sentence(rng, 170)
        rows += [(site, f"{block}\n{sentence(rng, 30)}", f"site {site}") for _ in range(40)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len({r.doc_id for r in got if r.kept}) <= 1


def test_linked_credentials(spark):
    weak, key = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12", "AKIA" + "Q7" * 8
    far = " word" * 200
    texts = [f"id {key} then {weak}", f"only {weak}", f"{key}{far} {weak}", "user: bob pw password=hunter22 at https://db.test/x",
             "user: bob", None, "token=token:abcdefgh \U0001F600 Secret = 'abc123'"]
    got = [r.spans for r in secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
           .orderBy("doc_id").collect()]
    assert got[0] == f"access:3:23,secret:29:{29 + len(weak)}"
    assert got[1] == "" and "secret" not in got[2] and got[2].startswith("access:0:20")
    assert got[3].split(",")[0].startswith("login:0:") and "assign:" in got[3]
    assert got[4:6] == ["", ""] and got[6] == "assign:23:39"


def test_forms_of_bare_secrets(spark):
    key, short = "AKIA" + "Q7" * 8, "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"  # made up for this test
    long = "Ab3/" * 21 + "Xy"
    found = [f"aws_secret_access_key={short}", f"AccountKey={long}==", f"key {short}=", f"key {'x' * 70}{short}"]
    texts = [f"{key} {t}" for t in found] + [f"{key} {short}=value", f"{key} {short}==="]
    got = [r.spans for r in secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
           .orderBy("doc_id").collect()]
    starts = [t.index(x) for t, x in zip(texts, (short, long, short, "x" * 70))]
    assert got == [*(f"access:0:20,secret:{a}:{len(t)}" for a, t in zip(starts, texts)), "access:0:20", "access:0:20"]


def test_reordered_benchmark_item(spark):
    rng = random.Random(6)
    item = sentence(rng, 40).split()
    moved = " ".join([sentence(rng, 50), *item[20:], sentence(rng, 9), *item[:20], sentence(rng, 30)])
    docs = spark.createDataFrame([(1, moved), (2, sentence(rng, 90)), (3, " ".join(item[:8])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item).upper()), (8, "too short"), (7, None)], "item_id long, text string")
    found = decontaminate.find_contaminated(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in found] == [(1, 9, 2, 1.0)]
    assert {r.doc_id for r in decontaminate.keep_clean(docs, items).collect()} == {2, 3, 4}


def test_item_of_one_repeated_phrase(spark):
    rng = random.Random(12)
    item = " ".join(["again and again"] * 30)
    docs = spark.createDataFrame([(1, f"{sentence(rng, 20)} {item} {sentence(rng, 20)}"), (2, "again and again and again")],
                                 "doc_id long, text string")
    found = decontaminate.find_contaminated(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.coverage) for r in found.collect()] == [(1, 5, 1.0)]


def test_encoder_equals_the_library():
    rng = random.Random(7)
    bits = ["a", "B", " ", "  ", "\n", "\t", ",", ".", "'s", "1", "é", " ", "<|endoftext|>", "中", "x" * 60]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(3000)]
    own = Encoder(default_tokenizer())
    want = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, own.dtype).tolist() for x in own.encode(texts)] == [e.ids for e in want]


def test_records_round_trip(spark, documents):
    index = records.write_records(documents, shared_folder(spark, "records-test"), default_tokenizer())
    own, start = Encoder(default_tokenizer()), 0
    got = {r.doc_id: r for r in records.read_records(index).collect()}
    for k, ids in enumerate(own.encode(TEXTS)):
        ids = np.append(np.frombuffer(ids, own.dtype), 2).astype("<u4")
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_record_is_noticed():
    import io

    whole = bytearray(records.frame(b"payload"))
    assert records.read_record(io.BytesIO(whole)) == b"payload"
    whole[9] ^= 1
    with pytest.raises(ValueError):
        records.read_record(io.BytesIO(whole))


@pytest.mark.parametrize("counts", [{}, {700: 1000}, {1: 3}, {1023: 5, 2: 1}, {k: k % 7 + 1 for k in range(1, 1024)}])
def test_plan_fills_every_window(counts):
    plan = packing.Plan(counts)
    used: dict[int, list[tuple[int, int]]] = {}
    for length, times in counts.items():
        for rank in range(times):
            pieces = list(plan.place(length, rank))
            assert sum(take for *_, take in pieces) == length
            for sequence, offset, take in pieces:
                used.setdefault(sequence, []).append((offset, take))
    for pieces in used.values():
        end = 0
        for offset, take in sorted(pieces):
            assert offset == end
            end += take
        assert end <= 1024 and end & (end - 1) == 0


def test_packing_holds_every_id_once(documents):
    ends = collections.defaultdict(list)
    for r in packing.pack(documents, default_tokenizer()).collect():
        ends[r.doc_id].append((r.start, r.start + r.length, r.doc_tokens))
    assert set(ends) == set(range(len(TEXTS)))
    for pieces in ends.values():
        pieces.sort()
        assert pieces[0][0] == 0 and pieces[-1][1] == pieces[-1][2]
        assert all(a[1] == b[0] for a, b in zip(pieces, pieces[1:]))


OPERATORS = {
    "jaccard": jaccard.similar_documents,
    "katz": lambda d: katz.score_texts(d, d["doc_id"].isNotNull()),
    "suffixes": suffix_dedup.remove_repeats,
    "lines": line_dedup.remove_repeated_passages,
    "lines and copies": lambda d: line_dedup.remove_repeated_passages(d, copies_whole=True),
    "quality": quality_rules.judge,
    "secrets": secrets.scan_secrets,
    "benchmark": lambda d: decontaminate.keep_clean(d, d.selectExpr("doc_id AS item_id", "'a b c' AS text")),
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, d.selectExpr("doc_id", "1 AS toxic"))),
    "packing": lambda d: packing.pack(d, default_tokenizer()),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_tables_and_repeated_rows(nothing, repeated, name):
    assert OPERATORS[name](nothing).count() == 0
    assert OPERATORS[name](repeated).count() == 4


def test_pipeline_keeps_the_columns(spark, small):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = corpus_pipeline.STAGES[0][1](spark, docs, small)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()


def test_clashing_column_names_are_carried_through(spark):
    """Columns named like those the operators make for themselves."""
    names = ["_id", "_key", "_host", "_gone", "_gone_text", "_found", "_removed", "_source", "others", "c0", "a b"]
    text = sentence(random.Random(1), 40)
    rows = [(k, t, "host", *[f"{k}{n}" for n in names]) for k, t in enumerate([text, text, "one two", text + " more\nof it\nhere"])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    items = spark.createDataFrame([(1, "nothing like it at all in these texts")], "item_id long, text string")
    for kept in (quality_rules.keep_good(docs), line_dedup.remove_repeated_passages(docs, copies_whole=True, count=None),
                 line_dedup.remove_repeated_passages(docs, count=None), jaccard.keep_one_each(docs), decontaminate.keep_clean(docs, items)):
        assert kept.columns == docs.columns
        left = kept.collect()
        assert left and all(r[n] == f"{r.doc_id}{n}" for r in left for n in names)


def test_many_matches_in_one_text(spark):
    """Hexadecimal lines made up for the test; positions stay right over many groups of matches."""
    rng = random.Random(3)
    text = "\n".join(f"é {rng.getrandbits(120):030x}"[:rng.choice([20, 32, 32])] for _ in range(5000))
    want = [f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    got = secrets.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.n_hex == len(want) and got.base_spans == ",".join(want)


def test_toxicity_does_not_depend_on_partitions(spark):
    rows = [(k, sentence(random.Random(k), 12) + (" badword" if k % 3 == 0 else "")) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    one, other = (toxicity.fit(docs.repartition(n), labels.repartition(n + 1)) for n in (2, 7))
    assert one.bias == other.bias and np.array_equal(one.weight, other.weight)
