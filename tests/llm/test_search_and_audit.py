"""Nearest vectors, filter audit and token alignment against plain Python versions."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm import alignment, neighbours, passages, queries
from tidepool.llm.bpe import byte_characters
from tidepool.llm.filters import failure_counts, filter_interactions

RANDOM = random.Random(11)


def nearest_by_brute_force(rows, query, k):
    """The k nearest ids of the query's row among rows of (id, vector)."""
    own = min(v for i, v in rows if i == query)
    apart = {(float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in rows if i != query and len(v) == len(own)}
    return [i for _, i in sorted(apart)[:k]]


@pytest.mark.parametrize("numbers", [1 << 21, 1 << 10], ids=["one shard", "many shards"])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(neighbours, "_SHARD_NUMBERS", numbers)
    rng = np.random.default_rng(5)
    vectors = np.round(rng.standard_normal((900, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(i, vectors[7].tolist()) for i in range(1000, 1050)]  # many copies: ties by id
    rows += [(7, vectors[7].tolist())] * 20 + [(2000 + i, [1.0 + i, 2.0]) for i in range(3)]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 8), (3003, [float("nan")] * 8), (3004, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, query string")
    asked = [*range(0, 900, 30), 7, 1000, 2000]
    found = neighbours.nearest_vectors(table, table.where(table.vec_id.isin(asked + [3000, 3002])), k=5, relaxation=1.0).collect()
    own = {query: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] for query in {r.query_id for r in found}}
    assert own == {query: nearest_by_brute_force(rows, query, 5) for query in asked}
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_relaxed_search_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SHARD_NUMBERS", 1 << 15)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((20, 32))
    vectors = centres[rng.integers(0, 20, 4000)] + 0.8 * rng.standard_normal((4000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0"), k=10).groupBy("query_id").agg({"vec_id": "collect_set"}).collect()
    held = vectors.astype(np.float32).astype(float)
    hits = 0
    for query, near in found:
        apart = np.sqrt(((held - held[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        hits += len(set(near) & set(np.argsort(apart)[:10].tolist()))
    assert len(found) == 40 and hits >= 0.9 * 400


def steps_by_removal(documents, labels):
    """Every step of every order, by removing documents one filter after another."""
    first, marks = {}, {}
    for i, text, _ in documents:
        first[text or ""] = min(first.get(text or "", 1 << 63), 1 << 62 if i is None else i)
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = good or quality == 1, bad or toxic == 1
    failed = []
    for i, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 re.search(r"[#$%&*|]", text), (1 << 62 if i is None else i) > first[text])
        failed.append((source or "", {letter for letter, fail in zip("ABCDE", fails) if fail}, marks.get(i, (False, False)) if i is not None else (False, False)))
    rows = {}
    for part in {source for source, *_ in failed}:
        own, total, steps = [(fails, mark) for source, fails, mark in failed if source == part], Counter(), {}
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(fails, mark) for fails, mark in left if letter in fails]
                left = [(fails, mark) for fails, mark in left if letter not in fails]
                total[letter] += len(gone)
                steps["".join(order), step] = (len(left), len(gone), sum(letter in fails for fails, _ in own) - len(gone), sum(fails == {letter} for fails, _ in own),
                                               sum(good for _, (good, _) in gone), sum(toxic for _, (_, toxic) in gone))
        rows |= {(part, *at): (*counts, total[at[0][at[1] - 1]]) for at, counts in steps.items()}
    return rows


def test_filter_steps_equal_removal_one_by_one(spark):
    words = ["".join(RANDOM.choice("abcde") for _ in range(4)) for _ in range(300)]
    texts = [" ".join(RANDOM.choice(words[:RANDOM.choice([40, 300])]) for _ in range(RANDOM.choice([150, 260]))) + RANDOM.choice(["", " $", " ABC" * 9]) for _ in range(60)]
    texts += texts[:25] + [None, "", " \n\t", "\x0b"] + [texts[0]] * 9
    documents = [(i, text, RANDOM.choice(["a", "b", None])) for i, text in enumerate(texts)] + [(None, texts[1], "a"), (3, texts[3], "b"), (3, texts[3], "b")]
    labels = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for i in range(0, 90, 2)] + [(2, 1, 1), (None, 1, 1)]
    counts = failure_counts(spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, source string, failed int"),
                            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_interactions(counts).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == steps_by_removal(documents, labels)
    assert filter_interactions(counts.limit(0)).count() == 0


def aligned_by_bytes(texts, bpe_path, pieces_path):
    """(n_a, n_b, n_groups, n_links, groups, n_best, count_sum) by comparing all tokens' bytes."""
    a, b = Tokenizer.from_file(bpe_path), sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    a.encode_special_tokens = True
    of = {character: byte for byte, character in byte_characters().items()}
    found = []
    for text in texts:
        raw = f" {text}".encode() if text else b""
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts_a = [bytes(of[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(parts_a) != raw or b"".join(parts_b) != raw:
            ids_a = ids_b = parts_a = parts_b = []
        ends_a, ends_b = (np.cumsum([0, *map(len, parts)]).tolist() for parts in (parts_a, parts_b))
        links = [(x, y) for i, x in enumerate(ids_a) for j, y in enumerate(ids_b) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = ["|".join(",".join(str(i) for i, end in zip(ids, ends[1:]) if start < end <= stop) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
                  for start, stop in zip(cuts, cuts[1:])]
        found.append((len(ids_a), len(ids_b), len(groups), len(links), ";".join(groups), links))
    counts = Counter(link for *_, links in found for link in set(links))
    best = {x: max(n for (i, _), n in counts.items() if i == x) for x, _ in counts}
    return [(*row, sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links)) for *row, links in found]


@pytest.mark.parametrize("known", [1 << 20, 20], ids=["all pairs known", "rare pairs joined"])
def test_alignment_equals_comparing_bytes(spark, monkeypatch, known):
    """The texts are made up, marks of special tokens included."""
    monkeypatch.setattr(alignment, "_KNOWN_PAIRS", known)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    marks = [*" \n\t.'-$1é中😀\rሴﬁ", "'s", "  ", "\r\n", "\x1c", "\x85", "\x00", "　", "word", " the", "<|endoftext|>", "</s>", "▁"]
    texts = [None, "", " ", "word", "word", "né " * 3000, "x" * 500] + ["".join(RANDOM.choice(marks) for _ in range(RANDOM.randint(1, 25))) for _ in range(250)]
    documents = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, n_a int")
    rows = alignment.score_links(alignment.align_tokens(documents, *paths), alignment.piece_count(paths[1])).collect()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows}
    assert found == dict(enumerate(aligned_by_bytes(texts, *paths)))
    assert not alignment.score_links(alignment.align_tokens(documents.limit(0), *paths), 32000).collect()


def test_reports_return_a_row_per_document_with_digests(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    texts = {r.doc_id: r.text or "" for r in documents}
    tokens = {r.doc_id: r for r in queries.token_digests(spark, sf0001).collect()}
    assert {i: r.decoded_sha256 for i, r in tokens.items()} == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()}
    groups = {r.doc_id: r for r in queries.token_alignment(spark, sf0001).collect()}
    assert groups.keys() == texts.keys() and all((r.groups_sha256 == "") == (r.n_a == 0) for r in groups.values())
    lines = {r.doc_id: r for r in queries.line_deduplication(spark, sf0001).collect()}
    assert {i: r.n_lines for i, r in lines.items()} == {i: text.count("\n") + 1 for i, text in texts.items()}
    assert all(r.kept_sha256 == hashlib.sha256(texts[i].encode()).hexdigest() for i, r in lines.items() if not r.n_dropped)


def test_a_passage_of_very_many_documents_stays_once(spark, monkeypatch):
    """The texts are made up; the passage is common enough to be sent to every task."""
    monkeypatch.setattr(passages, "_COMMON", 20)
    words = ["".join(RANDOM.choice("abcdefgh") for _ in range(6)) for _ in range(2000)]
    shared, rare = (" ".join(RANDOM.sample(words, 60)) for _ in range(2))
    own = [" ".join(RANDOM.sample(words, 30)) for _ in range(60)]
    texts = [f"{text}. {shared}. {rare if i in (5, 9) else ''}" for i, text in enumerate(own)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passages.drop_repeated_passages(documents).collect()}
    assert found[0] == texts[0] and all(found[i].startswith(own[i]) for i in found)
    assert all(len(found[i].split()) <= len(texts[i].split()) - 25 for i in range(1, 60))  # the ends of a repeat may stay
    assert rare in found[5] and rare not in found[9]
