"""Every operator against a plain Python version, on small made-up rows."""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import bpe, embeddings, language_model, licenses, toxicity
from tidepool.llm.components import connected_components
from tidepool.llm.decontaminate import benchmark_leaks, tile
from tidepool.llm.jaccard import similar_documents
from tidepool.llm.language_model import context_bucket, learn_mixture, score_texts, text_tokens
from tidepool.llm.lines import drop_repeated_lines
from tidepool.llm.passages import drop_repeated_passages, sentences
from tidepool.llm.storage import stored
from tidepool.llm.warc import read_archives, write_archives

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choice("abcdeé") for _ in range(RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def documents(spark, texts, **columns):
    """Made-up documents with an extra column that has a clashing name."""
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, id string").withColumns(columns)


def odd_texts():
    return [None, "", " \n\t", "x", "x", "né " * 20000, "$$$---", "a\x1cb \x85 c"]


def groups(links, nodes):
    root = {n: n for n in nodes}
    for a, b in links:
        a, b = (next(r for r in iter(lambda: root[x], None)) for x in (a, b))
        old, new = max(a, b), min(a, b)
        root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups([x for x in links if None not in x], {n for x in links for n in x if n is not None})
    assert found == {n: r for n, r in expected.items() if n != r}


def test_repeated_lines_stay_in_the_largest_document(spark):
    line = "the same line of more than twenty characters"
    texts = [f"{line}\na", f"  {line.upper()}\t\nb", f"{line}\n{line}", "short\nshort", "short", *odd_texts()]
    rows = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(5)] == ["a", "b", f"{line}\n{line}", "short\nshort", "short"]
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in range(3)] == [(2, 1), (2, 1), (2, 0)]
    assert [rows[i + 5].text for i in range(len(odd_texts()))] == odd_texts()
    assert drop_repeated_lines(documents(spark, ["x"]).limit(0)).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = ("One sentence that has a good many words in it and goes on. "
               "Another one follows it at once with as many words as that. And a third one closes it, too, with some more words. ")
    texts = [f"Alpha begins. {passage}Alpha ends.", f"Beta begins. {passage}Beta ends.", "It. It. It.", *odd_texts()]
    rows = {r.doc_id: r for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(3)] == [texts[0], "Beta begins. Beta ends.", texts[2]]
    assert [rows[i + 3].text for i in range(3)] == odd_texts()[:3]
    assert b"".join(sentences("a.b! \n\n c? d".encode())) == "a.b! \n\n c? d".encode()


def test_repeated_passages_go_wherever_sentences_end(spark):
    """The texts are made up."""
    copy, within = prose(101), prose(51)
    unspaced = "".join(chr(0x4E00 + RANDOM.randrange(5000)) for _ in range(90))
    texts = [copy, copy, f"{prose(30)} {within} {prose(30)}", f"{prose(9)}. {prose(8)} {within} {prose(40)}", f"{unspaced}。", f"甲乙{unspaced}"]
    rows = {r.doc_id: r for r in drop_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 1, 2, 4)] == [copy, "", texts[2], texts[4]]
    assert len(rows[3].text.split()) <= len(texts[3].split()) - 25 and len(rows[5].text) <= 92 - 25
    assert (rows[1].n_sentences, rows[1].n_removed) == (1, 1)


def test_jaccard_groups_equal_brute_force(spark):
    texts = odd_texts()
    for _ in range(12):
        words = prose(RANDOM.randint(30, 200)).split()
        for _ in range(RANDOM.randint(1, 9)):
            copy = [RANDOM.choice(WORDS) if RANDOM.random() < 0.02 else word for word in words]
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(4, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = groups(links, range(len(sets)))
    found = similar_documents(documents(spark, texts), shingle_words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_different_texts_of_one_id_stay(spark):
    first, second = prose(60), prose(60)
    docs = spark.createDataFrame([(1, first), (1, second), (1, second), (2, prose(60))], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").where("doc_id = 1").collect()
    assert sorted(row.text for row in kept) == sorted([first, second])


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 24))
    vectors = np.concatenate([base, base[:20] + 0.25 * rng.standard_normal((20, 24)), base[:3]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [1.0])]
    found = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    links = sum(found[i].n_links for i in range(len(vectors)))
    assert 0.9 * (near.sum() - len(vectors)) <= links <= near.sum() - len(vectors)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 905))


def test_equal_embeddings_count_as_links(spark):
    rows = [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(5, 3005)] + [(1, [1.0, 2.0, 3.0, 4.1]), (2, [-1.0, 0.0, 0.0, 0.0])]
    rows += [(i, [0.0] * 4) for i in (3, 4)] + [(None, [1.0] * 4)] * 2
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {found[i] for i in (1, *range(5, 3005))} == {(3000, 1)}
    assert [found[i] for i in (2, 3, 4, None)] == [(0, 2), (0, 3), (0, 4), (0, None)]


def test_token_ids_equal_those_of_tiktoken_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    marks = [*" \n\t.'-$1é中😀", "'s", "  ", "\x1c", "\x85", "word", "<|endoftext|>"]
    texts = odd_texts() + ["".join(RANDOM.choice(marks) for _ in range(RANDOM.randint(1, 30))) for _ in range(500)]
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, texts), path, starts_column="starts"), path).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text) and row.decoded == text.encode()
        assert row.starts == plain.decode_with_offsets(row.ids)[1]


def test_license_places(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "mit, License apache license CC-BY", "the mit", *odd_texts()]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (1, 3, "apache", 1.0)
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (6, 3, 0, 4, "apache,cc-by,mit")
    assert all((rows[i].n_base, rows[i].first_word, rows[i].labels, rows[i].score) == (0, None, "", 0.0) for i in range(2, len(texts)))


def test_toxic_texts_are_told_apart(spark):
    """The insults are made up."""
    texts = [prose(60) + (" zurk" if i % 8 == 0 else "") + (" grobnik" if i % 8 == 0 else "") for i in range(800)]
    docs = documents(spark, [*texts, *odd_texts()])
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 8 == 0) for i in range(400, 800))
    assert right >= 390 and all(0 <= score <= 1 for score in scores.values())
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def test_tiles_and_leaks_of_reordered_passages(spark):
    numbers = lambda *x: np.array(x, np.uint64)
    assert tile(numbers(*range(1, 11)), numbers(9, 6, 7, 8, 9, 10, 0, 1, 2, 3, 4, 5, 5), 3) == [(0, 7, 5), (5, 1, 5)]
    item = prose(40).split()
    texts = [f"{prose(50)} {' '.join(item)} {prose(9)}", f"{' '.join(item[20:])} {prose(30)} {' '.join(item[:20]).replace('a', 'A')}", prose(90), " ".join(item[:12]), *odd_texts()]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.covered) for r in benchmark_leaks(documents(spark, texts), items).collect()} == {(0, 5, 1.0), (1, 5, 1.0)}


def plain_mixture(texts, hashes, learnt):
    """Scores of texts by deleted interpolation over dictionaries, learnt from the first ones."""
    kept, deleted, words = Counter(), Counter(), Counter()
    for text, own in list(zip(texts, hashes))[:learnt]:
        (deleted if int(own.sum(dtype=np.uint64)) % 10 == 0 else kept).update(zip([None, *text], text))
    for (_, word), n in kept.items():
        words[word] += n
    kinds = len({word for _, word in kept | deleted}) + 1

    def estimates(pair, pairs, words):
        return [pairs[pair] / max(1, words[pair[0]]), words[pair[1]] / max(1, words.total()), 1 / kinds]

    def bucket(pair, words):
        return int(context_bucket(np.array(words[pair[0]])))

    weights = learn_mixture(np.array([bucket(pair, words) for pair in deleted]), np.array([estimates(pair, kept, words) for pair in deleted]).T, np.array([*deleted.values()]))
    for (_, word), n in deleted.items():
        words[word] += n
    pairs = kept + deleted
    return [sum(math.log10(weights[:, bucket(pair, words)] @ estimates(pair, pairs, words)) for pair in zip([None, *text], text)) for text in texts]


def test_base_scores_equal_counts_and_the_mixture_beats_them(spark):
    texts = [" ".join(f"{a} {a}x" for a in prose(40).split()) for _ in range(300)]
    docs = documents(spark, [*texts, *odd_texts()])
    rows = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 250")).collect()}
    tokens = [[*(text or "").encode().lower().split(), None] for text in [*texts, *odd_texts()]]
    counts = Counter(token for own in tokens[:250] for token in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    assert sum(rows[i].score for i in range(250, 300)) > sum(rows[i].base_score for i in range(250, 300))
    assert np.allclose([rows[i].score for i in range(308)], plain_mixture(tokens, [text_tokens([(t or "").encode()])[0] for t in [*texts, *odd_texts()]], 250), rtol=0.02)
    split = {r.doc_id: r.score for r in score_texts(docs, docs.where("doc_id < 250"), known_pairs=9).collect()}
    assert all(math.isclose(split[i], rows[i].score, rel_tol=1e-5) for i in rows)
    for pairs in 9, 999:
        told = {r.doc_id: r.score for r in score_texts(docs, docs.where("doc_id < 250"), learnt=F.col("doc_id") < 250, known_pairs=pairs).collect()}
        assert all(math.isclose(told[i], rows[i].score, rel_tol=1e-5) for i in rows)
    few = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 250"), known_words=99, known_pairs=9).collect()}
    assert all(few[i].n_known == rows[i].n_known and math.isclose(few[i].base_score, rows[i].base_score, rel_tol=1e-9) for i in rows)
    assert all(math.isclose(few[i].score, rows[i].score, rel_tol=1e-5) for i in rows)
    assert len(score_texts(docs, docs.where("false")).collect()) == len(rows) and not score_texts(docs.where("false"), docs).collect()
    weights = learn_mixture(np.array([6, 6]), np.array([[1, 1], [0.5, 0.5], [0.5, 0.5]]), np.array([9, 9]))
    assert np.allclose(weights.sum(axis=0), 1) and weights[0, 6] > 0.9


def test_archives_hold_every_page(spark):
    page = "<html>é" + "x" * 200
    rows = [(3, "http://a/ü", page), (1, None, page), (2, "u", page), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", page)]
    rows += [(100 + i, "u", f"<p>{prose(200)}</p>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        raw, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        revisit = html == page and page_id != 1
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", 1, None) if revisit else ("response", None, raw))


def test_counts_of_texts_are_moved_in_blocks(spark, monkeypatch):
    """A row for each pair of words would outgrow the texts."""
    tables = []
    monkeypatch.setattr(language_model, "stored", lambda df, name: tables.append(stored(df, name)) or tables[-1])
    docs = documents(spark, [*(prose(90) for _ in range(300)), *odd_texts()])
    rows = sorted(score_texts(docs, docs.where("doc_id < 250")).collect())
    assert sum(table.count() for table in tables) < sum(row.n_tokens for row in rows) / 20
    marked = sorted(score_texts(docs, learnt=F.when(F.col("doc_id") < 250, True)).collect())
    assert [row[:4] for row in marked] == [row[:4] for row in rows]
    assert np.allclose([row[4:] for row in marked], [row[4:] for row in rows], rtol=1e-9)
