"""Log probabilities of texts under a word-pair model with deleted interpolation.

The model mixes the maximum-likelihood estimates of a word given the word
before it, of the word alone, and of any word.  The mixture weights depend on
how often the context was seen.  They are learnt by expectation-maximisation
on part of the training texts, whose counts are deleted from the estimates
meanwhile.

All words and all pairs of words are counted.  Texts are split once and kept as
blocks of about a million tokens.  A block sends each of its distinct words and
pairs, with how often it holds them, to where they are added up, and gets the
sums back in the same order, without the keys.  So what is moved grows with the
texts alone, and no task holds more than a block or a part of the keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.hashing import raw_texts, shingle_hashes, spaced_words, word_hashes
from tidepool.llm.storage import dropped_shuffles, stored

#: Closes each text and comes before each; no word contains a space.
_END = b" "
_DELETED_SHARE = 10
#: What a block's texts are for: to be scored, to be counted, and to be deleted while weights are learnt.
_SCORED, _LEARNT, _DELETED = 1, 2, 4
#: The lowest bit of a key tells pairs from words.
_PAIR = np.uint64(1)
#: Bytes of text that a task splits at a time, and tokens of all texts for each part of the keys.
_HELD_BYTES = 1 << 20
_PART_TOKENS = 1 << 21
#: Probabilities enter the learning of weights in steps of an eighth of an octave, down to 2**-40.
_STEPS, _LEAST = 8, 40
_BUCKETS = 65


def text_tokens(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, each text closed by its end, and where each text starts."""
    words, starts = [], []
    for text in texts:
        starts.append(len(words))
        words += spaced_words(text)
        words.append(_END)
    return word_hashes(words), np.array(starts, np.int64)


def _portions(batches: Iterable[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in portions with about ``size`` bytes of text in ``column``; a long text may be a portion of its own."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        cuts = np.flatnonzero(np.diff(upto // size, prepend=0))
        yield from (batch.slice(start, end - start) for start, end in pairwise([0, *cuts.tolist(), len(batch)]) if end > start)


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """The number of binary digits of a context's count."""
    return np.ceil(np.log2(counts.astype(float) + 1)).astype(int)


def learn_mixture(bucket: np.ndarray, estimates: np.ndarray, times: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Mixture weights (pair, single, any) for each bucket of context counts.

    Each held-out event has the bucket of its context, its three
    ``estimates`` (one row each) and the number of times it occurs.
    """
    weights = np.full((3, _BUCKETS), 1 / 3)
    for _ in range(rounds):
        shares = weights[:, bucket] * estimates
        shares *= times / shares.sum(axis=0)
        sums = np.stack([np.bincount(bucket, share, minlength=_BUCKETS) for share in shares]) + 1e-3
        weights = sums / sums.sum(axis=0)
    return weights


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed; bytes of equal weight stand together, since they are alike."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T))


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _deleted(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each text is kept for learning weights; equal texts are treated alike."""
    return np.add.reduceat(tokens, starts) % np.uint64(_DELETED_SHARE) == 0


def _blocks(texts: DataFrame, most: int) -> DataFrame:
    """The split texts (id, text, scored, learnt) in blocks of about ``most`` tokens that serve the same use.

    A block has its distinct words in order, the place among them of each
    token, and the length of each text.
    """
    def split(batches: Iterator[pa.RecordBatch]):
        numbers, held, sizes = count(TaskContext.get().partitionId() << 33), defaultdict(list), defaultdict(int)

        def block(use):
            ids, lengths, tokens = zip(*held.pop(use))
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            ids = pa.concat_arrays(ids)
            columns = [pa.array([next(numbers)]), pa.array([use]), pa.array([sizes.pop(use)]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                       *(pa.array([_packed(x)], pa.binary()) for x in (np.concatenate(lengths), words, places))]
            return pa.RecordBatch.from_arrays(columns, names=["block", "use", "tokens", "ids", "lengths", "words", "places"])

        for batch in _portions(batches, 1, min(most, _HELD_BYTES)):
            tokens, starts = text_tokens(raw_texts(batch.column(1)))
            lengths = np.diff(starts, append=len(tokens))
            scored, learnt = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            uses = _SCORED * scored + learnt * (_LEARNT + _DELETED * _deleted(tokens, starts))
            for use in np.unique(uses).tolist():
                chosen = uses == use
                held[use].append((batch.column(0).filter(pa.array(chosen)), lengths[chosen], tokens[np.repeat(chosen, lengths)]))
                sizes[use] += int(lengths[chosen].sum())
                if sizes[use] >= most:
                    yield block(use)
        yield from map(block, [*held])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(split, f"block long, use long, tokens long, ids array<{id_type}>, lengths binary, words binary, places binary")


class _Keys(NamedTuple):
    """The distinct words and pairs of a block as sorted keys, and how often it holds each."""

    keys: np.ndarray
    times: np.ndarray
    #: Where each key stands among the words followed by the pairs, and the place of each token's pair among the pairs.
    order: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, places: np.ndarray) -> _Keys:
        """Each token makes a pair with the one before it; before the first stands an end."""
        tokens = words[places]
        pairs, at, times = np.unique(shingle_hashes(np.append(tokens[-1:], tokens), 2) | _PAIR, return_inverse=True, return_counts=True)
        keys = np.concatenate([words & ~_PAIR, pairs])
        order = np.argsort(keys, kind="stable")
        return cls(keys[order], np.concatenate([np.bincount(places), times])[order], order, at)


def _totals(blocks: DataFrame, bits: int) -> DataFrame:
    """How often all learnt texts (n) and the deleted ones (gone) hold each key of each block, in the order of its keys.

    The first ``bits`` bits of a key are the part that it is added up in.
    ``kinds`` adds up to the number of distinct words of the learnt texts.
    """
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def ask(batches):
        for batch in batches:
            for block, use, words, places in zip(*(column.to_pylist() for column in batch.columns)):
                keys, times, *_ = _Keys.of(_unpacked(words, np.uint64), _unpacked(places))
                times = times if use & _LEARNT else np.zeros_like(times)
                cuts = pairwise([0, *np.searchsorted(keys, starts).tolist(), len(keys)])
                yield pa.RecordBatch.from_pylist([{"block": block, "use": use, "part": part, "keys": _packed(keys[start:end]), "times": _packed(times[start:end])}
                                                  for part, (start, end) in enumerate(cuts) if end > start])

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [_unpacked(x.as_py(), np.uint64) for x in asked["keys"]]
        times = np.concatenate([_unpacked(x.as_py()) for x in asked["times"]])
        deleted = asked["use"].to_numpy() & _DELETED > 0
        lengths = [len(x) for x in keys]
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        n, gone = (np.bincount(at, x, len(keys)).astype(np.int64) for x in (times, times * np.repeat(deleted, lengths)))
        kinds = np.zeros(len(lengths), np.int64)
        kinds[0] = np.count_nonzero((keys & _PAIR == 0) & (n > 0))
        own = np.split(at, np.cumsum(lengths)[:-1])
        return pa.table({"block": asked["block"], "use": asked["use"], "part": asked["part"], "kinds": kinds, "n": pa.array([_packed(n[x]) for x in own], pa.binary()),
                         "gone": pa.array([_packed(gone[x]) if wanted else None for x, wanted in zip(own, deleted)], pa.binary())})

    return (blocks.select("block", "use", "words", "places").mapInArrow(ask, "block long, use long, part long, keys binary, times binary")
                  .groupBy("part").applyInArrow(add_up, "block long, use long, part long, kinds long, n binary, gone binary"))


class _Counted(NamedTuple):
    """A block with its totals: the places of its tokens and of those before them, and how often each word and each token's pair occurs."""

    places: np.ndarray
    before: np.ndarray
    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, totals: pa.Table, kept: bool = False) -> _Counted:
        """``kept`` leaves out the deleted texts."""
        words, places = _unpacked(block["words"][0].as_py(), np.uint64), _unpacked(block["places"][0].as_py())
        keys, totals = _Keys.of(words, places), totals.sort_by("part")

        def column(name):
            return np.concatenate([_unpacked(x.as_py()) for x in totals[name]])

        counts = np.empty(len(keys.keys), np.int64)
        counts[keys.order] = column("n") - column("gone") if kept else column("n")
        return cls(places, np.roll(places, 1), counts[:len(words)], counts[len(words):][keys.pairs])


def _with_totals(blocks: DataFrame, totals: DataFrame, use: int):
    """The blocks of one use, each beside its totals."""
    chosen = F.col("use").bitwiseAND(use) > 0
    return blocks.where(chosen).groupBy("block").cogroup(totals.where(chosen).select("block", "part", "n", "gone").groupBy("block"))


def _learn_weights(blocks: DataFrame, totals: DataFrame, total: int, kinds: int) -> np.ndarray:
    """Weights that make the deleted pairs likeliest, given the counts of the others.

    ``total`` is the number of tokens that are not deleted.  Pairs with about
    equal estimates are added up first, so that what is collected has a fixed
    bound.
    """
    base = _STEPS * _LEAST + 1

    def level(block: pa.Table, totals: pa.Table) -> pa.Table:
        places, before, words, pairs = _Counted.of(block, totals, kept=True)
        context = words[before]
        steps = [np.rint(-_STEPS * np.log2(np.maximum(p, 2.0 ** -_LEAST))).astype(np.int64) for p in (pairs / np.maximum(1, context), words[places] / max(1, total))]
        code, times = np.unique((context_bucket(context) * base + steps[0]) * base + steps[1], return_counts=True)
        return pa.table({"code": code, "times": times})

    levels = _with_totals(blocks, totals, _DELETED).applyInArrow(level, "code long, times long").groupBy("code").agg(F.sum("times").alias("times")).toArrow().to_pandas()
    code = levels.code.to_numpy(np.int64)
    estimates = np.stack([2.0 ** (-(code // base % base) / _STEPS), 2.0 ** (-(code % base) / _STEPS), np.full(len(code), 1 / kinds)])
    return learn_mixture(code // base ** 2, estimates, levels.times.to_numpy(float))


def score_texts(documents: DataFrame, training: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text",
                learnt: Column | None = None, known_words: int = 1 << 20, known_pairs: int = 1 << 20) -> DataFrame:
    """Score each whole text of ``documents`` by a model of the texts of ``training``.

    Returns for each row its id, n_tokens (words and the end of the text),
    n_known (those seen in training), train_tokens, base_score (log10 of the
    text's probability by single words, each count raised by one) and score
    (log10 of its probability by the mixture).  A null text is an empty one:
    its only token is the end.  Repeated rows and ids are scored one by one.
    Without training texts every word is equally unlikely.  Where ``training``
    is not given, the model learns from the rows of ``documents`` that
    ``learnt`` marks, which are then read and split only once.
    ``known_words`` and ``known_pairs`` bound the words and pairs that a task
    knows at a time, but for those of a single long text; scores don't depend
    on them.
    """
    spark = documents.sparkSession
    marked = F.lit(False) if learnt is None or training is not None else F.coalesce(learnt, F.lit(False))
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), F.lit(True).alias("scored"), marked.alias("learnt"))
    if training is not None:
        no_id = F.lit(None).cast(documents.schema[id_column].dataType)
        texts = texts.unionByName(training.select(no_id.alias("id"), F.col(f"`{text_column}`").alias("text"), F.lit(False).alias("scored"), F.lit(True).alias("learnt")))

    blocks = stored(_blocks(texts, min(known_words, known_pairs)), "blocks")
    tokens = {row.use: row.tokens for row in blocks.groupBy("use").agg(F.sum("tokens").alias("tokens")).collect()}
    total, total_deleted = (sum(n for use, n in tokens.items() if use & wanted) for wanted in (_LEARNT, _DELETED))
    totals = stored(_totals(blocks, max(5, (sum(tokens.values()) // _PART_TOKENS).bit_length())), "totals")
    distinct = totals.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    with dropped_shuffles(spark):
        weights = _learn_weights(blocks, totals, total - total_deleted, distinct + 1)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        places, before, words, pairs = _Counted.of(block, totals)
        after, alone, unknown = weights[:, context_bucket(words)]
        mixed = (after / np.maximum(1, words))[before] * pairs + alone[before] * (words / max(1, total))[places] + (unknown / (distinct + 1))[before]
        lengths = _unpacked(block["lengths"][0].as_py())
        starts = np.cumsum(lengths) - lengths
        known, base, mixed = (np.add.reduceat(x, starts) for x in ((words > 0).astype(np.int64)[places], np.log10((words + 1) / (total + distinct + 1))[places], np.log10(mixed)))
        return pa.table({id_column: pc.list_flatten(block["ids"]), "n_tokens": lengths, "n_known": known, "train_tokens": np.full(len(lengths), total), "base_score": base, "score": mixed})

    id_type = documents.schema[id_column].dataType.simpleString()
    return _with_totals(blocks, totals, _SCORED).applyInArrow(score, f"`{id_column}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
