"""Alignment of two tokenizers' tokens on the same texts.

A byte-level BPE (side A) and a SentencePiece model (side B) cut a text at
different places.  Both report the span of each token; spans end between
characters, so they give coarse cuts, and the bytes that tokens stand for
tell where tokens end that share a character.  Where tokens of both sides end
together they form groups, and tokens whose bytes overlap are linked.

Texts repeat their words, so a task aligns each word, with the white space
before it, once.  Neither tokenizer joins what lies on both sides of such a
place.
"""

from __future__ import annotations

import gc
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from tidepool.llm.bpe import byte_characters, shipped_file, with_columns_of
from tidepool.llm.storage import stored
from tidepool.llm.tables import least_count

_CACHED_WORDS, _LONGEST_CACHED, _TOGETHER = 200_000, 64, 64
_HELD_PAIRS = 1 << 20
#: Pairs of ids whose counts every task knows, at most; those of others are joined.
_KNOWN_PAIRS = 1 << 20

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def token_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    ``starts`` and ``ends`` are the tokens' spans in bytes; tokens that share
    a character have the span of the whole character or an empty one.  A span
    that ends where the next begins is a cut.  From cut to cut, the
    ``lengths`` of what the tokens stand for tell the rest.
    """
    cut = (ends > starts) & (ends == np.append(starts[1:], ends[-1:]))
    total = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(cut, np.arange(len(cut)), -1))
    return total + np.where(last < 0, 0, (ends - total)[last])


class _Aligner:
    """Aligns texts word by word; a bounded cache holds the words met before."""

    def __init__(self, bpe_path: str, pieces_path: str):
        characters = {character: byte for byte, character in byte_characters().items()}
        self.a = Tokenizer.from_file(bpe_path)
        self.a.encode_special_tokens = True
        vocabulary = self.a.get_vocab()
        self.tokens_a = [b""] * (max(vocabulary.values()) + 1)
        for token, id_ in vocabulary.items():
            if characters.keys() >= set(token):
                self.tokens_a[id_] = bytes(map(characters.__getitem__, token))
        model = sentencepiece_model_pb2.ModelProto()
        with open(pieces_path, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # the space is part of the texts here
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.tokens_b = [bytes([int(p.piece[1:-1], 16)]) if p.type == byte else p.piece.replace("▁", " ").encode() for p in model.pieces]
        space, other = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
        # White space that a piece can hold after other characters doesn't end a word.
        held = "".join(sorted({mark for p in model.pieces for mark in re.findall(r"(?<=[^\s▁])[\s▁]", p.piece)}))
        more = rf"(?:[{re.escape(held)}]{space}*{other}+)*(?:[{re.escape(held)}]{space}*\Z)?" if held else ""
        self.words = re.compile(rf"{space}*{other}+{more}|{space}+")
        # Each id as text with what may follow it, by id and place in ",|;".
        self.shown = [f"{i}{mark}" for i in range(max(len(self.tokens_a), len(self.tokens_b))) for mark in ",|;"]
        self.known: dict[str, tuple[bytes, int, str] | None] = {}

    def _is_kept(self, word: str) -> bool:
        """Whether the tokens of both sides stand for the bytes of a word; if not, that is noted."""
        ids = (self.tokens_a, self.a.encode(word, add_special_tokens=False).ids), (self.tokens_b, self.b.encode(word))
        kept = all(b"".join(map(tokens.__getitem__, own)) == word.encode() for tokens, own in ids)
        if not kept:
            self.known[word] = None
        return kept

    def _add(self, words: list[str]) -> None:
        """Align new words: for each its links, as numbers, how many tokens A has, and
        its groups; None if the tokens of a side don't stand for the word's bytes."""
        if not words:
            return
        # A word that ends in something else can stand before another one as in a text.
        words = sorted(words, key=lambda word: word[-1].isspace())
        last = sum(not word[-1].isspace() for word in words)
        starts = np.array([*range(0, last, _TOGETHER), *range(last, len(words))])
        texts = ["".join(words[start:end]) for start, end in zip(starts, [*starts[1:], len(words)])]
        text = "".join(texts)
        raw = np.frombuffer(text.encode(), np.uint8)
        at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # where each character begins
        first = np.cumsum([0, *map(len, words)])
        encoded = [(e.ids, e.offsets) for e in self.a.encode_batch(texts, add_special_tokens=False)]
        pieces = [(p["ids"], p["offsets"]) for p in self.b.encode(texts, return_type="offset_mapping", num_threads=1)]
        sides = []
        for tokens, found in ((self.tokens_a, encoded), (self.tokens_b, pieces)):
            flat = [*chain.from_iterable(ids for ids, _ in found)]
            parts = [*map(tokens.__getitem__, flat)]
            if b"".join(parts) != raw.tobytes():
                return self._add([word for word in words if self._is_kept(word)])
            spans = np.fromiter(chain.from_iterable(chain.from_iterable(own for _, own in found)), np.int64).reshape(-1, 2)
            spans += np.repeat(first[starts], [len(own) for own, _ in found])[:, None]
            sides.append((np.array(flat), token_ends(at[spans[:, 0]], at[spans[:, 1]], np.fromiter(map(len, parts), np.int64))))
        (ids_a, ends_a), (ids_b, ends_b) = sides
        # Between two neighbouring ends, of whichever side, one token of each side overlaps the other.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        shared = np.append(ends[1:] == ends[:-1], False)
        ends, cuts = ends[~shared], ends[shared]
        links = ids_a[np.searchsorted(ends_a, ends)] * len(self.tokens_b) + ids_b[np.searchsorted(ends_b, ends)]
        group = np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1])
        order = np.argsort(group, kind="stable")
        group = group[order]
        mark = np.where(group == np.append(group[1:], -1), 0, 1 + group % 2)
        shown = [*map(self.shown.__getitem__, (3 * np.concatenate([ids_a, ids_b])[order] + mark).tolist())]
        border = at[first[1:]]
        of_links, of_a, of_b = (np.append(0, np.searchsorted(own, border, "right")).tolist() for own in (ends, ends_a, ends_b))
        links = links.tobytes()
        for i, word in enumerate(words):
            self.known[word] = (links[8 * of_links[i]:8 * of_links[i + 1]], of_a[i + 1] - of_a[i],
                                "".join(shown[of_a[i] + of_b[i]:of_a[i + 1] + of_b[i + 1]]))

    def align(self, texts: list[str]) -> list[tuple[int, int, int, int, str, bytes]]:
        """For each text the numbers of tokens, groups and links, the groups and the links."""
        words = [self.words.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known = {word: self.known[word] for own in words for word in own if word in self.known}
        new = [*{word for own in words for word in own if word not in self.known}]
        self._add(new)
        found = []
        for own in words:
            parts = [*map(self.known.__getitem__, own)]
            if not parts or None in parts:
                found.append((0, 0, 0, 0, "", b""))
                continue
            links, n_a, groups = zip(*parts)
            links, n_a, groups = b"".join(links), sum(n_a), "".join(groups)[:-1]
            n_links, n_groups = len(links) // 8, groups.count(";") + 1
            # There is a link for each end, and ends of both sides meet once a group.
            found.append((n_a, n_links + n_groups - n_a, n_groups, n_links, groups, links))
        for word in new:
            if len(word) > _LONGEST_CACHED:
                del self.known[word]
        return found


@lru_cache(maxsize=1)
def _aligner(bpe_file: str, pieces_file: str) -> _Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return _Aligner(SparkFiles.get(bpe_file), SparkFiles.get(pieces_file))


def piece_count(pieces_path: str) -> int:
    """The size of a SentencePiece model's vocabulary."""
    return sentencepiece.SentencePieceProcessor(model_file=pieces_path).vocab_size()


def align_tokens(documents: DataFrame, bpe_path: str, pieces_path: str, text_column: str = "text") -> DataFrame:
    """Add how two tokenizers' tokens lie on each whole text, with a space before it.

    ``bpe_path`` is a byte-level BPE file of the tokenizers library,
    ``pieces_path`` a SentencePiece model; both are read by Spark's driver.
    New columns (in place of any with their names): n_a and n_b (tokens),
    n_groups, n_links, groups (``a1,a2|b1;a3|b2``, ids in order) and links
    (for each link, the id of A times the size of B's vocabulary plus the id
    of B).  Strings of special tokens count as ordinary text.  A text that is
    null or empty, or that a tokenizer doesn't keep byte for byte, has no
    tokens: zeros, an empty string and an empty list.  Repeated rows are
    aligned each.
    """
    files = shipped_file(documents, bpe_path), shipped_file(documents, pieces_path)

    def work(column: pa.Array) -> list[pa.Array]:
        texts = [text or "" for text in column.to_pylist()]
        gc.disable()  # there is much to look through here, but no cycles to find
        try:
            *counts, groups, links = zip(*_aligner(*files).align(texts))
        finally:
            gc.enable()
        ends = np.cumsum([0, *map(len, links)]) // 8
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(links), np.int64)))
        return [*(pa.array(count, pa.int64()) for count in counts), pa.array(groups, pa.string()), lists]

    return with_columns_of(documents, text_column, [*_COUNTS, "groups", "links"],
                           [T.LongType()] * 4 + [T.StringType(), T.ArrayType(T.LongType())], work)


def _documents_of_links(aligned: DataFrame) -> DataFrame:
    """How many documents hold each link: link, n.  Tasks add up what they can before the shuffle."""
    def tally(batches):
        held, size = [], 0
        for batch in batches:
            for own in batch.column(0):
                held.append(np.unique(own.values.to_numpy()))
                size += len(held[-1])
                if size >= _HELD_PAIRS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held):
        return pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held), return_counts=True))], names=["link", "n"])

    return aligned.select("links").mapInArrow(tally, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """Replace the column links of ``align_tokens`` by how common each text's links are.

    ``pieces`` is the size of B's vocabulary.  A link's count is the number of
    documents that hold it.  New columns: n_best (links whose count no other
    link of the same id of A exceeds) and count_sum (over all links).

    Every task knows the counts of the most frequent pairs of ids; those of
    other pairs are joined.
    """
    aligned = stored(aligned.withColumn("row number", F.monotonically_increasing_id()), "aligned")
    counts = stored(_documents_of_links(aligned), "links")
    least = least_count(counts, _KNOWN_PAIRS)
    highest = counts.groupBy(F.floor(F.col("link") / pieces).alias("id")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(max(highest["id"].to_pylist(), default=0) + 1, np.int64)
    best[highest["id"].to_numpy()] = highest["n"].to_numpy()
    known = counts.where(F.col("n") >= least).orderBy("link").toArrow()
    last = np.iinfo(np.int64).max
    known = aligned.sparkSession.sparkContext.broadcast((np.append(known["link"].to_numpy(), last), np.append(known["n"].to_numpy(), 0), best))

    def looked_up(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each link of the texts, its count (0 if unknown), and the ends of the texts."""
        links, offsets = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
        keys, counts, _ = known.value
        distinct, at = np.unique(links, return_inverse=True)
        place = np.searchsorted(keys, distinct)
        return links, np.where(keys[place] == distinct, counts[place], 0)[at], offsets

    def add(batches):
        for batch in batches:
            links, counts, ends = looked_up(batch.column(1))
            is_best = (counts > 0) & (counts == known.value[2][links // pieces])
            sums = (np.diff(np.append(0, np.cumsum(values))[ends]) for values in (is_best, counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], names=["row number", "n_best", "count_sum"])

    def unknown(batches):
        for batch in batches:
            links, counts, ends = looked_up(batch.column(1))
            rows = np.repeat(batch.column(0).to_numpy(), np.diff(ends))[counts == 0]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(links[counts == 0])], names=["row number", "link"])

    def rate(batches):
        for batch in batches:
            rows, links, counts = (column.to_numpy() for column in batch.columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((counts == known.value[2][links // pieces]).astype(np.int64)), batch.column(2)], names=["row number", "n_best", "count_sum"])

    schema = "`row number` long, n_best long, count_sum long"
    links = aligned.select("row number", "links")
    rare = (links.mapInArrow(unknown, "`row number` long, link long").join(counts.where(F.col("n") < least), "link")
                 .select("row number", "link", "n").mapInArrow(rate, schema))
    sums = links.mapInArrow(add, schema).unionByName(rare).groupBy("row number").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links", "n_best", "count_sum").join(sums, "row number").drop("row number")
