"""Byte-level BPE encoding and decoding of text columns.

A vocabulary file holds one token a line: its bytes in base 64, a space and
its rank, which is also its id.  The tokenizers library works on characters,
so each byte stands for one printable character (``byte_characters``).
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: The split pattern these vocabularies were made with; tokens never cross its matches.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces of a text that can be encoded alone: letters and digits, an apostrophe
#: with letters, other marks, each with the white space before it.  No match of
#: the split pattern crosses from one into the next.  (Python also counts U+001C
#: to U+001F as white space; the pattern doesn't.)
_SPACE = r"[^\S\x1c-\x1f]"
_CHUNK = re.compile(rf"{_SPACE}*[^\W_]+|{_SPACE}*'[^\W_]+|{_SPACE}*(?:[^\w\s]|[_\x1c-\x1f])+|{_SPACE}+")
_CACHED_CHUNKS = 250_000
#: The ids of the chunks that a task has met, as bytes.
_CHUNK_IDS: dict[str, bytes] = {}
_ROWS = 250


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: its own in Latin-1 where that is
    printable, and the characters from U+0100 on for the rest, in byte order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(rest)}


def read_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges neighbours by the rank of what they make."""
    characters = byte_characters()
    shown = {token: "".join(map(characters.__getitem__, token)) for token in ranks}
    merges = [(shown[token[:i]], shown[token[i:]])
              for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
              if ranks.get(token[:i], ranks[token]) < ranks[token] and ranks.get(token[i:], ranks[token]) < ranks[token]]
    tokenizer = Tokenizer(models.BPE(vocab={shown[token]: rank for token, rank in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def _words_only(chunk: str) -> bool:
    """Whether a chunk is one match of the split pattern: letters after one space at most."""
    return chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha()


class _Encoder:
    """Encodes texts chunk by chunk; a bounded cache holds the chunks met before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = build_tokenizer(ranks)
        self.whole = Tokenizer(self.split.model)
        self.characters = byte_characters()
        self.ids = _CHUNK_IDS

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [_CHUNK.findall(text) for text in texts]
        if len(self.ids) > _CACHED_CHUNKS:
            self.ids.clear()
        new = {chunk for own in chunks for chunk in own if chunk not in self.ids}
        words = [chunk for chunk in new if _words_only(chunk)]
        shown = [word.encode().decode("latin-1").translate(self.characters) for word in words]
        others = [chunk for chunk in new if not _words_only(chunk)]
        for tokenizer, own, given in ((self.whole, words, shown), (self.split, others, others)):
            encoded = tokenizer.encode_batch_fast(given, add_special_tokens=False)
            self.ids.update(zip(own, (array("i", e.ids).tobytes() for e in encoded)))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, own)), np.int32) for own in chunks]


def token_starts(text: str, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The character each token starts in, given the bytes of every token.
    Tokens that split a character start in the same one."""
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[np.cumsum(lengths[ids]) - lengths[ids]].astype(np.int32)


@lru_cache(maxsize=1)
def _tokens(file_name: str) -> list[bytes]:
    """Each token's bytes, by id."""
    with open(SparkFiles.get(file_name), "rb") as file:
        ranks = read_ranks(file.read())
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


@lru_cache(maxsize=1)
def _encoder(file_name: str) -> _Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return _Encoder({token: rank for rank, token in enumerate(_tokens(file_name)) if token})


def forget_chunks() -> None:
    """Free what the tasks of this process have met so far."""
    _CHUNK_IDS.clear()


def shipped_file(df: DataFrame, ranks_path: str) -> str:
    """Send the vocabulary file to all executors; returns its name there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def with_columns_of(df: DataFrame, source: str, names: list[str], types: list[T.DataType], work, finish=lambda: None) -> DataFrame:
    """``df`` with columns that ``work`` makes from the values of ``source``, in
    place of columns with their names.  ``finish`` is called at the end of each task."""
    kept = [c for c in df.columns if c not in names]
    inner = df.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)), F.col(f"`{source}`").alias("source"))
    schema = inner.drop("source").schema
    for i, type_ in enumerate(types):
        schema = schema.add(f"n{i}", type_)

    def run(batches):
        try:
            for batch in batches:
                for start in range(0, len(batch), _ROWS):
                    part = batch.slice(start, _ROWS)
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], *work(part.columns[-1])],
                                                     names=[f"c{i}" for i in range(len(kept))] + [f"n{i}" for i in range(len(names))])
        finally:
            # Spark keeps the process for later tasks, which need the memory.
            finish()
            pa.default_memory_pool().release_unused()

    return inner.mapInArrow(run, schema).select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), *(F.col(f"n{i}").alias(c) for i, c in enumerate(names)))


def int_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def encode_texts(df: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "ids",
                 starts_column: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, and with ``starts_column`` also
    the character each token starts in.

    A null or empty text has no tokens.  Strings of special tokens count as
    ordinary text.  ``ranks_path`` is a file the driver can read.
    """
    name = shipped_file(df, ranks_path)

    def work(column):
        texts = [text or "" for text in column.to_pylist()]
        ids = _encoder(name).encode(texts)
        if not starts_column:
            return [int_lists(ids)]
        lengths = np.array([len(token) for token in _tokens(name)])
        return [int_lists(ids), int_lists([token_starts(text, own, lengths) for text, own in zip(texts, ids)])]

    names = [ids_column, starts_column] if starts_column else [ids_column]
    return with_columns_of(df, text_column, names, [T.ArrayType(T.IntegerType())] * len(names), work, forget_chunks)


def decode_ids(df: DataFrame, ranks_path: str, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for.

    The bytes of a whole text's ids are its UTF-8; those of a part of the ids
    may begin or end within a character, so they are left as bytes.  A null
    list has no bytes.
    """
    name = shipped_file(df, ranks_path)

    def work(column):
        tokens = _tokens(name)
        return [pa.array([b"".join(map(tokens.__getitem__, ids or ())) for ids in column.to_pylist()], pa.binary())]

    return with_columns_of(df, ids_column, [bytes_column], [T.BinaryType()], work)
