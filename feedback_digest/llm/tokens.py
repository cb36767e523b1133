"""Token ids by a byte-level BPE vocabulary given as a file of ranks."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level BPE splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@functools.lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: base64 token and its id on each line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={SPECIAL: len(ranks)})


def encode(text: str, path: str) -> np.ndarray:
    """Ids of one text as unsigned 32-bit numbers; the end-of-text mark in it is one token."""
    return load(path).encode_to_numpy(text, allowed_special="all")


def count(documents: DataFrame, path: str) -> DataFrame:
    """(source, lang, tokens) of each document; a null text has none."""
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([len(encode(text.as_py() or "", path)) for text in batch["text"]], pa.int64())
            yield pa.record_batch([batch["source"], batch["lang"], tokens], ["source", "lang", "tokens"])

    return documents.select("source", "lang", "text").mapInArrow(lengths, "source string, lang string, tokens long")
