"""Byte-level BPE tokenizers as column functions."""

import os
from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from rollcall.llm.batches import map_texts

# Pre-tokenization regex that published byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairTokenizer:
    """A BPE tokenizer whose tiktoken rank file is read once and serialized with the tasks.

    The id after the highest rank is the end-of-document token. No input text can encode to it,
    even one that contains a special token literal.
    """

    def __init__(self, path: str | os.PathLike, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self.name = Path(path).name
        self.encoding = tiktoken.Encoding(
            self.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = max(ranks.values()) + 1
        self.id_bytes = 2 if self.end_id < 1 << 16 else 4

    def length(self, text: Column) -> Column:
        """Return the token count, excluding the end-of-document token, or 0 for null."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(self._encode(text)) for text in texts.to_pylist()], pa.int64()
            )

        return map_texts(text, count_tokens, "long")

    def packed(self, text: Column) -> Column:
        """Pack the token ids and ``end_id`` as little-endian unsigned ints of ``id_bytes`` each."""
        dtype = f"<u{self.id_bytes}"
        end_token = self.end_id.to_bytes(self.id_bytes, "little")

        def pack_tokens(texts: pa.Array) -> pa.Array:
            encoded_texts = map(self._encode, texts.to_pylist())
            return pa.array(
                [ids.astype(dtype).tobytes() + end_token for ids in encoded_texts],
                pa.binary(),
            )

        return map_texts(text, pack_tokens, "binary")

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())
