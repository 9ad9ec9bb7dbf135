"""Count tokens in text columns with a pretrained tokenizer."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import cycle
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from siftmill.llm.rows import text_or_empty
from siftmill.operators.joins import require_broadcastable
from siftmill.sources import files

# Pre-tokenization pattern for byte-level BPE rank files, applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Match long whitespace runs as SPLIT_PATTERN would. tiktoken's regex engine overflows on a million-character run.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{100000,}})(?={_WHITESPACE_PATTERN}|\Z)"
)


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count(text: str) -> int:
        parts = zip(
            _LONG_WHITESPACE_PATTERN.split(text), cycle([SPLIT_PATTERN, r"\s+"])
        )
        return sum(
            len(get_encoding(pattern).encode_ordinary(part)) for part, pattern in parts
        )

    return count


def _load_huggingface_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file broadcast to the executors. ``version`` combines the file stem and a content hash."""

    version: str
    suffix: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Read a ``.tiktoken``, ``.json`` (tokenizers) or ``.model`` (sentencepiece) file."""
        vocab_path = PurePosixPath(path)
        content = files.read_bytes(spark, path)
        if vocab_path.suffix not in _COUNTER_LOADERS:
            raise ValueError(f"{path} must end in one of {', '.join(_COUNTER_LOADERS)}")
        require_broadcastable(spark, len(content), "the vocabulary")
        version = f"{vocab_path.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        return cls(version, vocab_path.suffix, spark.sparkContext.broadcast(content))

    def count(self, text_col: str = "text") -> Column:
        """Return each text's untruncated token count, or 0 for null. Special tokens are encoded as ordinary text."""

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = _COUNTER_LOADERS[self.suffix](self.content.value)
            for texts in batches:
                yield pa.array([count(value.as_py()) for value in texts], pa.int64())

        return count_tokens(text_or_empty(text_col))
