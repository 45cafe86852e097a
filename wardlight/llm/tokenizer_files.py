"""Token counting using a published vocabulary file."""

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDER_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE, which the ranks file does not include.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# _SPLIT_PATTERN overflows tiktoken's stack on a million consecutive whitespace characters. This
# regex extracts the same span: the whole run, minus its last character if non-whitespace follows.
_MIN_WHITESPACE_RUN = 100_000
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{{_MIN_WHITESPACE_RUN},}})(?={_WHITESPACE}|\Z)"
)

TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose vocabulary is serialized with tasks, so executors do not need the file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str = DEFAULT_FILE, folder: str | None = None) -> "Tokenizer":
        """Read a `.tiktoken`, `.json` or `.model` file from `folder` or from $TOKENIZER_DIR."""
        folder = folder or os.environ.get(FOLDER_ENV_VAR)
        if not folder:
            raise ValueError(
                f"name the folder of the vocabulary files, or set {FOLDER_ENV_VAR}"
            )
        if Path(name).suffix not in _COUNTER_FACTORIES:
            raise ValueError(f"{name} is none of {', '.join(_COUNTER_FACTORIES)}")
        return cls(name, Path(folder, name).read_bytes())

    @property
    def version(self) -> str:
        """The file name plus a content hash, which changes whenever the vocabulary does."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def count(self, text: Column | str) -> Column:
        """Count all tokens in `text`, or 0 if null. Special tokens are encoded as ordinary text."""

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = _COUNTER_FACTORIES[Path(self.name).suffix](self.content)
            for batch in batches:
                yield pa.array(
                    (counter(text.as_py() or "") for text in batch), pa.int64()
                )

        return count_tokens(F.make_valid_utf8(text))


def _tiktoken_counter(content: bytes) -> TokenCounter:
    import tiktoken

    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_RUN.split(text)
            if len(text) >= _MIN_WHITESPACE_RUN
            else [text]
        )
        patterns = cycle([_SPLIT_PATTERN, r"\s+"])
        return sum(
            len(get_encoding(pattern).encode_ordinary(part))
            for part, pattern in zip(parts, patterns)
        )

    return count_tokens


def _huggingface_counter(content: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(content: bytes) -> TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text, num_threads=1))


# Each library is imported lazily, only when its file format is used.
_COUNTER_FACTORIES = {
    ".tiktoken": _tiktoken_counter,
    ".json": _huggingface_counter,
    ".model": _sentencepiece_counter,
}
