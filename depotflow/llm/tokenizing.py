"""Encode text as token ids on the executors, using a `tokenizers` file."""

import json
import os
from collections.abc import Callable
from contextlib import suppress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from depotflow.llm.arrays import is_whitespace, find_run_starts, to_utf8_bytes

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken can be slow on words or whitespace runs much longer than this.
_MAX_RUN_BYTES = 4096

Encoder = Callable[[pa.Array], list[np.ndarray]]


def default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_broadcast_encoder(spark: SparkSession, path: str) -> Encoder:
    """Return an executor-side function that encodes texts as token ids, adding no special tokens.

    The tokenizer is loaded on the driver and broadcast. Plain byte-level BPE uses tiktoken, which
    produces the same ids several times faster. Null text encodes to an empty array.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    tiktoken_bc = spark.sparkContext.broadcast(
        _as_tiktoken(json.loads(tokenizer.to_str()))
    )

    def encode_text(text: str, has_long_run: bool) -> np.ndarray:
        if tiktoken_bc.value is not None and not has_long_run:
            # tiktoken's regex overflows its stack on very long runs of mixed whitespace.
            with suppress(ValueError):
                return tiktoken_bc.value.encode_to_numpy(text, allowed_special="all")
        return np.array(
            tokenizer_bc.value.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_batch(texts: pa.Array) -> list[np.ndarray]:
        return list(
            map(encode_text, texts.fill_null("").to_pylist(), _have_long_runs(texts))
        )

    return encode_batch


def _have_long_runs(texts: pa.Array) -> np.ndarray:
    text = to_utf8_bytes(texts)
    boundaries = np.sort(
        np.concatenate([find_run_starts(is_whitespace(text.values)), text.offsets]),
        stable=True,
    )
    long_run_starts = boundaries[:-1][np.diff(boundaries) > _MAX_RUN_BYTES]
    return np.isin(
        np.arange(len(text)),
        np.searchsorted(text.offsets, long_run_starts, "right") - 1,
    )


def _as_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to tiktoken; else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable_bytes)}
    vocabulary = model["vocab"]
    merged_tokens = [left + right for left, right in model["merges"]]
    merged_ids = [vocabulary[token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= vocabulary.keys()
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
