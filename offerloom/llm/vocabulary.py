"""Rank file loading and pre-tokenization rules for byte-level BPE tokenizers."""

import base64
import os
import sys
from functools import cache
from pathlib import Path

import regex
import tiktoken

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Character classes that vary by Unicode version, each with a sample character that occurs in no contraction.
CHAR_CLASS_SAMPLES = {r"\p{L}": "x", r"\p{N}": "0", r"[^\s\p{L}\p{N}]": "!"}
SURROGATES = range(0xD800, 0xE000)


@cache
def stand_ins() -> dict[int, str]:
    """Map each code point that ``regex`` and tiktoken classify differently to a substitute from tiktoken's class.

    The libraries use different Unicode versions. tiktoken's classes are inferred by round-tripping every
    character with a single-class pattern and checking which remain. tiktoken is only needed on the driver.
    """
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if code not in SURROGATES
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    substitutions = {}
    for char_class, sample_char in CHAR_CLASS_SAMPLES.items():
        probe = tiktoken.Encoding(
            "probe",
            pat_str=f"{char_class}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        for start in range(0, len(all_chars), 64):
            matched_chars = probe.decode(
                probe.encode_ordinary(all_chars[start : start + 64])
            )
            substitutions |= dict.fromkeys(
                map(ord, regex.sub(f"{char_class}+", "", matched_chars)), sample_char
            )
    return substitutions


def read_token_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read each token's id, which is also its merge rank. The default file is read from ``TOKENIZER_DIR``.

    The file is only needed on the driver. Its size depends on the tokenizer rather than
    the corpus, so the operators broadcast it.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a rank file, or set TOKENIZER_DIR to the folder that holds "
                + DEFAULT_RANKS_FILE
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}
