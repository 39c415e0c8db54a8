"""Byte-level BPE vocabularies read from the files of public tokenizers."""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks_of_rank_file(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies spell each byte as one printable letter; this is the way back."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def ranks_of_json_file(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from a JSON tokenizer whose merges are listed in the order of their ids."""
    file = json.loads(data)
    letters = byte_of_letter()
    special = {token["content"] for token in file["added_tokens"]}
    vocabulary = file["model"]["vocab"]
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in file["model"]["merges"]]
    ids = [vocabulary[token] for token in merged]
    if ids != sorted(ids):
        raise ValueError("the merges of this tokenizer are not in the order of their ids")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}


@lru_cache(maxsize=2)
def json_encoding(data: bytes) -> tiktoken.Encoding:
    """An encoder for the JSON file's vocabulary and its special tokens, which a text may spell out."""
    special = {token["content"]: token["id"] for token in json.loads(data)["added_tokens"]}
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of_json_file(data), special_tokens=special)


def read_file(path: str) -> bytes:
    """A tokenizer file, read once where the job is planned and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()
