"""Token ids of whole texts under a stored byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

#: A run of blanks, of which only the last can belong to the word that follows.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

_LOADED: dict[bytes, tiktoken.Encoding] = {}


def default_vocabulary() -> str:
    """The rank file of the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The vocabulary file, about a megabyte; read once on the driver and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a vocabulary, built once per worker process.

    The end-of-text marker is the id after the last rank, also where a text spells it out.
    """
    if ranks not in _LOADED:
        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _LOADED[ranks] = tiktoken.Encoding("stored", pat_str=SPLIT, mergeable_ranks=by_bytes,
                                           special_tokens={END_OF_TEXT: len(by_bytes)})
    return _LOADED[ranks]


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text.

    The encoder's pattern fails on very long runs of blanks.  They are then cut out
    and encoded on their own; all of a run but its last blank is one piece anyway.
    """
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        found, at = [], 0
        for run in _BLANKS.finditer(text):
            stop = run.end() - (run.end() < len(text))
            found.append(encoder.encode_to_numpy(text[at:run.start()], allowed_special="all"))
            found.append(np.array(encoder._encode_single_piece(text[run.start():stop]), np.uint32))
            at = stop
        return np.concatenate([*found, encoder.encode_to_numpy(text[at:], allowed_special="all")])
