"""Byte-pair encoding of text columns inside tasks.

The vocabulary file is read once where the job is planned and travels with the
job (it has a fixed size, under 1 MB), so workers need no file of their own.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Splits text into the pieces that byte-pair merges never cross: contractions,
# letters, digits, other signs (each with one leading space), white space.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")

# The vocabulary's one control token; its id follows those of the ranks.
CONTROL_TOKEN = "<|endoftext|>"

# The id written after the last token of every document.
END_OF_DOCUMENT = 0

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Texts copied at once to find those that repeat.
TEXTS_AT_ONCE = 1000


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file of a byte-level vocabulary; by default the 50k one in
    the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes):
    """An encoder for the vocabulary, kept for the life of the worker."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={CONTROL_TOKEN: len(ranks)})


def encode_texts(vocabulary: bytes, texts: pa.Array, closing: tuple[int, ...] = ()):
    """Token ids of each text as numpy arrays, in order, with the ids ``closing`` after
    them; null counts as empty.

    Texts repeated within a thousand are encoded once and share their array.  The
    control token inside a text gets its own id, as the vocabulary's tokenizer gives it.
    """
    encode = encoder(vocabulary).encode
    for low in range(0, len(texts), TEXTS_AT_ONCE):
        coded = pc.fill_null(texts.slice(low, TEXTS_AT_ONCE), "").dictionary_encode()
        known: dict[int, np.ndarray] = {}
        for index in coded.indices.to_numpy():
            if index not in known:
                ids = encode(coded.dictionary[int(index)].as_py(), allowed_special="all")
                known[index] = np.array([*ids, *closing], dtype=np.int32)
            yield known[index]
