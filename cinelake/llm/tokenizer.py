"""Tokenizers of public vocabularies inside Spark tasks.

The vocabulary file is read once, on the driver, and sent to the tasks, so
executors need no copy of it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How byte-level BPE of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_loaded: dict[str, tiktoken.Encoding] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file (a few MB) to the tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: printable ones as themselves, others from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def load_encoding(content: bytes) -> tiktoken.Encoding:
    """An encoding from a ``.tiktoken`` rank file or a byte-level BPE ``.json`` file; the last one stays in memory."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        if content[:1] == b"{":
            spec, letters = json.loads(content), _byte_letters()
            special = {x["content"]: x["id"] for x in spec["added_tokens"]}
            ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        else:
            ranks, special = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}, {}
        _loaded[key] = tiktoken.Encoding(key, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _loaded[key]
