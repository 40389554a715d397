"""Byte-level BPE ids of whole texts by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os

#: The split that the library's byte-level pre-tokenizer applies before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    """The bytes of a vocabulary file, read once on the driver and shipped to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def text_encoder(vocabulary: bytes):
    """A function from a text to its ids (numpy uint32), as ``Tokenizer.encode`` gives them.

    ``vocabulary`` holds a byte-level BPE file of the ``tokenizers`` library.
    The same merges run here in ``tiktoken``, which is about six times as fast. That takes
    ids in merge order, the library's own split, no normaliser and no prefix
    space; other files raise ValueError. Special strings inside a text become
    special ids, the default of ``tokenizers``.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex"):
        raise ValueError("a byte-level BPE vocabulary without normaliser and prefix space is needed")
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    order = [model["vocab"][m] for m in merged]
    if order != sorted(set(order)):
        raise ValueError("the vocabulary's ids do not follow its merges")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    of = byte_characters()
    ranks = {bytes(map(of.__getitem__, piece)): i for piece, i in model["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return functools.partial(encoding.encode_to_numpy, allowed_special="all"), encoding


def id_lengths(encoding):
    """Bytes that each id stands for, as an array indexed by id."""
    import numpy as np

    out = np.zeros(encoding.n_vocab, dtype=np.int64)
    for i in range(encoding.n_vocab):
        try:
            out[i] = len(encoding.decode_single_token_bytes(i))
        except KeyError:
            continue
    return out
