"""What the tokenizer operators share: reading tokenizer files, byte symbols, and bounded slices of texts."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

from tokenizers import Tokenizer

T = TypeVar("T", str, bytes)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def parse_tokenizer(text: str) -> Tokenizer:
    """One tokenizer per Python worker, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_SYMBOLS = byte_symbols()


def as_symbols(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def slices(texts: Iterable[T], characters: int = 6_000_000) -> Iterator[list[T]]:
    """Runs of texts that hold about so many characters, to bound a task's memory."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= characters:
            yield run
            run, held = [], 0
    if run:
        yield run
