"""Shared tokenizer utilities: file lookup, the byte-level alphabet and safe split points."""

import os
from itertools import count
from pathlib import Path

import numpy as np

from ballotlink.errors import MissingInputError

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"


def _build_byte_alphabet() -> str:
    fallback_code_points = count(256)
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    )


# Maps each byte to a character: itself if visible, otherwise the next unused one from U+0100.
BYTE_ALPHABET = _build_byte_alphabet()


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    Only the driver needs the file; its content is broadcast to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not Path(folder, name).is_file():
        raise MissingInputError(
            f"give a folder that holds {name}, or set TOKENIZER_DIR to one"
        )
    return Path(folder, name)


def find_letter_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag adjacent UTF-8 byte pairs where a Latin-1 letter precedes punctuation (``!`` to ``/``)."""
    case_folded = data[:-1] | np.uint8(32)
    is_letter_end = case_folded - np.uint8(ord("a")) < 26
    lead_byte, non_letter_byte = "÷".encode()
    is_letter_end[1:] |= (data[:-2] == lead_byte) & (case_folded[1:] != non_letter_byte)
    return is_letter_end & (data[1:] - np.uint8(ord("!")) < 15)
