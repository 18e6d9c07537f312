"""Shared pieces: reading documents, words, and tokenizer files."""

from __future__ import annotations

import os
import re

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.tables import read_table_file

# A word is a run of anything but the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

# How byte-level BPE vocabularies cut a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts of ASCII characters alone, which the standard library cuts faster.
ASCII_SPLIT_PATTERN = (
    r" ?[A-Za-z]++| ?[0-9]++|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]++"
    r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
_pieces = regex.compile(SPLIT_PATTERN).findall
_ascii_pieces = re.compile(ASCII_SPLIT_PATTERN).findall


# Memory that a Python worker may use to remember results from one text for the next.
REMEMBERED_BYTES = 64 << 20


class Remembered(dict):
    """Results by input, of at most ``REMEMBERED_BYTES`` at about ``entry_bytes`` each.

    Python workers outlive a task and may serve several operators in turn. Only the one in
    use keeps its results: opening one empties all others of the worker.
    """

    _opened: "Remembered | None" = None

    def __init__(self, entry_bytes: int):
        super().__init__()
        self.most = REMEMBERED_BYTES // entry_bytes

    def open(self) -> "Remembered":
        """Make room before more results are added."""
        if Remembered._opened is not self:
            if Remembered._opened is not None:
                Remembered._opened.clear()
            Remembered._opened = self
        if len(self) >= self.most:
            self.clear()
        return self


def split_pieces(text: str) -> list[str]:
    """The pieces of a text that byte-level BPE merges one by one."""
    return _ascii_pieces(text) if text.isascii() else _pieces(text)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every stored document."""
    return read_table_file(spark, folder, "documents").select("doc_id", "text")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file (a few MB), to be sent to tasks with a function.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in byte order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]
