"""Token ids of many texts at once, from their white-space separated pieces.

Byte-pair tokenizers that give white space no ids never join characters across it, so a
text's ids are the ids of its pieces in order.  Natural text repeats few pieces often:
the pieces of many texts are numbered with array operations, and only the distinct ones
reach the tokenizer."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

MARK = "\x01"
"""A word of its own between pieces that are encoded in one call."""
TOGETHER = 50
"""Pieces in one call."""

PLAIN = re.compile("[\x21-\x7b\x7d\x7e\xa1-\u012f\u0131-\u017f]+")
"""Pieces of Latin letters and signs, each one character in lower case and composed form.
``|`` is left out: special tokens contain it."""
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\\s{_LETTERS}{_NUMBERS}]+|\n")
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
"""The split into words, as tokenizer files write it, that LATIN_WORDS is for plain pieces."""


def load_tokenizer(path: str):
    """A tokenizer without truncation and padding, single-threaded: Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is
    visible in Latin-1, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordEndIds:
    """Ids of plain pieces under a lower-casing BPE file that marks the ends of words.

    Words are handed to tiktoken with a space for the mark.  The space joins the last byte
    before any other merge, because the marked bytes come first in the vocabulary."""

    def __init__(self, spec: dict):
        end, byte = spec["model"]["end_of_word_suffix"], shown_bytes()
        coded = lambda token: bytes(byte[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)
        self.ids = tiktoken.Encoding(
            "word ends", pat_str="[^ ]+ ", special_tokens={},
            mergeable_ranks={coded(token): i for token, i in spec["model"]["vocab"].items()},
        )
        self.between = self.ids.encode_single_token(b"\n ")

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether the file works as this class expects, down to the order of its merges."""
        model, split = spec["model"], json.dumps(spec["pre_tokenizer"])
        vocabulary = model.get("vocab")
        if not model.get("end_of_word_suffix") or json.dumps(WORD_SPLIT) not in split or '"Lowercase"' not in json.dumps(spec["normalizer"]):
            return False
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        marked = [vocabulary[c + model["end_of_word_suffix"]] for c in shown_bytes()]
        return merged == sorted(merged) and max(marked) < merged[0] and all("|" in t["content"] for t in spec["added_tokens"])

    def encode(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces given one a line, and how many each piece has."""
        words = LATIN_WORDS.findall(lines.lower())
        ids = self.ids.encode_to_numpy(" ".join(words) + " ", disallowed_special=())
        breaks = ids == self.between
        return ids[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1, append=len(ids)) - 1


class PieceIds:
    """Encodes texts as the tokenizer does, each distinct piece once."""

    def __init__(self, tokenizer, words: WordEndIds | None = None):
        self.tokenizer = tokenizer
        self.words = words
        blank, word, spaced, mark = self.direct(["\n ", "a", "\n a", MARK])
        self.mark = mark
        self.drops_space = not blank and word == spaced and len(mark) == 1

    def direct(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, straight from the tokenizer."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _marked(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces, many in one call with marks between them."""
        if any(MARK in x for x in pieces):
            return self.direct(pieces)
        groups = [pieces[i : i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        found = []
        for coded in self.direct([f" {MARK} ".join(g) for g in groups]):
            ends = [i for i, x in enumerate(coded) if x == self.mark[0]]
            found += [coded[a + 1 : b] for a, b in zip([-1, *ends], [*ends, len(coded)])]
        return found

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces, and where each piece's ids start and how many they are."""
        plain = np.zeros(len(pieces), bool)
        ids, sizes = np.zeros(0, np.uint32), np.zeros(len(pieces), np.int64)
        if self.words:
            plain = pc.match_substring_regex(pieces, f"^{PLAIN.pattern}$").to_numpy(zero_copy_only=False)
        if plain.any():
            chosen = pieces.filter(pa.array(plain))
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(chosen)], pa.int32()), chosen), "\n")
            ids, sizes[plain] = self.words.encode(lines[0].as_py())
        others = self._marked(pieces.filter(pa.array(~plain)).to_pylist())
        sizes[~plain] = [len(x) for x in others]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate([ids, np.array([i for x in others for i in x], np.uint32)]), starts, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        if not self.drops_space:
            coded = self.direct(texts.to_pylist())
            return np.array([i for x in coded for i in x], np.uint32), np.array([len(x) for x in coded], np.int64)
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        pieces = split.flatten().dictionary_encode()
        ids, starts, sizes = self._distinct(pieces.dictionary)
        which = pieces.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[which]))
        places = np.repeat(starts[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])
        bounds = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        return ids[places], np.diff(ends[bounds])


_loaded: dict[str, PieceIds] = {}


def piece_ids(path: str) -> PieceIds:
    """The worker's encoder for the tokenizer file at ``path``."""
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _loaded[path] = PieceIds(load_tokenizer(path), WordEndIds(spec) if WordEndIds.fits(spec) else None)
    return _loaded[path]
