"""Exact batch tokenization that encodes each distinct piece of text once.

Byte-level and word-end BPE vocabularies never form a token across the
boundary between a non-space character and a following space. A text can
therefore be cut at every single space between two non-space characters, and
the tokens of the pieces, each with its leading space, are the tokens of the
whole text. Natural text repeats its words, so each distinct piece goes to
the tokenizer once per batch.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationlake.llm.batches import ranges

# A space that is not between two non-space characters. White space is the
# Unicode property, plus the separators U+001C to U+001F.
_SPACES = r"\t-\r\x1c-\x20\x{85}\p{Z}"
_UNSAFE_SPACE = rf"^ | $|[{_SPACES}] | [{_SPACES}]"
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# A letter before punctuation, but for U+0130, whose lower case ends in a combining mark.
_AFTER_LETTER = r"([^\P{L}\x{130}])([^\s\p{L}\p{N}\p{M}'])"
# Words a worker process remembers, at about 40 bytes each; beyond it the memory is emptied.
CACHED_WORDS = 2_000_000
BATCH_BYTES = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts at safe spaces: the pieces with their leading space, and how many each text has."""
    lists = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    unsafe = np.flatnonzero(pc.match_substring_regex(texts, _UNSAFE_SPACE).to_numpy(zero_copy_only=False))
    pieces = lists.flatten()
    if len(unsafe):
        starts = np.concatenate(([0], np.cumsum(counts)))
        parts, done = [], 0
        for i in unsafe:
            own = _SAFE_CUT.split(texts[i].as_py())
            parts += [pieces.slice(starts[done], starts[i] - starts[done]), pa.array(own, pa.string())]
            counts[i], done = len(own), i + 1
        pieces = pa.concat_arrays([*parts, pieces.slice(starts[done])])
    return pieces, counts


def encode_distinct(tokenizer: Tokenizer, pieces: list[str]) -> list:
    """Encode pieces in calls of about ``BATCH_BYTES`` characters each."""
    encodings, batch, size = [], [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= BATCH_BYTES:
            encodings += tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            batch, size = [], 0
    return encodings + tokenizer.encode_batch_fast(batch, add_special_tokens=False)


def token_lengths(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text, without special tokens added around it."""
    tokenizer = load_tokenizer(path)
    pieces, counts = cut_at_spaces(texts)
    distinct = pieces.dictionary_encode()
    codes = distinct.indices.to_numpy(zero_copy_only=False)
    words = distinct.dictionary.to_pylist()
    spaced = np.fromiter(map(len, encode_distinct(tokenizer, [" " + w for w in words])),
                         np.int64, len(words))
    lengths = spaced[codes]
    # The first piece of a text has no space before it.
    first = np.cumsum(counts) - counts
    leading, where = np.unique(codes[first], return_inverse=True)
    bare = encode_distinct(tokenizer, [words[c] for c in leading])
    lengths[first] = np.fromiter(map(len, bare), np.int64, len(bare))[where]
    return np.add.reduceat(lengths, first) if len(first) else lengths


class SpacelessEncoder:
    """Token ids for vocabularies that drop white space and lower-case the text.

    There a word's tokens do not depend on the space before it, and letters never
    share a token with punctuation after them, so texts are cut at both before
    distinct words are looked up. Apostrophes stay, since they form tokens with
    letters, and so do combining marks, which belong to the letter before them.
    Texts that may hold one of the vocabulary's special strings are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._clear()

    def _clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.pool = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Positions in the pool of the given distinct words, encoding those not met before."""
        at = pc.index_in(words, value_set=self.known)
        if len(self.known) + at.null_count > CACHED_WORDS:
            self._clear()
            at = pa.nulls(len(words), pa.int32())
        places = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if at.null_count:
            missing = pc.is_null(at)
            new = words.filter(missing)
            places[missing.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(new))
            encoded = [e.ids for e in encode_distinct(self.tokenizer, new.to_pylist())]
            counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(counts.sum()))
            self.known = pa.concat_arrays([self.known, new])
            self.pool = np.concatenate((self.pool, flat))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each text starts (one more entry than texts)."""
        special = np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False))
        plain = texts
        if len(special):
            mask = np.zeros(len(texts), bool)
            mask[special] = True
            plain = pc.if_else(pa.array(mask), "", texts)
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, _AFTER_LETTER, r"\1 \2"))
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = lists.flatten().dictionary_encode()
        # Lower-casing other letters may change how they combine; that is left to the tokenizer.
        words = distinct.dictionary
        words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words).dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False)[distinct.indices.to_numpy(zero_copy_only=False)]
        at = self._learn(words.dictionary)
        sizes = (self.ends[at + 1] - self.ends[at])[codes]
        ids = self.pool[ranges(self.ends[at][codes], sizes)]
        before = np.concatenate(([0], np.cumsum(sizes)))
        starts = before[np.concatenate(([0], np.cumsum(counts)))]
        for i in special[::-1]:
            own = self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids
            ids = np.insert(ids, starts[i], np.array(own, np.uint32))
            starts[i + 1:] += len(own)
        return ids, starts


@lru_cache(maxsize=1)
def spaceless_encoder(path: str) -> SpacelessEncoder:
    """The encoder of a worker process, whose known words serve all of its tasks."""
    return SpacelessEncoder(path)
