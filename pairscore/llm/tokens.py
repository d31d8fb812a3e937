"""Token ids of whole batches of texts, with each distinct word tokenized once.

Texts are cut where the tokenizer cuts them as well, whatever stands around: where
a run of ASCII letters or digits ends, and around white space.  The parts repeat
all the time, so their ids are looked up by a 64-bit hash, for a batch at once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pairscore.llm.columns import Texts, Words, hash_ranges

#: The token that ends every document.
END_OF_DOCUMENT = 1
#: Places in the table of remembered parts, and ids held before it starts afresh.
PLACES = 1 << 20
REMEMBERED_IDS = 1 << 23
PARTS_AT_ONCE = 1000

_SPACE = r"[\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: White space, a space and more white space: only here may a token reach across the start of a space.
WIDE_GAP = rf"{_SPACE} (?:{_SPACE}|\z)"

#: Words of Latin letters are single units for every tokenizer, whatever their case.
WORD = re.compile("( ?)[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _classes() -> np.ndarray:
    """0 for bytes of other characters, 1 for white space, 2 letters, 3 digits, 4 other ASCII."""
    classes = np.zeros(256, np.uint8)
    classes[:128] = 4
    classes[[9, 10, 11, 12, 13, 32]] = 1
    classes[48:58] = 3
    classes[65:91] = classes[97:123] = 2
    return classes


_CLASS = _classes()


class TokenIds:
    """A tokenizer that remembers the ids of text parts.

    ``vocabulary`` is the text of a ``tokenizers`` file: a byte-level vocabulary
    whose tokens may begin with a space, or one that drops white space.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [token.content for token in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        #: Whether a token begins a word that has a space before it, or else ends a word.
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.edge[number] = token[0] == "Ġ" if self.keeps_space else token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(PLACES, np.uint64)
        self.place = np.zeros(PLACES, np.int64)
        #: Entry 0 is the end token; entry n has the ids from ``starts[n]`` to ``starts[n + 1]``.
        self.starts = np.array([0, 1], np.int64)
        self.ids = np.array([END_OF_DOCUMENT], np.uint32)

    def encode(self, column: pa.Array, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end token, and where each text's ids start.

        ``texts`` are the bytes of ``column``.
        """
        parts = self._cut(column, texts)
        entries = self._look_up(texts, parts)
        counts = np.bincount(parts.doc, minlength=len(texts.offsets) - 1)
        entries = np.insert(entries, np.cumsum(counts), 0)
        lengths = self.starts[entries + 1] - self.starts[entries]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(
            self.starts[entries] - ends + lengths, lengths)
        last = np.cumsum(counts + 1) - 1
        return self.ids[at], np.concatenate([[0], ends[last]])

    def _cut(self, column: pa.Array, texts: Texts) -> Words:
        """Parts of all texts that can be tokenized on their own."""
        data, offsets = texts
        kind = _CLASS[data]
        before, after = kind[:-1], kind[1:]
        cut = np.zeros(len(data) + 1, bool)
        inner = cut[1:-1]
        # A run of letters or digits ends before any other ASCII character.
        inner |= (before != after) & (after > 0) & ((before == 2) | (before == 3))
        if self.keeps_space:
            inner |= data[1:] == 32
            # A single line break stands alone between other characters.
            inner |= (data[1:] == 10) & (before > 1)
            inner[1:] |= (data[1:-1] == 10) & (before[:-1] > 1) & (after[1:] > 1)
        else:
            inner |= (before == 1) != (after == 1)
        whole = self._whole(column)
        if whole.any():
            inside = np.repeat(whole, np.diff(offsets))
            cut[:-1] &= ~inside
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        doc = np.searchsorted(offsets, starts, "right") - 1
        if not self.keeps_space:
            words = (kind[starts] != 1) | whole[doc]
            starts, ends, doc = starts[words], ends[words], doc[words]
        return Words(starts, ends, doc)

    def _whole(self, column: pa.Array) -> np.ndarray:
        """Texts that must be tokenized as a whole."""
        column = pc.fill_null(column, "")
        whole = np.zeros(len(column), bool)
        for token in self.special:
            whole |= pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        if self.keeps_space:
            whole |= pc.match_substring_regex(column, WIDE_GAP).to_numpy(zero_copy_only=False)
        return whole

    def _look_up(self, texts: Texts, parts: Words) -> np.ndarray:
        """The entry of each part; new parts are tokenized first."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        hashes = hash_ranges(texts, parts)
        slots = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        entries = self.place[slots]
        missing = np.flatnonzero((self.hashes[slots] != hashes) | (entries == 0))
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            data = texts.data.tobytes()
            order, ids, lengths = self._tokenize([data[a:b].decode() for a, b in zip(
                parts.starts[at].tolist(), parts.ends[at].tolist())])
            added = np.empty(len(new), np.int64)
            added[order] = len(self.starts) - 1 + np.arange(len(new))
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.hashes[slots[at]], self.place[slots[at]] = new, added
            entries[missing] = added[which]
        return entries

    def _tokenize(self, parts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which parts were tokenized, their ids end to end and how many each has.

        Plain words are tokenized together, which is faster, and cut apart.
        """
        words, others = [], []
        for n, part in enumerate(parts):
            word = WORD.fullmatch(part)
            (words if word and bool(word[1]) == self.keeps_space else others).append(n)
        found, lengths = [], []
        for first in range(0, len(words), PARTS_AT_ONCE):
            some = [parts[n] for n in words[first:first + PARTS_AT_ONCE]]
            ids = self._encode([("" if self.keeps_space else " ").join(some)])[0]
            cuts = np.flatnonzero(self.edge[ids])
            found.append(ids)
            lengths.append(np.diff(cuts, append=len(ids)) if self.keeps_space
                           else np.diff(cuts, prepend=-1))
        rest = self._encode([parts[n] for n in others])
        lengths.append(np.array([len(ids) for ids in rest], np.int64))
        return words + others, np.concatenate([*found, *rest]), np.concatenate(lengths)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def token_ids(vocabulary: str) -> TokenIds:
    """One memory per Python process and vocabulary, which later tasks find filled."""
    return TokenIds(vocabulary)


def read_vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
